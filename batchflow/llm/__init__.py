"""Preparation of training text: filters, fingerprints, near duplicates, mixing, token counts and packing."""

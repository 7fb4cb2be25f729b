"""The last stage of the corpus pipeline returns sequences that a model can be trained on."""

import os
from collections import defaultdict

import numpy as np

import corpus_pipeline


def test_sequences_hold_the_token_ids_of_every_copy(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {1: "one text", 2: "word " * 5000, 3: ""}
    docs = spark.createDataFrame([(i, texts[i]) for i in (1, 1, 2, 2, 3)], "doc_id long, text string")
    sequences = defaultdict(dict)
    ids = defaultdict(list)
    for r in corpus_pipeline.packed_sequences(spark, docs, "").collect():
        piece = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(piece) == r.length and r.offset not in sequences[r.sequence_id]
        sequences[r.sequence_id][r.offset] = piece
        ids[r.doc_id, r.start].append(piece)
    for i, copies in {1: 2, 2: 2, 3: 1}.items():
        pieces = [found for (doc_id, _), found in sorted(ids.items()) if doc_id == i]
        assert all(len(found) == copies for found in pieces)
        assert sum((found[0] for found in pieces), []) == library.encode(texts[i], add_special_tokens=False).ids + [2]

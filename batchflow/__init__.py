"""batchflow: controlled, layered batch loading on Spark.

Records move stage -> load -> transform -> refine. A batch-control table
decides which batch window runs next; staged entities are scanned over that
window, typed from a cast mapping, mapped by domain functions, gated on the
target schema and appended; the outcome is written back to batch control.
Every operator is a function from DataFrames to a DataFrame so that Catalyst
plans the whole job.
"""

__all__ = ["session"]

"""Batch-window scans of staged entities.

The window predicate is a plain ``between`` on ``src_batch_id`` so Catalyst
pushes it into the Parquet scan (row-group min/max skipping). When a table is
laid out by ``src_batch_date`` partitions, pass ``date_column`` to add the
matching date bound, which Spark cannot infer from the id range on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchflow.functions.batchid import batch_date_of, lookback_lower_bound


def range_scan(df: DataFrame, lo: int, hi: int, date_column: str | None = None) -> DataFrame:
    """Rows with lo <= src_batch_id <= hi, both ends inclusive, all columns unchanged."""
    cond = F.col("src_batch_id").between(F.lit(lo), F.lit(hi))
    lo_date, hi_date = batch_date_of(lo), batch_date_of(hi)
    if date_column and lo_date and hi_date:
        cond = cond & F.col(date_column).between(F.lit(lo_date), F.lit(hi_date))
    return df.filter(cond)


def lookback_scan(df: DataFrame, lo: int, hi: int, load_type: str, years: int = 2,
                  date_column: str | None = None) -> DataFrame:
    """Source-entity scan from Jan 1, 00h, `years` before lo to hi (history loads: from lo)."""
    return range_scan(df, lookback_lower_bound(lo, load_type, years), hi, date_column)


def window_row_counts(control: DataFrame, driving: DataFrame) -> DataFrame:
    """For each control row, the number of driving rows inside its window [lo, hi].

    The windows are few and small (one per control row) while the driving
    entity is large, so the driving side is first reduced to one count per
    distinct src_batch_id (map-side partial aggregation, tiny shuffle) and the
    range join runs between that summary and the control rows.
    """
    windows = control.withColumn("lo", F.array_min("min_max_src_batch_id")).withColumn(
        "hi", F.array_max("min_max_src_batch_id"))
    cols = windows.columns
    # Identical control rows are counted once and restored afterwards, so no
    # generated row id is needed (ids are not stable if a task is recomputed).
    distinct = windows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_batch = driving.groupBy("src_batch_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = distinct.join(
        per_batch, (per_batch["src_batch_id"] >= distinct["lo"]) & (per_batch["src_batch_id"] <= distinct["hi"]), "left"
    )
    counts = joined.groupBy(*cols, "_copies").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("driving_rows"))
    restored = counts.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))))
    return restored.drop("_copy", "_copies")

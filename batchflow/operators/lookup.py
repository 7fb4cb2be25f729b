"""Code lookups: raw source codes to standard codes.

Code sets are small, fixed configuration tables, so the lookup is a
broadcast left join (no shuffle of the large side, fully codegen'd) instead
of a per-row Python function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from batchflow.functions.parsing import trim_spaces
from batchflow.session import work_dir
from batchflow.sources.config import bounded_broadcast, code_set

UNKNOWN_CODE = "UNK"


def code_lookup(df: DataFrame, code_values: DataFrame, set_name: str, raw: Column | str, out_col: str,
                default: str = UNKNOWN_CODE) -> DataFrame:
    """Add `out_col`: the code of the trimmed `raw` value in code set `set_name` (exact match), else `default`.

    Repeated code rows never multiply rows of `df` (one code per raw value).
    """
    raw_col = trim_spaces(raw)
    codes = code_set(code_values, set_name).withColumnRenamed("raw_value", "_raw").withColumnRenamed("code", "_code")
    keyed = df.withColumn("_key", raw_col)
    joined = keyed.join(bounded_broadcast(codes), keyed["_key"] == codes["_raw"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_code"), F.lit(default))).drop("_key", "_raw", "_code")


def global_rank(df: DataFrame, order: Column, partitions: int | None = None) -> DataFrame:
    """Add `_rank` (1, 2, ...) by `order` over distinct rows, without funnelling them into one task.

    Rows are range-partitioned by the order key; each partition ranks its
    own rows, and the driver receives only one row count per partition to
    turn those into offsets. The partitioned rows are checkpointed once, so
    both passes see every row in the same partition even if a task reruns.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_order", order).repartitionByRange(n, "_order").withColumn("_pid", F.spark_partition_id())
    # Both passes must see the same partition of every row: checkpoint the
    # partitioned rows once (reliable, in the shared checkpoint folder).
    keyed = keyed.checkpoint()
    counts = sorted((r["_pid"], r["count"]) for r in keyed.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, count in counts:
        offsets.append((pid, total))
        total += count
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy("_order")))
    ranked = local.join(F.broadcast(offset_df), "_pid")
    return ranked.withColumn("_rank", F.col("_local") + F.col("_offset")).drop("_pid", "_order", "_local", "_offset")


def build_code_table(values: DataFrame, column: str, set_name: str, width: int = 4) -> DataFrame:
    """Code table from the distinct values of one column: code = rank by code point, zero-padded to `width`.

    Values are trimmed of spaces; null and empty values are skipped. The
    rank is computed with ``global_rank`` so a large value domain is ranked
    in parallel rather than in one task.
    """
    distinct = (
        values.select(trim_spaces(F.col(column)).alias("raw_value"))
        .filter(F.col("raw_value").isNotNull() & (F.col("raw_value") != F.lit("")))
        .distinct()
    )
    ranked = global_rank(distinct, F.col("raw_value").cast("binary"))
    rank = F.col("_rank").cast("string")
    return ranked.select(
        F.lit(set_name).alias("code_set"),
        "raw_value",
        F.when(F.length(rank) < width, F.lpad(rank, width, "0")).otherwise(rank).alias("code"),
    )


def unmapped_codes(pairs: list[tuple[str, DataFrame, str]], code_values: DataFrame) -> DataFrame:
    """Staged raw values with no code-table entry, per code set, with the number of rows carrying them.

    `pairs` lists (code_set, staged table, column). Each column is counted
    per trimmed value first (partial aggregation before the shuffle), then
    anti-joined to the broadcast code table.
    """
    counted = None
    for set_name, table, column in pairs:
        part = (
            table.select(trim_spaces(F.col(column)).alias("raw_value"))
            .filter(F.col("raw_value").isNotNull() & (F.col("raw_value") != F.lit("")))
            .groupBy("raw_value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(set_name).alias("code_set"), "raw_value", "rows")
        )
        counted = part if counted is None else counted.unionByName(part)
    known = code_values.select("code_set", "raw_value").distinct()
    return counted.join(bounded_broadcast(known), ["code_set", "raw_value"], "left_anti")

"""Batch control: which batch runs next, its window, and the outcome write-back.

The control table holds one row per staged load, keyed by (stage_load_ts,
load_batch_id), with three completion flags (stage, transformation, refine).
It is small and of fixed size, so selections here are ordinary filters and
sorts; results that the driver needs (lo, hi, ids) are a single row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

SELECTED_COLUMNS = ["load_batch_id", "stage_load_ts", "insert_timestamp", "min_max_src_batch_id"]

CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("stage_completion_flag", T.StringType()),
        T.StructField("transformation_completion_flag", T.StringType()),
        T.StructField("refine_completion_flag", T.StringType()),
        T.StructField("load_batch_id", T.StringType()),
        T.StructField("batch_number", T.StringType()),
        T.StructField("insert_timestamp", T.TimestampType()),
        T.StructField("update_timestamp", T.TimestampType()),
        T.StructField("error_details", T.StringType()),
        T.StructField("stage_load_ts", T.TimestampType()),
        T.StructField("min_max_src_batch_id", T.ArrayType(T.IntegerType())),
    ]
)

# Completion flags (stage, transformation, refine) a run leaves on its batch,
# per workflow and outcome. Each workflow selects batches whose
# transformation flag is the "selects" value: N, M and Y.
FLAG_TRANSITIONS: list[tuple[str, str, str, str, str]] = [
    ("stage_to_load", "success", "Y", "M", "N"),
    ("stage_to_load", "no_data", "Y", "Y", "Y"),
    ("stage_to_load", "failure", "N", "N", "N"),
    ("load_to_transform", "success", "Y", "Y", "N"),
    ("load_to_transform", "no_data", "Y", "Y", "Y"),
    ("load_to_transform", "failure", "Y", "N", "N"),
    ("transform_to_refine", "success", "Y", "Y", "Y"),
    ("transform_to_refine", "failure", "Y", "Y", "N"),
]
SELECTS_TRANSFORMATION_FLAG = {"stage_to_load": "N", "load_to_transform": "M", "transform_to_refine": "Y"}

# Text appended to error_details per outcome (success appends nothing).
OUTCOME_TEXT = {
    "success": None,
    "no_data": "No valid data available in complete batch to process for domain",
    "failure": "Main Code Failed",
}

HISTORY_MIN_YEAR = 2016


# Declared schemas of the configuration tables a deployment sets up first.
CONFIG_SCHEMAS: dict[str, T.StructType] = {
    "batch_control": CONTROL_SCHEMA,
    "source_target_config": T.StructType([
        T.StructField("source_name", T.StringType()), T.StructField("domain", T.StringType()),
        T.StructField("driving_entity_list", T.ArrayType(T.StringType())),
        T.StructField("source_entity_list", T.ArrayType(T.StringType())),
    ]),
    "cast_mapping": T.StructType([
        T.StructField("source_name", T.StringType()), T.StructField("table_name", T.StringType()),
        T.StructField("omg_mapping", T.MapType(T.StringType(), T.StringType())),
    ]),
    "code_values": T.StructType([
        T.StructField("code_set", T.StringType()), T.StructField("raw_value", T.StringType()),
        T.StructField("code", T.StringType()), T.StructField("code_desc", T.StringType()),
    ]),
    "run_flag": T.StructType([
        T.StructField("set_ts", T.TimestampType()), T.StructField("bnr_flag", T.StringType()),
        T.StructField("set_by", T.StringType()),
    ]),
}


def flag_transitions(spark: SparkSession) -> DataFrame:
    """The flag state machine as a table (workflow, outcome, stage/transformation/refine flag)."""
    schema = "workflow string, outcome string, stage_flag string, transformation_flag string, refine_flag string"
    return spark.createDataFrame(FLAG_TRANSITIONS, schema)


def transition(workflow: str, outcome: str) -> tuple[str, str, str]:
    for wf, oc, s, t, r in FLAG_TRANSITIONS:
        if wf == workflow and oc == outcome:
            return s, t, r
    raise ValueError(f"no flag transition for workflow {workflow!r} and outcome {outcome!r}")


def _unfinished(wanted_flag: str) -> Column:
    return (
        (F.col("stage_completion_flag") == F.lit("Y"))
        & (F.col("transformation_completion_flag") == F.lit(wanted_flag))
        & (F.col("refine_completion_flag") == F.lit("N"))
    )


def _is_history() -> Column:
    return F.col("load_batch_id").contains("hist")


def history_year() -> Column:
    """Year in the first four characters of a history load id (null unless four digits)."""
    return F.when(F.col("load_batch_id").rlike(r"^\d{4}"), F.substring("load_batch_id", 1, 4).cast("int"))


def eligible_hist(control: DataFrame, wanted_flag: str = "N", min_year: int = HISTORY_MIN_YEAR) -> DataFrame:
    """Unfinished history loads from `min_year` on, oldest year first."""
    return (
        control.filter(_unfinished(wanted_flag) & _is_history() & (history_year() >= F.lit(min_year)))
        .orderBy(history_year().asc(), F.col("insert_timestamp").asc_nulls_last(),
                 F.col("load_batch_id").asc_nulls_last(), F.col("stage_load_ts").asc_nulls_last())
    )


def eligible_incr(control: DataFrame, wanted_flag: str = "N") -> DataFrame:
    """Unfinished incremental loads, oldest insert first."""
    return control.filter(_unfinished(wanted_flag) & ~_is_history()).orderBy(
        F.col("insert_timestamp").asc_nulls_last(), F.col("load_batch_id").asc_nulls_last(),
        F.col("stage_load_ts").asc_nulls_last()
    )


def select_hist(control: DataFrame, wanted_flag: str = "N") -> DataFrame:
    """The next history batch: at most one control row."""
    return eligible_hist(control, wanted_flag).limit(1)


def select_incr(control: DataFrame, wanted_flag: str = "N") -> DataFrame:
    """The next incremental batch: at most one control row."""
    return eligible_incr(control, wanted_flag).limit(1)


def select_catchup(control: DataFrame, wanted_flag: str = "N", year: int | None = None,
                   months: list[int] | None = None) -> DataFrame:
    """Every unfinished incremental batch, optionally limited to a year and months of insertion."""
    cond = _unfinished(wanted_flag) & ~_is_history()
    if year is not None:
        cond = cond & (F.year("insert_timestamp") == F.lit(year))
    if months:
        cond = cond & F.month("insert_timestamp").isin([int(m) for m in months])
    return control.filter(cond)


def select_batches(control: DataFrame, load_type: str, wanted_flag: str = "N", year: int | None = None,
                   months: list[int] | None = None) -> DataFrame:
    """Control rows a run of `load_type` (hist, incr, catchup) works on."""
    if load_type == "hist":
        return select_hist(control, wanted_flag)
    if load_type == "incr":
        return select_incr(control, wanted_flag)
    if load_type == "catchup":
        return select_catchup(control, wanted_flag, year, months)
    raise ValueError(f"unknown load type {load_type!r}")


def batch_window(selected: DataFrame) -> DataFrame:
    """One row: lo, hi, batch_count, no_batch over the selected control rows.

    lo is the smallest batch id of the earliest-inserted row, hi the largest
    of the latest-inserted row (ties by load_batch_id); no rows give 0, 0, 0.
    """
    order = F.struct("insert_timestamp", "load_batch_id")
    agg = selected.agg(
        F.array_min(F.min_by("min_max_src_batch_id", order)).alias("lo"),
        F.array_max(F.max_by("min_max_src_batch_id", order)).alias("hi"),
        F.count(F.lit(1)).cast("int").alias("batch_count"),
    )
    return agg.select(
        F.coalesce("lo", F.lit(0)).cast("int").alias("lo"),
        F.coalesce("hi", F.lit(0)).cast("int").alias("hi"),
        "batch_count",
        (F.col("batch_count") == 0).alias("no_batch"),
    )


def window_values(selected: DataFrame) -> tuple[int, int, int]:
    """(lo, hi, batch_count) of the selected rows, as Python ints (one control-sized row)."""
    row = batch_window(selected).first()
    return int(row["lo"]), int(row["hi"]), int(row["batch_count"])


def selection_summary(selected: DataFrame) -> tuple[list[str], int, int]:
    """Selected load ids and window [lo, hi] in one aggregate (one small job, one row to the driver)."""
    order = F.struct("insert_timestamp", "load_batch_id")
    row = selected.agg(
        F.sort_array(F.collect_set("load_batch_id")).alias("ids"),
        F.array_min(F.min_by("min_max_src_batch_id", order)).alias("lo"),
        F.array_max(F.max_by("min_max_src_batch_id", order)).alias("hi"),
    ).first()
    ids = list(row["ids"] or [])
    if not ids:
        return [], 0, 0
    return ids, int(row["lo"] or 0), int(row["hi"] or 0)


def new_control_row(spark: SparkSession, source: str, flags: tuple[str, str, str], load_batch_id: str,
                    stage_load_ts: dt.datetime, min_max: list[int], run_ts: dt.datetime,
                    error_details: str | None = None) -> DataFrame:
    """A new control entry: batch_number null, insert and update time the run time."""
    row = (source, flags[0], flags[1], flags[2], load_batch_id, None, run_ts, run_ts, error_details,
           stage_load_ts, [int(x) for x in min_max])
    return spark.createDataFrame([row], CONTROL_SCHEMA)


def first_fill(batch_ids: DataFrame, source: str, stage_load_ts: dt.datetime, run_ts: dt.datetime) -> DataFrame:
    """Control entries by which a first full load takes every staged row once, from the staged `src_batch_id`s.

    History (ids that end in 99) and incremental batches have one entry per day each, from the smallest to the largest
    id of that day, so that no window covers another entry's ids.
    """
    history = F.col("src_batch_id") % 100 == 99
    days = batch_ids.where("src_batch_id is not null").groupBy(
        (F.col("src_batch_id") / 100).cast("int").alias("_day"), history.alias("_history")).agg(
        F.min("src_batch_id").cast("int").alias("_low"), F.max("src_batch_id").cast("int").alias("_high"))
    values = {
        "source": F.lit(source), "stage_completion_flag": F.lit("Y"), "transformation_completion_flag": F.lit("N"),
        "refine_completion_flag": F.lit("N"),
        "load_batch_id": F.concat_ws("_", F.col("_day").cast("string"), F.when(F.col("_history"), "hist").otherwise("incr")),
        "insert_timestamp": F.lit(run_ts), "update_timestamp": F.lit(run_ts), "stage_load_ts": F.lit(stage_load_ts),
        "min_max_src_batch_id": F.array("_low", "_high")}
    return days.select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CONTROL_SCHEMA))


def windows_covering(control: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """`batch_ids` (src_batch_id and others) with `batches`, the number of load_batch_ids whose windows cover the id.

    The windows of one load_batch_id are merged first, so that it counts once. Then the starts and ends of all windows
    and the distinct ids are gone through in order with a running count. These are few: an id is an hour of staging.
    """
    window = F.col("min_max_src_batch_id")
    windows = control.select("load_batch_id", F.array_min(window).cast("long").alias("_low"),
                             F.array_max(window).cast("long").alias("_high")).where("_low is not null")
    in_turn = Window.partitionBy("load_batch_id").orderBy("_low", "_high")
    apart = F.col("_low") > F.max("_high").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    merged = windows.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "_run", F.sum("_apart").over(in_turn)).groupBy("load_batch_id", "_run").agg(
        F.min("_low").alias("_low"), F.max("_high").alias("_high"))
    ends = merged.select(F.inline(F.array(
        F.struct(F.col("_low").alias("_at"), F.lit(1).alias("_step")),
        F.struct((F.col("_high") + 1).alias("_at"), F.lit(-1).alias("_step")))))
    ends = ends.groupBy("_at").agg(F.sum("_step").alias("_step"))
    ids = batch_ids.select("src_batch_id").distinct().select(F.col("src_batch_id").cast("long").alias("_at"), F.lit(0), F.lit(True))
    marks = ends.select("_at", "_step", F.lit(False).alias("_is_id")).union(ids)
    # A window that starts at an id covers it; ends stand one further.
    so_far = Window.orderBy("_at", "_is_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = marks.withColumn("batches", F.sum("_step").over(so_far)).where("_is_id").select("_at", "batches")
    return batch_ids.join(counted, batch_ids["src_batch_id"] == counted["_at"]).drop("_at")


def control_upsert(control: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Replace rows whose (stage_load_ts, load_batch_id) equals a new row's key; add the rest."""
    keys = ["stage_load_ts", "load_batch_id"]
    bad = new_rows.filter(F.col("stage_load_ts").isNull() | F.col("load_batch_id").isNull()).limit(1).count()
    if bad:
        raise ValueError("control entries need a non-null stage_load_ts and load_batch_id")
    kept = control.join(new_rows.select(*keys).distinct(), keys, "left_anti").select(*control.columns)
    return kept.unionByName(new_rows.select(*control.columns))


def append_error_text(old: Column, text: str | None) -> Column:
    """Old error text and the new text joined by one space; null or empty parts skipped."""
    if not text:
        return old
    old_part = F.when(old != F.lit(""), old)
    return F.concat_ws(" ", old_part, F.lit(text))


def control_update(control: DataFrame, load_batch_ids: list[str], workflow: str, outcome: str,
                   run_ts: dt.datetime) -> DataFrame:
    """Write one run outcome to every control row of the given load ids; no row is added."""
    stage, transform, refine = transition(workflow, outcome)
    hit = F.col("load_batch_id").isin(list(load_batch_ids)) if load_batch_ids else F.lit(False)
    updates = {
        "stage_completion_flag": F.lit(stage),
        "transformation_completion_flag": F.lit(transform),
        "refine_completion_flag": F.lit(refine),
        "update_timestamp": F.lit(run_ts).cast("timestamp"),
        "error_details": append_error_text(F.col("error_details"), OUTCOME_TEXT[outcome]),
    }
    return control.select(
        *[F.when(hit, updates[c]).otherwise(F.col(c)).alias(c) if c in updates else F.col(c) for c in control.columns]
    )


def drain_order(control: DataFrame, passes: int = 9, wanted_flag: str = "N") -> DataFrame:
    """Order in which `passes` one-at-a-time incremental runs take batches.

    Each load_batch_id counts once, by its earliest eligible row, because an
    outcome updates every row of that id.
    """
    eligible = control.filter(_unfinished(wanted_flag) & ~_is_history())
    first = eligible.groupBy("load_batch_id").agg(
        F.min_by(F.struct("stage_load_ts", "insert_timestamp"),
                 F.struct("insert_timestamp", F.col("stage_load_ts").isNull(), "stage_load_ts")).alias("_first")
    ).select("load_batch_id", "_first.stage_load_ts", "_first.insert_timestamp")
    top = first.orderBy("insert_timestamp", "load_batch_id").limit(passes)
    w = Window.orderBy("insert_timestamp", "load_batch_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "load_batch_id", "stage_load_ts",
                      "insert_timestamp")

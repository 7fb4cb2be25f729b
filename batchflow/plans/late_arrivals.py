"""Event records that landed after their batch had been loaded, which no normal run takes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchflow.functions.casting import cast_by_mapping
from batchflow.functions.parsing import parse_integer
from batchflow.plans.domains import event_rows
from batchflow.plans.pipeline import Warehouse, materialize, null_key_rejects
from batchflow.plans.tables import LATE_RUN, AppendTable
from batchflow.streaming.landing import staged_rows

#: Landed rows with these in common arrived together, and are late together.
ARRIVAL = ["src_file", "src_batch_id", "ingest_ts"]
_TAKEN_SCHEMA = "src_file string, src_batch_id int, ingest_ts timestamp"


def _windows_of(control: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Each of `batch_ids` with every control row whose window covers it; they meet by month, not each with each."""
    window = F.col("min_max_src_batch_id")
    months = control.withColumn("_low", F.array_min(window)).withColumn("_high", F.array_max(window)).where(
        "_low is not null").withColumn("_month", F.explode(F.expr("sequence(_low div 10000, _high div 10000)")))
    ids = batch_ids.select("src_batch_id").distinct().withColumn("_month", F.expr("src_batch_id div 10000"))
    return months.join(ids, "_month").where("src_batch_id between _low and _high").drop("_month", "_low", "_high")


def late_rows(staged: DataFrame, control: DataFrame) -> DataFrame:
    """Rows of `staged` whose batch was loaded by every control row that covers it before they landed."""
    loaded = F.coalesce(F.col("transformation_completion_flag").isin("M", "Y") & F.col("stage_load_ts").isNotNull(), F.lit(False))
    closed = _windows_of(control, staged).groupBy("src_batch_id").agg(
        F.bool_and(loaded).alias("_loaded"), F.max("stage_load_ts").alias("_closed")).where("_loaded").drop("_loaded")
    # One row per hourly batch, however much lands in it: where it is broadcast, rows are sifted as they are read.
    return staged.join(F.broadcast(closed), "src_batch_id").where("_closed < ingest_ts").select(staged.columns)


def not_taken(late: DataFrame, taken: DataFrame) -> DataFrame:
    """Rows of `late` whose arrival isn't in `taken`; a missing value equals another one."""
    before = taken.select(*(F.col(c).alias(f"_{c}") for c in ARRIVAL), F.lit(True).alias("_taken"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ARRIVAL]
    # Spark moves an anti-join ahead of the join that finds late rows, and would shuffle everything that ever landed.
    return late.join(before, same, "left").where("_taken is null").select(late.columns)


def load_late_arrivals(wh: Warehouse, landed: DataFrame, mapping: dict[str, str], code_values: DataFrame, source: str,
                       run_ts: dt.datetime) -> DataFrame:
    """Append late records to pol_evnt_load and put their batches back to loaded, not yet transformed; the rows appended.

    What was taken is remembered last, under the number of the run. A run that stops before that is done again under the
    same number and replaces what it had appended. Records without an event id or policy number are quarantined.
    """
    spark = wh.spark
    taken = AppendTable(spark, f"{wh.root}/late_arrivals", spark.createDataFrame([], _TAKEN_SCHEMA).schema)
    run_id = f"{LATE_RUN}{len(taken.run_ids()) + 1:06d}"
    control = wh.control.read()
    of_source = control.where(F.col("source") == source)
    late = not_taken(late_rows(staged_rows(landed), of_source), taken.read()).withColumn(
        "pty_id", parse_integer("pty_id", "bigint"))
    late = materialize(spark, {"late": cast_by_mapping(late, mapping)}, f"{wh.root}/interim/{run_id}")["late"]
    table = wh.load_table("pol_evnt_load")
    if late.isEmpty():
        return spark.createDataFrame([], table.schema)
    table.append(event_rows(late, code_values, run_ts).select(*table.schema.fieldNames()), run_id)
    appended = table.run_rows(run_id)
    wh.quarantine("pol_evnt_landing").append(null_key_rejects(late), run_id)

    again = _windows_of(of_source, appended).select(F.col("min_max_src_batch_id").alias("_again")).distinct()
    flags = {"stage_completion_flag": F.lit("Y"), "transformation_completion_flag": F.lit("M"),
             "refine_completion_flag": F.lit("N"), "update_timestamp": F.lit(run_ts).cast("timestamp")}
    hit = F.col("_again").isNotNull()
    joined = control.join(again, (F.col("min_max_src_batch_id") == F.col("_again")) & (F.col("source") == source), "left")
    wh.control.write(joined.select(*(F.when(hit, flags[c]).otherwise(F.col(c)).alias(c) if c in flags else F.col(c)
                                     for c in control.columns)).coalesce(1))
    taken.append(late.select(*ARRIVAL).distinct(), run_id)
    return appended

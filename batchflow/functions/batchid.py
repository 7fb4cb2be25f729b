"""Batch ids: derivation from record parts, lookback bounds, pruning bounds.

A batch id is the integer ``yyyyMMddHH`` of the staging hour; history loads
use hour ``99`` so a whole history day sorts after its hourly batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY_HOUR = "99"
LOAD_TYPES = ("hist", "incr", "catchup")


def _pad2(c: Column) -> Column:
    """Left-pad to two characters with 0; longer text is kept, never cut."""
    return F.when(F.length(c) < 2, F.lpad(c, 2, "0")).otherwise(c)


def batch_parts(year: Column, month: Column, day: Column, hour: Column, load_type: str) -> dict[str, Column]:
    """Expressions for temp_batch_date, temp_hour, src_batch_date and src_batch_id.

    Any null part gives a null id (never a shortened one); a day that is not a
    real calendar date gives a null date and id.
    """
    if load_type not in LOAD_TYPES:
        raise ValueError(f"unknown load type {load_type!r}")
    temp_date = F.concat(year, F.lit("-"), _pad2(month), F.lit("-"), _pad2(day))
    temp_hour = F.lit(HISTORY_HOUR) if load_type == "hist" else _pad2(hour)
    batch_date = F.when(
        temp_date.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.to_date(F.try_to_timestamp(temp_date, F.lit("yyyy-MM-dd")))
    )
    batch_id = F.when(
        temp_hour.rlike(r"^\d{2}\z"),
        F.concat(F.date_format(batch_date, "yyyyMMdd"), temp_hour).try_cast("int"),
    )
    return {
        "temp_batch_date": temp_date,
        "temp_hour": temp_hour,
        "src_batch_date": batch_date,
        "src_batch_id": batch_id,
    }


def standardize(df: DataFrame, load_type: str, keep_temp: bool = True) -> DataFrame:
    """Add temp_batch_date, temp_hour, src_batch_date, src_batch_id from year/month/day/hour."""
    parts = batch_parts(F.col("year"), F.col("month"), F.col("day"), F.col("hour"), load_type)
    out = df.select("*", *[expr.alias(name) for name, expr in parts.items()])
    return out if keep_temp else out.drop("temp_batch_date", "temp_hour")


def reject_reason(load_type: str) -> Column:
    """Why a record gets no batch id: missing_part, invalid_date or invalid_hour (null if it gets one)."""
    parts = batch_parts(F.col("year"), F.col("month"), F.col("day"), F.col("hour"), load_type)
    needed = [F.col("year"), F.col("month"), F.col("day")] + ([] if load_type == "hist" else [F.col("hour")])
    missing = F.lit(False)
    for c in needed:
        missing = missing | c.isNull()
    return (
        F.when(missing, F.lit("missing_part"))
        .when(parts["src_batch_date"].isNull(), F.lit("invalid_date"))
        .when(parts["src_batch_id"].isNull(), F.lit("invalid_hour"))
    )


def lookback_lower_bound(lo: int, load_type: str, years: int = 2) -> int:
    """Lower batch id of a source-entity scan: Jan 1, 00h, `years` before lo (hist: lo)."""
    if load_type == "hist":
        return lo
    return (lo // 1_000_000 - years) * 1_000_000 + 10100


def batch_date_of(batch_id: int) -> dt.date | None:
    """Calendar date encoded in a batch id (works for hour 99); None if not a date."""
    try:
        return dt.datetime.strptime(str(batch_id // 100), "%Y%m%d").date()
    except ValueError:
        return None

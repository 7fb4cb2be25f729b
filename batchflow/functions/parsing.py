"""Strict text parsers built from Spark built-ins (no Python UDFs).

Each parser first checks the whole text against the exact shape of a layout
(two-digit fields, nothing before or after), then lets Spark's
``try_to_timestamp`` / ``try_cast`` check calendar and range validity. Text
that fits no layout becomes null instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and time layouts of staged text, in priority order (first match wins),
# each with the regular expression its whole text must match (`\z`: a final new line doesn't pass).
DATE_TIME_LAYOUTS: list[tuple[str, str]] = [
    ("dd-MM-yyyy HH:mm:ss", r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}\z"),
    ("yyyy-MM-dd'T'HH:mm:ss", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"),
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}\z"),
    ("yyyy/MM/dd", r"^\d{4}/\d{2}/\d{2}\z"),
    ("MM-dd-yyyy", r"^\d{2}-\d{2}-\d{4}\z"),
    ("yyyy.MM.dd HH:mm:ss", r"^\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}\z"),
    ("yyyy-MM-dd HH:mm:ss.SSS", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z"),
]

_DECIMAL_TEXT = r"^ *[+-]?\d+(\.\d+)? *\z"
_INTEGER_TEXT = r"^ *[+-]?\d+ *\z"
_FLOAT_TEXT = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Timestamp of the first layout whose shape matches the untrimmed text; else null.

    Layouts without a time give midnight; milliseconds are kept. The session
    time zone (UTC for every job here) is the zone of the text.
    """
    text = _as_col(c)
    return F.coalesce(
        *[F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(layout))) for layout, shape in DATE_TIME_LAYOUTS]
    )


def parse_date(c: Column | str) -> Column:
    """Date of the first matching layout; the time part is dropped."""
    return F.to_date(parse_timestamp(c))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and new lines stay."""
    return F.trim(_as_col(c))


def parse_decimal(c: Column | str, type_name: str = "decimal(18,2)") -> Column:
    """Signed plain decimal text (optional surrounding spaces) rounded half up; else null."""
    text = _as_col(c)
    return F.when(text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast(type_name))


def parse_integer(c: Column | str, type_name: str = "int") -> Column:
    """Signed integer text within the type's range; else null."""
    text = _as_col(c)
    return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast(type_name))


def parse_float(c: Column | str, type_name: str = "double") -> Column:
    """Plain or scientific number text; words such as NaN or Infinity give null."""
    text = _as_col(c)
    return F.when(text.rlike(_FLOAT_TEXT), F.trim(text).try_cast(type_name))

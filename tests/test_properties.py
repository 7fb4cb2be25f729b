"""Property tests: window scans partition a table, rollback + reload, parser vs a plain-Python parser."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchflow import jobs
from batchflow.functions import parsing
from batchflow.sources import scan


def test_adjacent_windows_split_the_table(spark, sf01):
    staged = jobs._t(spark, sf01, "pol_evnt_stg")
    bounds = [2016010100, 2020063099, 2024020100, 2024030400, 2024031023, 2024063023, 2099123199]
    parts = [scan.range_scan(staged, lo, hi - 1 if i < len(bounds) - 2 else hi).count()
             for i, (lo, hi) in enumerate(zip(bounds, bounds[1:]))]
    whole = staged.filter(F.col("src_batch_id").between(bounds[0], bounds[-1])).count()
    assert sum(parts) == whole


def test_rollback_then_reload_loads_window_once(spark, sf01):
    lo, hi = jobs.WINDOW
    rolled = jobs.rollback_window(spark, sf01)
    reloaded = rolled.unionByName(jobs.domain_event(spark, sf01))
    window = reloaded.filter(F.col("src_batch_id").between(lo, hi)).drop("load_ts")
    expected = jobs.domain_event(spark, sf01).drop("load_ts")
    assert window.exceptAll(expected).count() == 0 and expected.exceptAll(window).count() == 0


_PY_LAYOUTS = [
    (r"\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}", "%d-%m-%Y %H:%M:%S"),
    (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S"),
    (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
    (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d"),
    (r"\d{2}-\d{2}-\d{4}", "%m-%d-%Y"),
    (r"\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}", "%Y.%m.%d %H:%M:%S"),
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}", "%Y-%m-%d %H:%M:%S.%f"),
]


def _python_parse(text):
    if text is None:
        return None
    for shape, fmt in _PY_LAYOUTS:
        if re.fullmatch(shape, text, flags=re.ASCII):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                continue
    return None


_fields = st.tuples(st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24),
                    st.integers(0, 60), st.integers(0, 60), st.integers(0, 999))


@st.composite
def _texts(draw):
    y, m, d, hh, mm, ss, ms = draw(_fields)
    layout = draw(st.integers(0, 8))
    texts = [
        f"{d:02d}-{m:02d}-{y} {hh:02d}:{mm:02d}:{ss:02d}", f"{y}-{m:02d}-{d:02d}T{hh:02d}:{mm:02d}:{ss:02d}",
        f"{y}-{m:02d}-{d:02d}", f"{y}/{m:02d}/{d:02d}", f"{m:02d}-{d:02d}-{y}",
        f"{y}.{m:02d}.{d:02d} {hh:02d}:{mm:02d}:{ss:02d}", f"{y}-{m:02d}-{d:02d} {hh:02d}:{mm:02d}:{ss:02d}.{ms:03d}",
        f"{y}-{m}-{d}", f" {y}-{m:02d}-{d:02d}",
    ]
    return texts[layout]


@settings(max_examples=30, deadline=None)
@given(st.lists(_texts(), min_size=1, max_size=40))
def test_parser_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parsing.parse_timestamp("x")).collect()]
    assert got == [_python_parse(t) for t in texts]

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batchflow.plans import control as ctl

UTC = dt.timezone.utc


def _control(spark, rows):
    # Made-up control rows: batch ids, flags and hours are invented for the test.
    full = []
    for i, (bid, flags, ins, arr, err) in enumerate(rows):
        ts = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=ins)
        full.append(("pas1", flags[0], flags[1], flags[2], bid, None, ts, ts, err, ts, arr))
    return spark.createDataFrame(full, ctl.CONTROL_SCHEMA)


def test_history_selection_needs_digits_and_year(spark):
    c = _control(spark, [
        ("2016_hist", "YNN", 3, [2016010199, 2016123199], None),
        ("2017_hist_x", "YNN", 1, [2017010199, 2017123199], None),
        ("2015_hist", "YNN", 0, [2015010199, 2015123199], None),
        ("hist_2019_reload", "YNN", 0, [2019010199, 2019123199], None),
        ("202401_incr", "YNN", 0, [2024010100, 2024013123], None),
    ])
    assert [r.load_batch_id for r in ctl.select_hist(c).collect()] == ["2016_hist"]
    assert [r.load_batch_id for r in ctl.select_incr(c).collect()] == ["202401_incr"]


def test_window_of_no_batch_is_zero(spark):
    c = _control(spark, [("202401_incr", "YMN", 0, [2024010100, 2024013123], None)])
    row = ctl.batch_window(ctl.select_incr(c)).first()
    assert (row.lo, row.hi, row.batch_count, row.no_batch) == (0, 0, 0, True)


def test_window_uses_min_and_max_of_reversed_array(spark):
    c = _control(spark, [("202401_incr", "YNN", 0, [2024013123, 2024010100], None)])
    assert ctl.window_values(ctl.select_incr(c)) == (2024010100, 2024013123, 1)


@pytest.mark.parametrize("old,outcome,expected", [
    (None, "failure", "Main Code Failed"),
    ("a", "failure", "a Main Code Failed"),
    ("", "failure", "Main Code Failed"),
    ("a", "success", "a"),
    (None, "success", None),
])
def test_error_text_append(spark, old, outcome, expected):
    c = _control(spark, [("202401_incr", "YNN", 0, [1, 2], old)])
    out = ctl.control_update(c, ["202401_incr"], "stage_to_load", outcome, dt.datetime(2025, 1, 1, tzinfo=UTC)).first()
    assert out.error_details == expected
    assert (out.stage_completion_flag, out.transformation_completion_flag, out.refine_completion_flag) == \
        ctl.transition("stage_to_load", outcome)


def test_control_insert_twice_leaves_one_row(spark):
    c = _control(spark, [("202401_incr", "YNN", 0, [1, 2], None)])
    stage = dt.datetime(2024, 7, 2, 1, tzinfo=UTC)
    new = ctl.new_control_row(spark, "pas1", ("Y", "N", "N"), "20240701_incr", stage, [3, 4],
                              dt.datetime(2025, 1, 1, tzinfo=UTC))
    once = ctl.control_upsert(c, new)
    twice = ctl.control_upsert(once, new)
    assert once.count() == 2 and twice.count() == 2
    assert twice.filter(F.col("load_batch_id") == "20240701_incr").count() == 1


def test_control_insert_rejects_null_key(spark):
    c = _control(spark, [("202401_incr", "YNN", 0, [1, 2], None)])
    new = ctl.new_control_row(spark, "pas1", ("Y", "N", "N"), "x", None, [3, 4], dt.datetime(2025, 1, 1, tzinfo=UTC))
    with pytest.raises(ValueError):
        ctl.control_upsert(c, new)


def test_drain_order_counts_each_id_once(spark):
    c = _control(spark, [
        ("20240102_incr", "YNN", 2, [1, 2], None),
        ("20240101_incr", "YNN", 1, [1, 2], None),
        ("20240101_incr", "YNN", 5, [1, 2], None),
        ("20240103_incr", "YMN", 0, [1, 2], None),
    ])
    got = [(r["rank"], r.load_batch_id) for r in ctl.drain_order(c).collect()]
    assert got == [(1, "20240101_incr"), (2, "20240102_incr")]

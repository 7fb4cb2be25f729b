import uuid
from collections import Counter

import pytest

from batchflow.plans.named import NamedTable

COLUMNS = "id string, src_batch_id int, v int"


@pytest.fixture
def table(spark, tmp_path):
    columns = spark.createDataFrame([], COLUMNS).schema
    return NamedTable.create(spark, f"upkeep_{uuid.uuid4().hex[:8]}.events", columns, f"{tmp_path}/events", ["id", "src_batch_id"])


def rows(df):
    return Counter(tuple(row) for row in df.collect())


def test_no_step_loses_or_doubles_a_row(spark, table):
    a = [("x", 2024030401, 1), ("x", 2024030401, 1), ("y", 2024030402, 2), (None, 2024020101, 3), ("w", None, 4)]
    b = [("x", 2024030701, 5), ("z", 2024040101, 6)]
    for part in (a, b):
        table.append(spark.createDataFrame(part, COLUMNS))
    assert rows(table.read()) == Counter(a + b)
    assert table.compact() == [202403] and table.compact() == []
    assert len([group for group, _ in table.pieces() if group == 202403]) == 1
    assert not table.recluster(["id", "src_batch_id"]) and table.recluster(["src_batch_id"])
    assert table.keys == ["src_batch_id"] and rows(spark.table(table.name).drop("row_group", "piece")) == Counter(a + b)
    table.roll_back(2024030700, 2024040123)
    assert rows(table.read()) == Counter(a)
    table.upsert(spark.createDataFrame(b, COLUMNS), ["id"])
    assert rows(table.read()) == Counter([b[0], b[0], b[1]] + a[2:])


def test_a_stopped_step_is_undone_or_completed(spark, table, monkeypatch):
    a, b = [("x", 2024030401, 1), ("y", 2024020401, 1)], [("x", 2024030701, 5), ("y", 2024020401, 6)]
    table.append(spark.createDataFrame(a, COLUMNS))

    def stop(*_):
        raise RuntimeError("stopped")

    for method, left in (("_note", a), ("_complete", b)):
        with monkeypatch.context() as patch:
            patch.setattr(NamedTable, method, stop)
            with pytest.raises(RuntimeError):
                table.upsert(spark.createDataFrame(b, COLUMNS), ["id"])
        assert rows(NamedTable(spark, table.name).read()) == Counter(left)


def test_rows_of_another_schema_are_refused(spark, table):
    with pytest.raises(ValueError):
        table.append(spark.createDataFrame([("x", 1)], "id string, v int"))

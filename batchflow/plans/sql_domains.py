"""Domains that users define by SQL texts of their own, one for each output table.

A text reads the typed entities of a batch window as `<entity>_view` and may translate raw event codes by calling
`event_type_code(raw)`, a SQL function that Spark plans as a join with the code table. Every text stands for itself: one
that fails, or whose result doesn't fit its table, appends nothing and leaves the others to load.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from batchflow.operators.lookup import UNKNOWN_CODE
from batchflow.operators.validate import describe_differences, schema_differences
from batchflow.plans.pipeline import Warehouse
from batchflow.plans.tables import AppendTable

log = logging.getLogger(__name__)

CODE_VIEW, CODE_FUNCTION = "code_values_view", "event_type_code"


def load_table(wh: Warehouse, name: str, columns: T.StructType | None = None) -> AppendTable:
    """The table that the text registered as `name` is loaded to."""
    return AppendTable(wh.spark, f"{wh.root}/{name}_LOAD", columns)


def load_domain(wh: Warehouse, entities: dict[str, DataFrame], code_values: DataFrame, texts: dict[str, str],
                columns: dict[str, T.StructType], run_id: str) -> list[dict]:
    """Append the result of every text in `texts` to its load table, whose columns `columns` declares.

    Returns one status per text: table_name, status (success or fail), rows_appended and error. A run repeated with the
    same `run_id` replaces its rows. Views and function are gone afterwards, whatever happens.
    """
    spark = wh.spark
    views = {f"{name}_view": df for name, df in entities.items()} | {CODE_VIEW: code_values}
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {CODE_FUNCTION}(raw STRING) RETURNS STRING
            RETURN coalesce((SELECT max(code) FROM {CODE_VIEW} WHERE code_set = 'evnt_type' AND raw_value = trim(raw)),
                            '{UNKNOWN_CODE}')""")
        return [_load(load_table(wh, name, columns.get(name)), text, name, run_id) for name, text in sorted(texts.items())]
    finally:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {CODE_FUNCTION}")
        for name in views:
            spark.catalog.dropTempView(name)


def _load(table: AppendTable, text: str, name: str, run_id: str) -> dict:
    status = {"table_name": f"{name}_LOAD", "status": "fail", "rows_appended": 0, "error": None}
    try:
        rows = table.spark.sql(text)
        if differences := schema_differences(rows.schema, table.schema):
            return status | {"error": describe_differences(differences)}
        return status | {"status": "success", "rows_appended": table.append(rows.select(table.schema.fieldNames()), run_id)}
    except Exception as error:  # whatever a user's text raises, the others load
        log.exception("the text of %s failed", name)
        return status | {"error": str(error).partition("\n")[0]}

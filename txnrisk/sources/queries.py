"""Reading the result of a query text over the tables of a folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.tables import WAREHOUSE_TABLES, read_table


@contextmanager
def named_tables(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> Iterator[None]:
    """Let query texts name the tables; the session's own temporary views of these names are back afterwards."""
    temporary = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    before = {name: spark.table(name) for name in names if name in temporary}
    try:
        for name in names:
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        yield
    finally:
        for name in names:
            if name in before:
                before[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def read_query(spark: SparkSession, tables_dir: str, text: str, parameters: Mapping[str, Any] | None = None,
               names: Iterable[str] = WAREHOUSE_TABLES) -> DataFrame:
    """The result of the query ``text``, which names the tables ``names`` and parameters as ``:name``.

    Parameters are bound as values, never pasted into the text; one without
    a value is an error.
    """
    with named_tables(spark, tables_dir, list(names)):
        return spark.sql(text, dict(parameters or {}))

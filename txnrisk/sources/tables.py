"""Reading the warehouse and export tables from a folder of Parquet files.

A tables folder holds one ``<name>.parquet`` file or folder per table.
``catalog:<database>`` in place of a folder names a database of the session's
catalog that holds the tables.
Nothing is read until an action runs, so filters and column selections of
the queries reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_TABLES = ("locations", "customers", "accounts", "agents", "devices",
                    "transactions", "fraud_labels")
EXPORT_TABLES = ("raw_transactions", "balance_log")
ALL_TABLES = WAREHOUSE_TABLES + EXPORT_TABLES
#: With the later deliveries: a batch of transactions and the lines of CSV files.
DELIVERED_TABLES = ALL_TABLES + ("new_transactions", "export_lines")

#: What marks a database instead of a folder.
CATALOG = "catalog:"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    if tables_dir.startswith(CATALOG):
        return spark.table(f"`{tables_dir.removeprefix(CATALOG)}`.`{name}`")
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables as DataFrames."""

    transactions: DataFrame
    fraud_labels: DataFrame
    accounts: DataFrame
    customers: DataFrame
    locations: DataFrame
    devices: DataFrame | None = None
    agents: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Warehouse":
        return cls(**{name: read_table(spark, tables_dir, name) for name in WAREHOUSE_TABLES})

    def replace(self, **tables: DataFrame) -> "Warehouse":
        values = {name: getattr(self, name) for name in WAREHOUSE_TABLES}
        values.update(tables)
        return Warehouse(**values)

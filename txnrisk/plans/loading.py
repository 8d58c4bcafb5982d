"""Warehouse load jobs: from the clean raw export to devices, transactions and labels.

The load publishes devices, transactions and fraud_labels as one run (see
``txnrisk.sources.storage``): readers see all three tables of a load or
none of them, a stopped load leaves nothing visible and a rerun gives the
same tables (every draw is keyed on the seed and the row index).
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import loading, synth
from txnrisk.plans.ingest import clean_raw_rows
from txnrisk.sources import storage
from txnrisk.sources.tables import read_table


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_raw_rows(spark, tables_dir)[0]


def generate_devices(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return loading.generate_devices(read_table(spark, tables_dir, "customers"), seed)


def active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.active_accounts(read_table(spark, tables_dir, "accounts"))


def assign_accounts(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    active = loading.active_accounts(read_table(spark, tables_dir, "accounts"))
    return loading.assign_accounts(_clean(spark, tables_dir), active, seed)


def assign_devices(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    devices = loading.generate_devices(read_table(spark, tables_dir, "customers"), seed)
    return loading.assign_devices(_clean(spark, tables_dir), devices, seed)


def assign_agents(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return loading.assign_agents(_clean(spark, tables_dir), read_table(spark, tables_dir, "agents"), seed)


def build_transactions(spark: SparkSession, tables_dir: str, id_offset: int = 0) -> DataFrame:
    return loading.build_transactions(_clean(spark, tables_dir), id_offset)


def build_fraud_labels(spark: SparkSession, tables_dir: str, id_offset: int = 0) -> DataFrame:
    return loading.build_fraud_labels(_clean(spark, tables_dir), id_offset)


def load_warehouse(spark: SparkSession, tables_dir: str, seed: int = 42, id_offset: int = 0,
                   mode: str = "overwrite", output_dir: str | None = None) -> DataFrame:
    """Load the clean export; returns the transactions as written.

    ``append`` adds a load on top of the committed ones and needs an
    ``id_offset`` above every committed transaction id; its devices get ids
    above every committed device id.
    """
    root = output_dir or f"{storage.shared_dir(spark)}/warehouse"
    device_offset = 0
    if mode == "append" and storage.committed_runs(spark, root):
        top = storage.read_published(spark, root, "transactions").agg(F.max("transaction_id")).collect()[0][0]
        clean = _clean(spark, tables_dir)
        low = clean.agg(F.min("transaction_index")).collect()[0][0]
        if top is not None and low is not None and id_offset + low <= top:
            raise ValueError(f"append needs id_offset above the committed ids (max {top})")
        top_dev = storage.read_published(spark, root, "devices").agg(F.max("device_id")).collect()[0][0]
        device_offset = (top_dev or 0) + 1
    # The clean rows feed four branches (accounts, devices, agents, facts).
    clean = _clean(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = loading.warehouse_load(
            clean, read_table(spark, tables_dir, "accounts"),
            read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "agents"),
            seed=seed, id_offset=id_offset, device_id_offset=device_offset,
            load_time=datetime.now().replace(microsecond=0))
        run = storage.publish(spark, root, tables, mode=mode)
    finally:
        clean.unpersist()
    return spark.read.parquet(f"{root}/run={run}/transactions")


def upsert_fraud_labels(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the clean export's labels into fraud_labels and publish the new table."""
    root = output_dir or f"{storage.shared_dir(spark)}/fraud_labels"
    merged = loading.upsert_labels(_clean(spark, tables_dir), read_table(spark, tables_dir, "transactions"),
                                   read_table(spark, tables_dir, "fraud_labels"))
    run = storage.publish(spark, root, {"fraud_labels": merged})
    return spark.read.parquet(f"{root}/run={run}/fraud_labels")


def randomize_created_at(spark: SparkSession, tables_dir: str, seed: int = 42,
                         output_dir: str | None = None) -> DataFrame:
    """Write transactions with a seeded uniform created_at in 2024 to a new table."""
    root = output_dir or f"{storage.shared_dir(spark)}/transactions_created_at"
    out = loading.randomize_created_at(read_table(spark, tables_dir, "transactions"), seed)
    run = storage.publish(spark, root, {"transactions": out})
    return spark.read.parquet(f"{root}/run={run}/transactions")


def generate_labelled_transactions(spark: SparkSession, tables_dir: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """``n`` synthetic labelled transactions over the folder's locations, by default as many as the raw export has rows."""
    n = read_table(spark, tables_dir, "raw_transactions").count() if n is None else n
    return synth.generate_transactions(spark, n, read_table(spark, tables_dir, "locations"), seed)


ACTIVE_ACCOUNTS_SQL = """
SELECT account_id, network, currency FROM accounts WHERE account_status = 'active'
"""

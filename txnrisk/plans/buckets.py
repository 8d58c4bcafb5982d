"""The warehouse as catalog tables in which labels lie beside their transactions.

Every labelled report and model joins the two largest tables on
transaction_id.  Written in equal buckets of that key, they are joined
bucket by bucket, without moving either over the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.storage import new_run_id, shared_dir
from txnrisk.sources.tables import WAREHOUSE_TABLES, read_table

BUCKETED = {"transactions": "transaction_id", "fraud_labels": "transaction_id"}


def bucket_warehouse(spark: SparkSession, tables_dir: str, database: str | None = None, buckets: int | None = None) -> DataFrame:
    """Write the warehouse tables to ``database`` (a new one by default), transactions and labels in buckets.

    Returns each table's database, name, buckets (null if it has none) and
    rows.  Every job runs over them when given ``catalog:<database>`` as its
    tables folder.  ``buckets`` is the session's number of shuffle partitions
    by default; choose it so that a bucket of transactions fits into a task.
    """
    database = database or "txnrisk_" + new_run_id().replace("-", "_").lower()
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{shared_dir(spark)}/databases/{database}'")
    rows = []
    for name in WAREHOUSE_TABLES:
        table, key = read_table(spark, tables_dir, name), BUCKETED.get(name)
        if key:  # one file a bucket, so that its order holds for the whole bucket
            writer = table.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        else:
            writer = table.write
        writer.format("parquet").saveAsTable(f"`{database}`.`{name}`")
        rows.append((database, name, buckets if key else None, spark.table(f"`{database}`.`{name}`").count()))
    return spark.createDataFrame(rows, "database string, table string, buckets int, rows long")

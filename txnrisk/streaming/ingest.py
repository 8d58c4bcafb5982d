"""Streaming ingest of the raw export.

Each arriving row is trimmed, mapped to known spellings and checked exactly
as the batch ingest does (``txnrisk.operators.ingest``).  Invalid rows go to
a quarantine sink as they arrive.  Valid rows are deduplicated on a 256-bit
digest of all fourteen normalised columns: the digests live in the streaming
state store, sharded by key across tasks and saved with every checkpoint,
so a row seen before a stop is still known after the restart.  Both sinks
are file sinks, which commit each micro-batch exactly once.

Unlike the batch job, a transaction_index with two different valid rows
keeps both: a streamed row cannot be withdrawn once written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import ingest
from txnrisk.sources.schemas import RAW_TRANSACTIONS
from txnrisk.streaming.files import file_stream


def raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, RAW_TRANSACTIONS, max_files_per_trigger)


def start_ingest(stream: DataFrame, vocab: dict, clean_path: str, quarantine_path: str,
                 checkpoint_root: str, available_now: bool = True):
    """Start the clean and quarantine queries; returns both StreamingQuery handles."""
    checked = ingest.validated(stream, vocab)
    cols = ingest.RAW_COLUMNS
    valid = (checked.where(F.col("reason").isNull()).drop("reason")
             # JSON leaves nulls out but names the other fields, so it tells apart which field is null.
             .withColumn("_digest", F.unhex(F.sha2(F.to_json(F.struct(*cols)), 256)))
             .dropDuplicates(["_digest"])
             .select(*cols))
    invalid = checked.where(F.col("reason").isNotNull())

    def run(df, path, name):
        w = (df.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{checkpoint_root}/{name}").outputMode("append"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    return run(valid, clean_path, "clean"), run(invalid, quarantine_path, "quarantine")

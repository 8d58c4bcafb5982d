"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before it kept, and the folder of tables.  ``run`` applies
them to the folder's documents and writes each stage's result to the shared
output folder before the next one reads it, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.decontamination import drop_leaks
from txnrisk.llm.near_duplicates import drop_near_duplicates
from txnrisk.llm.packing import pack_documents
from txnrisk.llm.personal_data import redact_documents
from txnrisk.llm.quality_rules import keep_good_documents
from txnrisk.llm.queries import END_OF_DOCUMENT, tokenizer_file
from txnrisk.sources.storage import new_run_id, shared_dir
from txnrisk.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the weighted quality rules reject."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return redact_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)


STAGES = [("quality_rules", quality_rules), ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("personal_data", personal_data), ("packing", packing)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; returns the packed pieces."""
    folder, docs = f"{shared_dir(spark)}/corpus/{new_run_id()}", read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""The corpus jobs: each takes a Spark session and a folder of tables and returns its result for the whole table."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.decontamination import leaked_items
from txnrisk.llm.html_text import extract_main_text
from txnrisk.llm.licences import licence_scan
from txnrisk.llm.line_quality import quality_scores, train_field
from txnrisk.llm.manifest import folded, merkle_manifest, proof_digest, row_digest
from txnrisk.llm.near_duplicates import near_duplicates
from txnrisk.llm.packing import pack_documents
from txnrisk.llm.personal_data import BASE_KINDS, personal_data
from txnrisk.llm.quality_rules import quality_by_rules
from txnrisk.llm.sharding import even_layout, shard_documents
from txnrisk.llm.token_counts import token_counts
from txnrisk.llm.toxicity import toxicity_scores, train_toxicity
from txnrisk.llm.whitening import whitened_vectors
from txnrisk.sources.tables import read_table

SHARDS = 24
#: The id that ends each packed document.
END_OF_DOCUMENT = 1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality by a model of its lines; a fifth of the documents is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    field = train_field(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality_scores(docs, field).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _written(spans: str) -> Column:
    """Spans as kind:start:end with commas between them."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document has personal data."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_written("base_spans"), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and the verdict of the weighted quality rules."""
    return quality_by_rules(read_table(spark, tables_dir, "documents"))


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that each document is or declares."""
    return licence_scan(read_table(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place among 24 shards, and its shard if one more were added."""
    now, grown = (even_layout(shards, built=SHARDS) for shards in (SHARDS, SHARDS + 1))
    placed = shard_documents(read_table(spark, tables_dir, "documents"), now, grown)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return (extract_main_text(read_table(spark, tables_dir, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates by pairs of neighbouring words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates along the 32 strongest components, each of variance 1."""
    rows, model, error = whitened_vectors(read_table(spark, tables_dir, "embeddings"), most=32)
    shares = F.array(*map(F.lit, (model.eigenvalues / (model.trace or 1.0)).tolist())).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", F.element_at(shares, F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error"))


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's Merkle proof, checked against a fifth of the texts with their capitals lowered."""
    def digest(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, digest(lowered))
    leaves = read_table(spark, tables_dir, "documents").select("doc_id", "source", digest(F.col("text")).alias("leaf"), tampered.alias("tampered"))
    found = (merkle_manifest(leaves, "source", "doc_id", "leaf")
             .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                     folded(F.col("path"), F.coalesce("tampered", "leaf")).alias("folded_root")))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity by its words, disguised ones restored; a fifth of the documents is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

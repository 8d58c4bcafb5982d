"""Reading delivered CSV files whose columns may come in any order and whose lines may be damaged.

The first line of each file names its columns.  Files with the same column
order are read together, line by line, so that a damaged line can be kept as
it was delivered instead of stopping the job.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How a value of each type is written, without the white space around it.
WRITTEN = {"bigint": r"[+-]?[0-9]+", "int": r"[+-]?[0-9]+", "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)",
           "boolean": r"(?i)true|false", "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"}


def headers(spark: SparkSession, files: str, columns: list[str]) -> dict[str, list[str]]:
    """The files below ``files`` by their first line, which names the columns in any order."""
    lines = spark.read.text(files).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"),
                                          F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header")).collect()  # a row for each file
    found: dict[str, list[str]] = {}
    for file, header in sorted(first):
        if sorted(_names(header)) != sorted(columns):
            raise ValueError(f"{file} does not start with a line that names the columns {', '.join(columns)}")
        found.setdefault(header, []).append(unquote(file))
    return found


def _names(header: str) -> list[str]:
    return next(csv.reader([header]), [])


def _lines(spark: SparkSession, header: str, files: list[str]) -> DataFrame:
    """All lines but the first of each file, blank ones too; ``header`` is that first line.

    Lines read as text come in no known order, so of the lines equal to the
    header one for each file is left out, and further ones stay.
    """
    lines = spark.read.text(files).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    again = lines.where(F.col("line") == header).groupBy("file").count()
    return (lines.where(F.col("line") != header).select("line")
            .union(again.select(F.explode(F.array_repeat(F.lit(header), (F.col("count") - 1).cast("int"))))))


def _value(field: T.StructField) -> tuple[Column, Column]:
    """A field's typed value, and whether its text is a value of the type."""
    text, kind = F.col(f"fields.{field.name}"), field.dataType.simpleString()
    if kind == "string":
        return text, F.lit(True)
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    value = trimmed.try_cast(field.dataType)
    return value, text.isNull() | trimmed.rlike(f"^(?:{WRITTEN[kind]})$") & value.isNotNull()


def read_deliveries(spark: SparkSession, files: str, schema: T.StructType, needed: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The typed rows of the CSV files below ``files``, and the damaged lines as ``line`` and ``reason``.

    A line is damaged if it is blank, has more or fewer fields than its file has
    columns, a value is not of its column's type, or one of the ``needed``
    columns is empty.  Empty fields are null.
    """
    parts = []
    for header, of in headers(spark, files, schema.names).items():
        fields = ", ".join(f"`{n}` string" for n in (*_names(header), "_damaged"))
        parts.append(_lines(spark, header, of).select("line", F.from_csv(
            "line", fields, {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": "_damaged"}).alias("fields"))
            .select("line", F.struct(*(f"fields.{n}" for n in (*schema.names, "_damaged"))).alias("fields")))
    if not parts:
        return spark.createDataFrame([], schema), spark.createDataFrame([], "line string, reason string")
    values = {f.name: _value(f) for f in schema.fields}
    reason = F.coalesce(F.when(~F.col("line").rlike(r"\S"), "blank line"), F.when(F.col("fields._damaged").isNotNull(), "wrong number of fields"),
                        *(F.when(F.col(f"fields.{n}").isNull(), f"{n} missing") for n in needed),
                        *(F.when(~valid, f"{n} malformed") for n, (_, valid) in values.items()))
    rows = reduce(DataFrame.unionByName, parts).withColumn("reason", reason)
    return (rows.where("reason is null").select(*(value.alias(n) for n, (value, _) in values.items())),
            rows.where("reason is not null").select("line", "reason"))

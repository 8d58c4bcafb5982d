"""Row keys for tables without a key column.

A keyless log can hold exact repeats, and one repeated row may be a large
share of the table.  ``with_copy_key`` gives each row a key made of a
96-bit content hash and a copy index 0..m-1 among the m identical rows.
Copies are spread over ``SALTS`` salt values by their position in the scan,
counted per (hash, salt), and the small count table is prefix-summed per
hash, so numbering a hot row never lands in one task.  The set of keys of a
row's copies is always 0..m-1, so anything keyed on them (such as a split)
does not depend on how the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64


def with_copy_key(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    cols = cols or df.columns
    h1 = F.xxhash64(*[F.col(c) for c in cols])
    h2 = F.hash(*[F.col(c) for c in cols])
    salted = (df.withColumn("_h1", h1).withColumn("_h2", h2)
              .withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS))))
    per_salt = salted.groupBy("_h1", "_h2", "_salt").count()
    w = Window.partitionBy("_h1", "_h2").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_salt.select("_h1", "_h2", "_salt",
                              F.coalesce(F.sum("count").over(w), F.lit(0)).alias("_offset"))
    numbered = salted.join(offsets, ["_h1", "_h2", "_salt"], "inner")
    idx = F.row_number().over(Window.partitionBy("_h1", "_h2", "_salt").orderBy("_h1")) - 1
    return (numbered.withColumn("copy_index", (F.col("_offset") + idx).cast("long"))
            .withColumnRenamed("_h1", "row_hash").withColumnRenamed("_h2", "row_hash2")
            .drop("_salt", "_offset"))


def spread_nulls(key: str, row: str) -> Column:
    """The long column ``key`` with a negative hash of ``row`` in place of null.

    As a join key it deals rows without a key out over all tasks.  The join
    needs ``key IS NOT NULL`` as a further condition.
    """
    return F.coalesce(F.col(key), -F.abs(F.hash(row).cast("long")) - 1)

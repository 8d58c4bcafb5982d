"""Exact order statistics and cumulative counts without one huge partition.

A window ordered over a whole group puts the group in one task; the fraud
label's legitimate class alone is ~95% of all rows.  Instead:

1. count rows per distinct (group, value) - partial aggregation shrinks
   repeated values (a hot value is one row after this step);
2. sort the distinct values into range buckets of about ``ROWS_PER_BUCKET``
   values, as many as they need, and checkpoint them, so that every later
   stage sees the same buckets even when a stage is recomputed;
3. total each bucket and prefix-sum the small bucket table;
4. run the ordered window within (group, bucket) only.

``quantiles_from_counts`` first finds the bucket that holds each wanted rank
and windows only those buckets.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.sources import storage

# Distinct values one ordered window task handles comfortably.
ROWS_PER_BUCKET = 200_000


def _with_buckets(vc: DataFrame, groups: list[str], value: str, buckets: int | None) -> DataFrame:
    """Number the range buckets of the distinct values in ``_bucket``, in the order of the values."""
    buckets = buckets or 1 + vc.count() // ROWS_PER_BUCKET
    if buckets == 1:
        return vc.withColumn("_bucket", F.lit(0))
    storage.ensure_checkpoint_dir(vc.sparkSession)
    return vc.repartitionByRange(buckets, *groups, value).withColumn("_bucket", F.spark_partition_id()).checkpoint()


def cumulative_counts(df: DataFrame, groups: list[str], value: str,
                      counts: dict[str, object] | None = None,
                      buckets: int | None = None) -> DataFrame:
    """Per distinct non-null (group, value): the counts and the counts strictly below.

    ``counts`` maps an output name to a 0/1 (or weight) column of ``df``;
    by default one count ``n`` of all rows.  For each name ``c`` the result
    has ``c`` (rows at this value) and ``c_below`` (rows of the group with a
    smaller value).
    """
    counts = counts or {"n": F.lit(1)}
    base = df.where(F.col(value).isNotNull())
    vc = base.groupBy(*groups, value).agg(*[F.sum(expr).alias(name) for name, expr in counts.items()])
    vb = _with_buckets(vc, groups, value, buckets)
    totals = vb.groupBy(*groups, "_bucket").agg(*[F.sum(n).alias(f"_t_{n}") for n in counts])
    w_b = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_bucket", *[
        F.coalesce(F.sum(f"_t_{n}").over(w_b), F.lit(0)).alias(f"_o_{n}") for n in counts])
    off = offsets.select(*[F.col(g).alias(f"_k_{g}") for g in groups],
                         F.col("_bucket").alias("_k_bucket"), *[f"_o_{n}" for n in counts])
    cond = reduce(lambda a, b: a & b,
                  [vb[g].eqNullSafe(F.col(f"_k_{g}")) for g in groups] + [vb["_bucket"] == F.col("_k_bucket")])
    joined = vb.join(off, cond, "inner")
    w_v = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = joined.select(*groups, value, *counts, *[
        (F.col(f"_o_{n}") + F.coalesce(F.sum(n).over(w_v), F.lit(0))).alias(f"{n}_below") for n in counts])
    return out


def value_counts(df: DataFrame, groups: list[str], value: str, extra: dict | None = None) -> DataFrame:
    """Rows per distinct non-null (group, value), persisted for repeated use.

    ``extra`` maps names to further per-row expressions summed per value.
    The caller unpersists the result.
    """
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(e).alias(k) for k, e in (extra or {}).items()]
    return (df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(*aggs)
            .persist(StorageLevel.MEMORY_AND_DISK))


MAX_RANKS = 10_000


def _group_match(groups: list[str], values) -> object:
    cond = F.lit(True)
    for g, v in zip(groups, values):
        cond = cond & F.col(g).eqNullSafe(F.lit(v))
    return cond


def quantiles_from_counts(vc: DataFrame, groups: list[str], value: str, count: str, ranks: list[tuple],
                          buckets: int | None = None) -> list[tuple]:
    """Exact order statistics from a table of counts per distinct (group, value).

    ``ranks`` lists (group values..., rank) tuples; they are few (at most
    ``MAX_RANKS``) and become literal conditions, so locating them needs no
    join.  With one
    bucket a single ordered window per group runs; otherwise only the
    buckets that hold a wanted rank are windowed.  Returns the few picked
    (group values..., rank, value) tuples.
    """
    wanted_ranks = sorted(set(tuple(r) for r in ranks), key=repr)
    if len(wanted_ranks) > MAX_RANKS:
        raise ValueError(f"more than {MAX_RANKS} ranks wanted")
    if not wanted_ranks:
        return []
    vb = _with_buckets(vc, groups, value, buckets)
    totals = vb.groupBy(*groups, "_bucket").agg(F.sum(count).alias("_t"))
    w_b = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_o", F.coalesce(F.sum("_t").over(w_b), F.lit(0)))
    # (group values, bucket, bucket offset) of every bucket holding a wanted rank
    hold = F.lit(False)
    for wr in wanted_ranks:
        r = wr[-1]
        hold = hold | (_group_match(groups, wr[:-1]) & (F.col("_o") <= r) & (F.lit(r) < F.col("_o") + F.col("_t")))
    cells = [tuple(x) for x in offsets.where(hold).select(*groups, "_bucket", "_o").collect()]
    if not cells:
        return []
    in_cell = F.lit(False)
    offset = F.lit(None).cast("long")
    for cell in cells:
        m = _group_match(groups, cell[:-2]) & (F.col("_bucket") == F.lit(cell[-2]))
        in_cell = in_cell | m
        offset = F.when(m, F.lit(int(cell[-1]))).otherwise(offset)
    w_v = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    located = (vb.where(in_cell)
               .withColumn("_below", offset + F.coalesce(F.sum(count).over(w_v), F.lit(0))))
    picks = F.array(*[F.when(_group_match(groups, wr[:-1]), F.lit(wr[-1])) for wr in wanted_ranks])
    picked = (located.select(*groups, value, count, "_below", F.explode(picks).alias("rank"))
              .where(F.col("rank").isNotNull() & (F.col("_below") <= F.col("rank"))
                     & (F.col("rank") < F.col("_below") + F.col(count)))
              .select(*groups, "rank", F.col(value).alias("value")))
    return [tuple(x) for x in picked.collect()]

"""A Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each row.

Rows are leaves.  The leaves of each tree (say, of each source) are ranked,
and the digits of the rank in base 16 name a leaf's place on every level.
Within blocks of 4,096 leaves the digits are grouped away one after the
other: each group's nodes nest in an array, and their joint digest is the node
above them.  The blocks' own digests are leaves of the next stage.  Exploding
the nested arrays again, level by level, finds each leaf's siblings beside it,
so proofs need no join between leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.sources.storage import saved


#: Children of a node, and levels that nest within one row.
WIDTH, LEVELS = 16, 3
BLOCK = WIDTH ** LEVELS
_PATH = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values: each as its length in UTF-8 bytes, a colon and its text, or a dash if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(path: Column, leaf: Column) -> Column:
    """The root that a leaf and the siblings of its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf's level to the root's and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree from 0 by ``key`` and digest, and add the tree's ``total``.

    Rows are spread by ranges of the order, so a large tree takes many tasks;
    only the ranges' sizes are added up per tree.
    """
    order = ["tree", "key", "digest"]
    placed = saved(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    ranges = placed.groupBy(F.col("tree").alias("of"), part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("of")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("of", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return (placed.join(ranges, placed["tree"].eqNullSafe(ranges["of"]) & (part == ranges["part"]))
            .select("tree", (F.col("place") + F.col("shift")).alias("rank"), "total", "digest", "item"))


def _blocks(nodes: DataFrame, most: int) -> DataFrame:
    """Nest ranked nodes in blocks: ``tree``, ``block``, ``total``, ``nodes``, the ``path`` above the block and the tree's ``top``."""
    digits = [F.floor(F.col("rank") / WIDTH ** level).cast("long") % WIDTH for level in range(LEVELS)]
    rows = (nodes.select("tree", "total", F.floor(F.col("rank") / BLOCK).cast("long").alias("block"), "digest", "item",
                         *(d.cast("int").alias(f"digit{level}") for level, d in enumerate(digits)))
            .repartition("tree", "block"))
    inner = "item"
    for level in range(LEVELS):
        above = [f"digit{n}" for n in range(level + 1, LEVELS)]
        rows = (rows.groupBy("tree", "total", "block", *above)
                .agg(F.sort_array(F.collect_list(F.struct(F.col(f"digit{level}").alias("digit"), "digest", F.col(inner).alias("inner")))).alias("nodes"))
                .withColumn("digest", F.when(F.col("total") > WIDTH ** level, F.sha2(F.array_join("nodes.digest", ""), 256))
                            .otherwise(F.col("nodes")[0]["digest"])))
        inner = "nodes"
    rows = saved(rows)
    if most <= BLOCK:
        return rows.select("tree", "block", "total", "nodes", F.array().cast(_PATH).alias("path"), F.col("digest").alias("top"))
    above = _opened(_blocks(rows.select("tree", F.col("block").alias("rank"), F.ceil(F.col("total") / BLOCK).alias("total"), "digest",
                                        F.col("block").alias("item")), -(-most // BLOCK)))
    above = above.select(F.col("tree").alias("of"), F.col("item").alias("at"), "path", "top")
    return (rows.join(above, rows["tree"].eqNullSafe(above["of"]) & (rows["block"] == above["at"]))
            .select("tree", "block", "total", "nodes", "path", "top"))


def _opened(blocks: DataFrame) -> DataFrame:
    """One row for each node of the blocks: ``tree``, ``item``, ``digest``, the whole ``path`` and ``top``, and further columns of ``blocks``."""
    kept = [c for c in blocks.columns if c not in ("nodes", "path", "block")]
    rows = blocks
    for level in reversed(range(LEVELS)):
        rows = rows.select(*kept, "path", "nodes", F.posexplode("nodes").alias("at", "node"))
        digests = F.col("nodes.digest")
        siblings = F.struct(F.array_join(F.slice(digests, F.lit(1), F.col("at")), "").alias("left"),
                            F.array_join(F.slice(digests, F.col("at") + 2, F.lit(WIDTH)), "").alias("right"))
        path = F.when(F.col("total") > WIDTH ** level, F.concat(F.array(siblings), "path")).otherwise(F.col("path"))
        rows = rows.select(*kept, path.alias("path"), F.col("node.digest").alias("digest"), F.col("node.inner").alias("nodes"))
    return rows.withColumnRenamed("nodes", "item").drop("total")


def _largest(ranked: DataFrame) -> int:
    return ranked.agg(F.max("total")).first()[0] or 0


def merkle_manifest(leaves: DataFrame, tree: str, key: str, digest: str = "digest") -> DataFrame:
    """Build one tree for each value of ``tree``, and one above all of them; return every row with its proof.

    In each tree the rows go by ``key`` (null first), rows of equal key by
    ``digest``.  While several nodes remain, each run of 16 becomes the digest
    of its nodes.  The trees' tops, ordered by ``tree`` (null first), are
    joined in the same way.  Returns the columns of ``leaves`` with
    ``subroot``, ``root`` and ``path``: for each level the siblings to the
    left and to the right, as ``folded`` and ``proof_digest`` take them.
    Columns with these three names are replaced.  Repeated rows are leaves of
    their own.  An empty table gives an empty result.
    """
    leaves = leaves.drop("subroot", "root", "path")
    # Ordering by ranges reads its input twice, so the digests are written first.
    ranked = _ranked(saved(leaves.select(F.col(tree).alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("item"))))
    blocks = _blocks(ranked, _largest(ranked))
    tops = _ranked(blocks.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("top").alias("digest"),
                                                    F.struct(F.col("tree").alias("of")).alias("item")))
    roots = _opened(_blocks(tops, _largest(tops))).select("item.of", F.col("path").alias("over"), F.col("top").alias("root"))
    joined = blocks.join(roots, blocks["tree"].eqNullSafe(roots["of"])).select(
        "total", "nodes", F.concat("path", "over").alias("path"), F.col("top").alias("subroot"), "root")
    return _opened(joined).select("item.*", "subroot", "root", "path")

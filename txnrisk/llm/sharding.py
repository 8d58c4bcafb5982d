"""Placing documents in shards by a hierarchical weighted hash tree.

A document descends from the root over regions and racks to a shard.  At
each node every child draws an exponential variable keyed on the document and
divided by the child's weight, and the smallest draw wins, so a subtree gets
rows in proportion to its weight.  When weights change, rows move only into
or out of the subtrees whose weights changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.keyed import uniform
from txnrisk.sources.storage import saved

#: {region: {rack: {shard: weight}}}
Layout = dict[str, dict[str, dict[int, float]]]
#: Rows that are numbered together.
SLOT_ROWS = 5_000


def even_layout(shards: int, built: int | None = None, per_rack: int = 4, racks: int = 2) -> Layout:
    """Shards 0 to ``shards`` - 1 with equal weights, filling racks and regions in order.

    Shards from ``built`` on were added later.  Each stands in a region of its
    own, so it takes rows only into itself: with the same ``built``, the
    layouts of growing numbers of shards follow from each other.
    """
    layout: Layout = {}
    for shard in range(shards):
        added = built is not None and shard >= built
        region = layout.setdefault(f"region-of-{shard}" if added else f"region-{shard // (per_rack * racks)}", {})
        region.setdefault(f"rack-of-{shard}" if added else f"rack-{shard // per_rack}", {})[shard] = 1.0
    return layout


def shard_of(key: Column, layout: Layout) -> Column:
    """The shard that ``layout`` gives to ``key``; the same key always gets the same shard."""
    children = {"": {r: sum(sum(s.values()) for s in racks.values()) for r, racks in layout.items()}}
    for region, racks in layout.items():
        children[region] = {f"{region}/{rack}": sum(shards.values()) for rack, shards in racks.items()}
        children |= {f"{region}/{rack}": {str(s): w for s, w in shards.items()} for rack, shards in racks.items()}
    known = F.create_map(*(x for node, below in children.items() for x in (
        F.lit(node), F.array(*(F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in below.items())))))

    def draw(child: Column) -> Column:
        u = F.lit(1.0) - uniform(0, "shard", key, child["name"])
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in range(3):
        node = F.array_min(F.transform(F.element_at(known, node), draw))["name"]
    return node.cast("int")


def shard_documents(docs: DataFrame, layout: Layout, grown: Layout | None = None) -> DataFrame:
    """Give every document a shard and a slot in it.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 for the key),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, ... without gaps in each
    shard) and ``grown_shard`` (the shard under the layout ``grown``, else
    null).  A null text counts as empty.  Rows with the same doc_id share a
    shard, each with its own slot; so do rows with a null doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    placed = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"), shard_of(F.col("doc_id"), layout).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard")))
    shards = sum(len(s) for racks in layout.values() for s in racks.values())
    parts = 1 + placed.count() // (shards * SLOT_ROWS)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).cast("int"))
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = counts.selectExpr("shard", "part", "sum(n) over (partition by shard order by part) - n as before")
    return (placed.selectExpr("*", "row_number() over (partition by shard, part order by doc_id, text_crc32) - 1 as place")
            .join(before, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"), "grown_shard"))

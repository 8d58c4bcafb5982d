"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Every text becomes its set of word shingles.  Two permutations give the
whole signature: the first scatters the shingles, the second is shifted
circularly by one place for each further coordinate.  Coordinates are
banded, and texts that share a band are compared on their full sets.

Instead of all pairs of a band, each text is first compared with one member
only.  Texts that this leaves in different components although they share a
band are then compared with each other in blocks of bounded size, so no link
between components is lost, and large groups of copies cost about one
comparison a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.words import distinct, hash_windows, hash_words, mix, slices, split_words
from txnrisk.operators.components import components
from txnrisk.sources.storage import saved

#: A pair of similarity 0.8 shares none of 30 bands of 5 coordinates with a probability of 7 in a million.
BANDS, BAND_ROWS = 30, 5
#: Distinct shingles that one block of texts may hold while its texts are compared; each text counts as some more.
BLOCK_SHINGLES, TEXT_WEIGHT = 300_000, 100
_HASH_BITS = np.uint64(52)


def _permute(x: np.ndarray, spare: np.ndarray, one: int, two: int) -> None:
    """A fixed permutation of the 32-bit numbers, in place."""
    for shift, factor in ((16, one), (15, two)):
        np.right_shift(x, np.uint32(shift), out=spare)
        np.bitwise_xor(x, spare, out=x)
        np.multiply(x, np.uint32(factor), out=x)
    np.right_shift(x, np.uint32(16), out=spare)
    np.bitwise_xor(x, spare, out=x)


def signatures(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """MinHash coordinates (size x sets) of sets of 32-bit values; ``starts`` holds each set's first position."""
    scattered, spare = values.astype(np.uint32), np.empty(len(values), np.uint32)
    _permute(scattered, spare, 0x7FEB352D, 0x846CA68B)
    out, shifted = np.empty((size, len(starts)), np.uint32), np.empty_like(scattered)
    for k in range(size):
        np.add(scattered, np.uint32(k), out=shifted)
        _permute(shifted, spare, 0x85EBCA6B, 0xC2B2AE35)
        out[k] = np.minimum.reduceat(shifted, starts) if len(starts) else 0
    return out


def keyed_shingles(texts: pa.Array, size: int) -> np.ndarray:
    """Distinct shingles of at most 4,096 texts, sorted: the text's place in the upper 12 bits, a hash in the lower 52."""
    words, starts = split_words(texts, lower=True)
    hashes, counts = hash_words(words), np.diff(starts)
    windows = hash_windows(hashes, size)
    text_of = np.repeat(np.arange(len(counts)), counts)[:len(windows)]
    whole = np.arange(len(windows)) + size <= starts[text_of + 1]
    keys, owners = [windows[whole]], [text_of[whole]]
    for row in np.flatnonzero((counts > 0) & (counts < size)).tolist():  # the whole text is one shingle
        keys.append(hash_windows(hashes[starts[row]:starts[row + 1]], int(counts[row])))
        owners.append(np.array([row]))
    owner = np.concatenate(owners).astype(np.uint64)
    return distinct((owner << _HASH_BITS) | (np.concatenate(keys) >> (np.uint64(64) - _HASH_BITS)))


def _per_text(keyed: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount((keyed >> _HASH_BITS).astype(np.int64), minlength=texts)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes (52 bits) of all texts in text order, and each text's number of them."""
    keyed = keyed_shingles(texts, size)
    return keyed & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), _per_text(keyed, len(texts))


def _describe(size: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shingles, counts = shingle_sets(part.column("text"), size)
            filled = counts > 0
            first = (np.cumsum(counts) - counts)[filled]
            coordinates = signatures(shingles & np.uint64(0xFFFFFFFF), first, BANDS * BAND_ROWS).astype(np.uint64)
            bands, digests = np.zeros((len(counts), BANDS), np.uint64), np.zeros((2, len(counts)), np.uint64)
            for band in range(BANDS):
                value = np.full(len(first), band, np.uint64)
                for row in coordinates[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
                    value = mix(value + row)
                bands[filled, band] = value
            if len(first):
                for k in range(2):
                    digests[k, filled] = np.add.reduceat(mix(shingles + np.uint64(k)), first)
            ends = np.concatenate([[0], np.cumsum(np.where(filled, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("version"), pa.array(counts.astype(np.int64)), *(pa.array(d.view(np.int64)) for d in digests),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[filled].ravel().view(np.int64)))],
                names=["doc_id", "version", "n_shingles", "digest_a", "digest_b", "bands"])
    return rows


def _similar(common: np.ndarray, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def _confirm(size: int, percent: int):
    """Keep pairs (a, b, text_a, text_b) whose full sets are similar."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text_a", "text_b"):
            one, other = (keyed_shingles(part.column(c), size) for c in ("text_a", "text_b"))
            common, a, b = (_per_text(keyed, len(part)) for keyed in (np.intersect1d(one, other, assume_unique=True), one, other))
            yield part.select(["a", "b"]).filter(pa.array(_similar(common, a, b, percent)))
    return rows


def _compare_block(size: int, percent: int):
    """Links between texts of one block that lie in different components; one link joins two components.

    A pair is compared in the first band it shares and only if the sizes of
    its sets allow the similarity.  Only texts of such pairs are split.
    """
    def rows(table: pa.Table) -> pa.Table:
        counts, label, asks, answers = (table.column(c).to_numpy() for c in ("n_shingles", "component", "asks", "answers"))
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        here = np.flatnonzero(bands[0] == table.column("band")[0].as_py())[0]
        first, label, answering, waiting = label, label.copy(), np.flatnonzero(answers), []
        for x in np.flatnonzero(asks).tolist():
            near = answering[(label[answering] != label[x]) & (100 * np.minimum(counts[answering], counts[x])
                                                               >= percent * np.maximum(counts[answering], counts[x]))]
            near = near[(bands[near] == bands[x]).argmax(axis=1) == here]
            if len(near):
                waiting.append((x, near))
        found = []
        if waiting:
            used = np.unique(np.concatenate([near for _, near in waiting] + [[x for x, _ in waiting]]))
            texts = table.select(["text"]).take(pa.array(used)).combine_chunks().to_batches()
            shingles = np.concatenate([shingle_sets(part.column("text"), size)[0] for part in slices(texts)])
            codes = np.unique(shingles, return_inverse=True)[1]
            starts = np.zeros(len(counts), np.int64)
            starts[used] = np.cumsum(counts[used]) - counts[used]
            own = np.zeros(codes.max() + 1, np.uint8)
            for x, near in waiting:
                near = near[label[near] != label[x]]
                if not len(near):
                    continue
                own[codes[starts[x]:starts[x] + counts[x]]] = 1
                sizes = counts[near]
                ends = np.cumsum(sizes)
                places = np.arange(ends[-1]) + np.repeat(starts[near] - ends + sizes, sizes)
                common = np.add.reduceat(own[codes[places]], ends - sizes, dtype=np.int64)
                own[codes[starts[x]:starts[x] + counts[x]]] = 0
                for y in near[_similar(common, sizes, counts[x], percent)].tolist():
                    if label[x] != label[y]:
                        found.append((first[x], first[y]))
                        label[label == label[y]] = label[x]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return rows


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The result of ``near_duplicates`` with ``version``, a hash of each row's text."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    sets = saved(docs.mapInArrow(_describe(size), "doc_id long, version long, n_shingles long, digest_a long, digest_b long, bands array<long>"))
    same = ["digest_a", "digest_b", "n_shingles"]
    classes = saved(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                    .agg(F.min(F.struct("doc_id", "version")).alias("first"), F.first("bands").alias("bands"))
                    .select(F.monotonically_increasing_id().alias("node"), *same, "first.*", "bands"))
    banded = classes.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = saved(banded.groupBy("band").agg(F.count(F.lit(1)).alias("members"), F.min(F.struct("node", "n_shingles")).alias("centre"))
                   .where("members > 1"))
    buckets = saved(banded.join(shared, "band").select("band", "node", "n_shingles", "centre"))
    needed = buckets.select("node").distinct().join(classes.select("node", "doc_id", "version", "bands"), "node")
    texts = saved(docs.join(needed, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"]).select("node", "bands", "text"))

    pairs = (buckets.where("node <> centre.node")
             .where(f"100 * least(n_shingles, centre.n_shingles) >= {percent} * greatest(n_shingles, centre.n_shingles)")
             .select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct())
    one = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    links = saved(pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
                  .mapInArrow(_confirm(size, percent), "a long, b long"))
    found = components(links)
    labelled = saved(buckets.join(found, "node", "left")
                     .select("band", "node", "n_shingles", F.coalesce("component", "node").alias("component")))
    joined = components(_links_across(labelled, texts, size, percent))
    found = (found.join(joined.select(F.col("node").alias("component"), F.col("component").alias("wider")), "component", "left")
             .select("node", F.coalesce("wider", "component").alias("component"))
             .union(joined.join(found, "node", "left_anti").select("node", "component")))
    members = saved(found.join(classes.select("node", "doc_id"), "node"))
    linked = members.join(members.groupBy("component").agg(F.min("doc_id").alias("smallest")), "component").select("node", "smallest")
    grouped = classes.join(linked, "node", "left").select(*same, F.coalesce("smallest", "doc_id").alias("component_id"))
    return (sets.drop("bands").join(grouped, same, "left")
            .select("doc_id", "version", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    for each row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links, its own included) and ``kept`` (whether the
    row's document is that smallest one).  ASCII letters compare without
    case.  A text of fewer than ``shingle_words`` words is one shingle; a text
    without words, or null, has none and is linked with nothing, as is a row
    without doc_id (component null, kept).  Repeated rows give the same result
    each; rows that share a doc_id but not their text are grouped by their own
    text.  An empty table gives an empty result.
    """
    return _grouped(docs, shingle_words, percent).drop("version")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the document with the smallest doc_id stays.

    Of rows that share doc_id and text, one stays.  Rows without doc_id and texts without words stay.
    """
    found = saved(_grouped(docs, shingle_words, percent))
    dropped = found.where("not kept").select(F.col("doc_id").alias("dropped"), "version").distinct()
    left = docs.join(dropped, (docs["doc_id"] == dropped["dropped"]) & (F.xxhash64(docs["text"]) == dropped["version"]), "left_anti")
    repeated = saved(found.where("kept and doc_id is not null").groupBy(F.col("doc_id").alias("repeated")).count().where("count > 1"))
    if repeated.isEmpty():
        return left
    again = docs["doc_id"] == repeated["repeated"]
    return left.join(repeated, again, "left_anti").union(left.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def _links_across(labelled: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Similar texts that share a band but lie in different components, as links between the components.

    In every such band, all texts outside its largest component are compared
    with all texts of the band, block by block.
    """
    parts = labelled.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("n_shingles") + TEXT_WEIGHT).alias("size"))
    bands = (parts.groupBy("band")
             .agg(F.count(F.lit(1)).alias("parts"), F.max(F.struct("n", "component")).alias("main"),
                  F.sum("size").alias("all_size"), F.max(F.struct("n", "size"))["size"].alias("main_size"))
             .where("parts > 1")
             .select("band", F.col("main.component").alias("main"),
                     F.ceil(F.col("all_size") / BLOCK_SHINGLES).cast("int").alias("blocks"),
                     F.ceil((F.col("all_size") - F.col("main_size")) / BLOCK_SHINGLES).cast("int").alias("odd_blocks")))
    members = labelled.join(saved(bands), "band").withColumn("odd", F.expr("component <> main"))
    columns = ["band", "node", "n_shingles", "component"]
    whole = members.where("blocks = 1").select(*columns, F.col("odd").alias("asks"), F.lit(True).alias("answers"),
                                               F.lit(0).alias("block"), F.lit(0).alias("odd_block"))
    split, place = members.where("blocks > 1"), F.xxhash64("node")
    every = split.select(*columns, F.lit(False).alias("asks"), F.lit(True).alias("answers"), F.pmod(place, "blocks").cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.col("odd_blocks") - 1)).alias("odd_block"))
    odd = split.where("odd").select(*columns, F.lit(True).alias("asks"), F.lit(False).alias("answers"),
                                    F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                                    F.pmod(place, "odd_blocks").cast("int").alias("odd_block"))
    return saved(whole.unionByName(every).unionByName(odd).join(texts, "node")
                 .groupBy("band", "block", "odd_block")
                 .applyInArrow(_compare_block(size, percent), "a long, b long"))

"""Finding benchmark passages in documents by greedy string tiling.

Runs of five words that a document shares with a benchmark item are the
seeds.  Tiles, the longest common runs that do not overlap, are then marked
one after the other with running Karp-Rabin hashes, in any order of the
passages, and an item counts as leaked when its tiles cover enough of it.

A bit table of fixed size, made from the benchmark's seeds, tells each task
which places of a text can matter.  Only the words there are kept, so texts
are read once and never shuffled.
"""

from __future__ import annotations

import heapq
import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.words import hash_windows, slices, split_words
from txnrisk.sources.storage import saved

TABLE_BITS = 24
_OTHER = re.compile(r"[\W_]+")
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without case and punctuation, and each text's first word; words of neither letters nor digits go."""
    words, starts = split_words(texts)
    coded = words.dictionary_encode()
    plain = (_OTHER.sub("", w.lower()) for w in coded.dictionary.to_pylist())
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) | 1 if w else 0 for w in plain), np.uint64, len(coded.dictionary))
    hashes = known[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    before = np.concatenate([[0], np.cumsum(hashes > 0)])
    return hashes[hashes > 0], before[starts]


def _seeds(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``size`` words within a text: their first word's position and their hash."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    windows = hash_windows(hashes, size)
    whole = np.flatnonzero(np.arange(len(windows)) + size <= starts[owner[:len(windows)] + 1])
    return whole, windows[whole]


def _find(size: int, key: str, table: np.ndarray | None):
    """For each text with a seed in ``table``: its seeds, how often each occurs, and the words they cover with their positions."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, starts = plain_words(batch.column("text"))
            at, seeds = _seeds(hashes, starts, size)
            if table is not None:
                spot = seeds >> np.uint64(64 - TABLE_BITS)
                hit = (table[spot >> np.uint64(6)] >> (spot & np.uint64(63))) & np.uint64(1) > 0
                at, seeds = at[hit], seeds[hit]
            covered = np.unique((at[:, None] + np.arange(size)).ravel())
            ids, out = batch.column(key).to_pylist(), defaultdict(list)
            seed_ends, covered_ends = np.searchsorted(at, starts), np.searchsorted(covered, starts)
            for row in np.flatnonzero(np.diff(seed_ends)).tolist():
                own = covered[covered_ends[row]:covered_ends[row + 1]]
                out["id"].append(ids[row])
                out["n_words"].append(int(starts[row + 1] - starts[row]))
                distinct, times = np.unique(seeds[seed_ends[row]:seed_ends[row + 1]], return_counts=True)
                out["seeds"].append(distinct.view(np.int64))
                out["times"].append(times)
                out["places"].append((own - starts[row]).astype(np.int64))
                out["words"].append(hashes[own].view(np.int64))
            types = [pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 4]
            names = ["id", "n_words", "seeds", "times", "places", "words"]
            yield pa.RecordBatch.from_arrays([pa.array(out[n], t) for n, t in zip(names, types)], names=names)
    return rows


def _windows(words: list[int], free: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """The running hash of every window of ``size`` free words, with its first position."""
    value, run, top = 0, 0, pow(_BASE, size, _PRIME)
    for i, word in enumerate(words):
        if not free[i]:
            value = run = 0
            continue
        value, run = (value * _BASE + word) % _PRIME, run + 1
        if run > size:
            value = (value - words[i - size] * top) % _PRIME
        if run >= size:
            yield i - size + 1, value


def tiles(text: list[int], item: list[int], least: int) -> list[tuple[int, int, int]]:
    """Longest common runs of at least ``least`` words that do not overlap: (place in text, place in item, length)."""
    free_text, free_item, found = [w != 0 for w in text], [True] * len(item), []
    size = max(least, len(item))
    while True:
        index = defaultdict(list)
        for j, value in _windows(item, free_item, size):
            index[value].append(j)
        matches = []
        for i, value in _windows(text, free_text, size) if index else ():
            for j in index.get(value, ()):
                if i and j and free_text[i - 1] and free_item[j - 1] and text[i - 1] == item[j - 1]:
                    continue  # part of the match that begins one word earlier
                k = 0
                while i + k < len(text) and j + k < len(item) and free_text[i + k] and free_item[j + k] and text[i + k] == item[j + k]:
                    k += 1
                if k >= size:
                    matches.append((k, i, j))
        longest, marked = [(-k, i, j) for k, i, j in matches], False
        heapq.heapify(longest)
        while longest:
            k, i, j = heapq.heappop(longest)
            free = [free_text[i + n] and free_item[j + n] for n in range(-k)]
            if all(free):
                free_text[i:i - k] = free_item[j:j - k] = [False] * -k
                found.append((i, j, -k))
                marked = True
                continue
            for whole, run in itertools.groupby(range(-k), free.__getitem__):  # what longer tiles left of it waits for its turn
                places = list(run)
                if whole and len(places) >= size:
                    heapq.heappush(longest, (-len(places), i + places[0], j + places[0]))
        if not marked:
            if size == least:
                return found
            size = max(least, size // 2)


def _cover(size: int, least: float):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 50) for whole in batches for at in range(0, len(whole), 50)):
            out = []
            for x in batch.to_pylist():
                text, places = [], []
                for place, word in zip(x["places"], x["words"]):
                    if places and place != places[-1] + 1:  # words between that share no seed
                        text.append(0)
                        places.append(-1)
                    text.append(word)
                    places.append(place)
                item = x["item_words"]
                found = tiles(text, item, size)
                share = sum(k for *_, k in found) / x["item_size"]
                if share >= least:
                    out.append({"doc_id": x["doc_id"], "item_id": x["item_id"], "coverage": share, "tiles": [
                        {"doc_word": places[i], "item_word": x["item_places"][j], "length": k} for i, j, k in sorted(found)]})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
                ("tiles", pa.list_(pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("length", pa.int64())])))]))
    return rows


def _met(ours: DataFrame, theirs: DataFrame, share: float = 0.001, parts: int = 64) -> DataFrame:
    """Join documents' seeds to the items' seeds.

    A seed with over ``share`` of all the documents' seeds is dealt over
    ``parts`` keys by document, and the items' rows of that seed are repeated
    for each.  Fewer than 1 / ``share`` seeds can be so common, so they may go
    to every task.
    """
    counts = saved(ours.groupBy("seed").agg(F.count(F.lit(1)).alias("rows")))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    common = F.broadcast(counts.where(F.col("rows") > share * total).select("seed", F.lit(True).alias("common")))
    dealt = F.when(F.col("common"), F.pmod(F.xxhash64("doc_id"), F.lit(parts))).otherwise(0).cast("int")
    every = F.when(F.col("common"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return (ours.join(common, "seed", "left").withColumn("part", dealt).drop("common")
            .join(theirs.join(common, "seed", "left").withColumn("part", F.explode(every)).drop("common"), ["seed", "part"]))


def leaked_items(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, least: float = 0.5) -> DataFrame:
    """Documents that hold at least the share ``least`` of a benchmark item's words in runs of ``seed_words`` or more.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Words compare without case and
    punctuation.  Returns a row for each such pair: ``doc_id``, ``item_id``,
    ``coverage`` and ``tiles`` (word places counted without words of
    punctuation only).  Documents without a leak, with null text or without
    doc_id have no row; items shorter than ``seed_words`` words match nothing.
    Repeated rows give one row a pair.  Either table may be empty.
    """
    columns = "id long, n_words long, seeds array<long>, times array<long>, places array<long>, words array<long>"
    items = saved(benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
                  .mapInArrow(_find(seed_words, "item_id", None), columns))
    spot = F.shiftrightunsigned("seed", 64 - TABLE_BITS)
    # At most 2 ** 18 rows, whatever the benchmark's size.
    filled = (items.select(F.explode("seeds").alias("seed"))
              .groupBy(F.shiftrightunsigned(spot, 6).cast("int").alias("at"))
              .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - TABLE_BITS}) & 63 as int))")).alias("bits"))
              .toPandas())
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[filled["at"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(np.uint64)

    found = saved(docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                  .mapInArrow(_find(seed_words, "doc_id", table), columns))
    texts = found.select(F.col("id").alias("doc_id"), "seeds", "places", "words")
    known = items.select(F.col("id").alias("item_id"), F.col("n_words").alias("item_size"),
                         F.col("places").alias("item_places"), F.col("words").alias("item_words"), "seeds", "times")
    # Each shared seed counts as often as the item has it, so no item that tiles could cover is left out.
    shared = (_met(texts.select("doc_id", F.explode("seeds").alias("seed")),
                   known.select("item_id", "item_size", F.inline(F.arrays_zip(F.col("seeds").alias("seed"), F.col("times").alias("n")))))
              .groupBy("doc_id", "item_id", "item_size").agg(F.sum("n").alias("n"))
              .where(F.col("n") * seed_words >= least * F.col("item_size")).select("doc_id", "item_id"))
    return (shared.join(texts.drop("seeds"), "doc_id").join(known.drop("seeds", "times"), "item_id")
            .select("doc_id", "places", "words", "item_id", "item_size", "item_places", "item_words")
            .mapInArrow(_cover(seed_words, least), "doc_id long, item_id long, coverage double, "
                        "tiles array<struct<doc_word: long, item_word: long, length: long>>")
            .dropDuplicates(["doc_id", "item_id"]))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item leaked.

    Rows without text, or without doc_id to name them by, stay; repeated rows stay or go alike.
    """
    leaked = saved(leaked_items(docs, benchmark)).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked"], "left_anti")

"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's features and those of its neighbours
speak for either label, and the chain prefers neighbours to agree.  Forward
and backward passes give each line's probability of being good, and their
mean, weighted by the lines' lengths, is the document's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.quality_rules import count_texts
from txnrisk.llm.words import SLICE_ROWS, slices
from txnrisk.sources.storage import saved

FEATURES = 11
#: Lines of a long text that are worked through one after another; its blocks run side by side.
BLOCK_LINES = 64
#: The lines of the fit lie in this many partitions, and tasks take so many texts at a time.
FIT_PARTS, FIT_ROWS = 12, 100


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines (lines x 11), each text's first line, and the lines' lengths; an empty text is an empty line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    parts = [count_texts(lines.slice(at, SLICE_ROWS)) for at in range(0, len(lines), SLICE_ROWS)]
    c = {k: np.concatenate([p[k] for p in parts]).astype(float) for k in parts[0]} if parts else {}
    if not parts:
        return np.zeros((0, FEATURES)), starts, np.zeros(0)
    codes = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    keys = np.repeat(np.arange(len(starts) - 1), np.diff(starts)) * (len(lines) + 1) + codes
    again = np.ones(len(lines))
    again[np.unique(keys, return_index=True)[1]] = 0
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    again *= c["n_words"] > 0
    digits = pc.count_substring_regex(lines, "[0-9]").to_numpy()
    marks = pc.count_substring_regex(lines, r"[.,;:?]").to_numpy()
    columns = [c["n_symbols"] / words, c["n_capitals"] / chars, c["n_shouts"] / words, digits / chars, marks / words,
               1 - c["n_distinct_words"] / words, c["n_repeat_words"] / words, again, c["word_chars"] / words / 10,
               np.log1p(c["n_words"]) / 5, c["n_words"] == 0]
    return np.minimum(np.stack(columns, axis=1), 3), starts, np.maximum(pc.utf8_length(lines).to_numpy(), 1).astype(float)


def with_neighbours(features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A constant, each line's features and those of the lines before and after it in the same text."""
    none = np.zeros((1, features.shape[1]))
    before, after = np.vstack([none, features])[:-1], np.vstack([features, none])[1:]
    filled = np.diff(starts) > 0
    before[starts[:-1][filled]] = 0
    after[starts[1:][filled] - 1] = 0
    return np.hstack([np.ones((len(features), 1)), features, before, after])


@dataclass
class LineField:
    """Weights of the features for a good line (``emission``) and of neighbouring labels (``transition``, 2 x 2)."""

    emission: np.ndarray
    transition: np.ndarray

    def marginals(self, rows: np.ndarray, starts: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected number of each pair of neighbouring labels.

        A pair counts as much as the ``weight`` of its second line, by
        default 1.  Texts of any length are one chain: the messages between
        its blocks of lines are found first, then all blocks run side by side.
        """
        score = np.clip(rows @ self.emission, -30, 30)
        potential = np.stack([np.ones(len(rows)), np.exp(score)], axis=1)
        potential /= potential.sum(axis=1, keepdims=True)
        step, lengths = np.exp(self.transition), np.diff(starts)
        blocks = -(-lengths // BLOCK_LINES)
        ends = np.cumsum(blocks)
        first = np.repeat(starts[:-1] - (ends - blocks) * BLOCK_LINES, blocks) + np.arange(blocks.sum()) * BLOCK_LINES
        sizes = np.minimum(BLOCK_LINES, np.repeat(starts[1:], blocks) - first)
        order = np.argsort(-sizes, kind="stable")
        live = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        into, back = self._between(potential, step, blocks, ends - blocks, first, order, live)

        forward, backward = potential.copy(), np.ones_like(potential)
        forward[first] *= into
        backward[first + sizes - 1] = back
        for t in range(1, len(live)):
            at = first[order[:live[t]]] + t
            now = (forward[at - 1] @ step) * potential[at]
            forward[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(len(live) - 1, 0, -1):
            at = first[order[:live[t]]] + t
            now = (backward[at] * potential[at]) @ step.T
            backward[at - 1] = now / now.sum(axis=1, keepdims=True)
        both = forward * backward
        follows = np.ones(len(rows), bool)
        follows[starts[:-1][lengths > 0]] = False
        at = np.flatnonzero(follows)
        joint = forward[at - 1][:, :, None] * step * (backward[at] * potential[at])[:, None, :]
        joint *= ((1 if weight is None else weight[at]) / joint.sum(axis=(1, 2)))[:, None, None]
        return both[:, 1] / both.sum(axis=1), joint.sum(axis=0)

    @staticmethod
    def _between(potential: np.ndarray, step: np.ndarray, blocks: np.ndarray, opening: np.ndarray, first: np.ndarray, order: np.ndarray,
                 live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each block hears from the lines before it and from those after it in the same text."""
        into, back = np.ones((len(first), 2)), np.ones((len(first), 2))
        if blocks.max(initial=0) < 2:
            return into, back
        through = potential[first][:, :, None] * np.eye(2)
        for t in range(1, len(live)):
            now = order[:live[t]]
            through[now] = (through[now] @ step) * potential[first[now] + t][:, None, :]
            through[now] /= through[now].sum(axis=(1, 2), keepdims=True)
        for n in range(1, blocks.max()):
            at = opening[blocks > n] + n
            heard = np.einsum("ni,nij->nj", into[at - 1], through[at - 1]) @ step
            into[at] = heard / heard.sum(axis=1, keepdims=True)
        for n in range(blocks.max() - 1, 0, -1):
            at = opening[blocks > n] + n
            heard = np.einsum("nij,nj->ni", through[at], back[at]) @ step.T
            back[at - 1] = heard / heard.sum(axis=1, keepdims=True)
        return into, back

    def slope(self, features: np.ndarray, starts: np.ndarray, good: np.ndarray, worth: np.ndarray) -> np.ndarray:
        """How the log-likelihood of the texts' labels grows with each weight.

        Every line takes its text's label (``good``, 0 or 1).  A text counts
        as much as its ``worth``, however many lines it has.
        """
        rows, lengths = with_neighbours(features, starts), np.diff(starts)
        label, weight = np.repeat(good, lengths).astype(float), np.repeat(worth / np.maximum(lengths, 1), lengths)
        chance, pairs = self.marginals(rows, starts, weight)
        inner = worth * np.maximum(lengths - 1, 0) / np.maximum(lengths, 1)
        seen = np.diag([inner[good == 0].sum(), inner[good == 1].sum()])
        return np.concatenate([rows.T @ (weight * (label - chance)), (seen - pairs).ravel()])


def climb(slope: Callable[[np.ndarray], np.ndarray], size: int, passes: int, least: float = 1e-3) -> np.ndarray:
    """The top of a strictly concave function of ``size`` numbers by the BFGS method, from its gradient alone.

    Ends when the gradient is shorter than ``least``, or after ``passes`` gradients.
    """
    at, inverse = np.zeros(size), np.eye(size)
    now, used = slope(at), 1
    while used < passes and np.linalg.norm(now) >= least:
        way = inverse @ now
        rise, reach = now @ way, 1.0
        new, used = slope(at + way), used + 1
        while new @ way < -rise / 2 and used < passes:  # far beyond the top of this line
            reach *= rise / (rise - new @ way)
            new, used = slope(at + reach * way), used + 1
        moved, fell = reach * way, now - new
        if used == 2:
            inverse *= (moved @ fell) / (fell @ fell)
        turn = np.eye(size) - np.outer(moved, fell) / (moved @ fell)
        inverse = turn @ inverse @ turn.T + np.outer(moved, moved) / (moved @ fell)
        at, now = at + moved, new
    return at


def score_texts(field: LineField, texts: pa.Array) -> np.ndarray:
    """The mean probability of a good line in each text, weighted by the lines' lengths."""
    features, starts, lengths = line_features(texts)
    if not len(features):
        return np.zeros(len(texts))
    chance, _ = field.marginals(with_neighbours(features, starts), starts)
    return np.clip(np.add.reduceat(chance * lengths, starts[:-1]) / np.add.reduceat(lengths, starts[:-1]), 0, 1)


def train_field(docs: DataFrame, labels: DataFrame, most: int = 5_000, passes: int = 60) -> LineField:
    """Fit the field to labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null is left out).  At
    most ``most`` labels are used, those whose key has the smallest hashes;
    good and bad documents weigh equally.  Their lines stay in Spark: each of
    at most ``passes`` passes adds up the gradient where the lines are.
    Without any label every score is one half.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("labelled"), "labelled", "quality").limit(most))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features, starts, _ = line_features(batch.column("text"))
            flat = pa.ListArray.from_arrays(pa.array((starts * FEATURES).astype(np.int32)), pa.array(features.ravel().astype(np.float32)))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), flat], names=["quality", "features"])

    # At most ``most`` rows, so they may go to every task.
    found = saved(docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["labelled"]).select("quality", "text")
                  .mapInArrow(describe, "quality int, features array<float>").repartition(FIT_PARTS))
    texts = {r.quality: r["count"] for r in found.groupBy("quality").count().collect()}
    size = 1 + 3 * FEATURES
    if not texts:
        return LineField(np.zeros(size), np.zeros((2, 2)))
    penalty = np.concatenate([np.full(size, 1e-3), np.full(4, 0.05)])

    def slope(weights: np.ndarray) -> np.ndarray:
        field = LineField(weights[:size], weights[size:].reshape(2, 2))

        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size + 4)
            for batch in (whole.slice(at, FIT_ROWS) for whole in batches for at in range(0, len(whole), FIT_ROWS)):
                lists, good = batch.column("features"), batch.column("quality").to_numpy()
                starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]) // FEATURES
                worth = np.array([1 / len(texts) / texts[q] for q in good.tolist()])
                total += field.slope(lists.flatten().to_numpy().reshape(-1, FEATURES).astype(float), starts, good, worth)
            yield pa.RecordBatch.from_pydict({"slope": [total.tolist()]})

        return sum(np.array(r.slope) for r in found.mapInArrow(add, "slope array<double>").collect()) - penalty * weights

    weights = climb(slope, size + 4, passes)
    return LineField(weights[:size], weights[size:].reshape(2, 2))


def quality_scores(docs: DataFrame, field: LineField) -> DataFrame:
    """Score every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id`` and ``score`` (0 to 1, higher is better) for every row,
    repeated ones too.  Null and empty texts count as one empty line.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score_texts(field, batch.column("text")))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, "doc_id long, score double")

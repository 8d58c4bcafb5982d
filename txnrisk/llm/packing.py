"""Packing tokenized documents into training sequences of equal attention cost.

The cost of a piece of n tokens is estimated as n + n*n / ``balance``: a
linear part for the layers and a quadratic part for attention.  Documents go
in descending length to the cheapest sequence that still has room, so
sequences need about the same time in training.  A document that fits nowhere
is cut, so a group of sequences wastes less than one sequence of padding.
"""

from __future__ import annotations

import functools
import gc
import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.words import slices

#: Tokens that are packed together; a partition's rest makes a smaller group.
GROUP_TOKENS = 2_000_000
LONGEST_KNOWN = 100
_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordTokenizer:
    """Token ids of texts for a tokenizer that treats white-space separated words apart.

    Words repeat, so each is tokenized once and remembered, but for those of
    over ``LONGEST_KNOWN`` characters; the memory is emptied when it holds
    ``most`` words.  The tokenizer has to ignore case and to part stops and
    commas from a word's end; one that does not is refused.
    """

    def __init__(self, path: str, most: int = 800_000):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.most, self.known = Tokenizer.from_file(path), most, {}
        self.between = self._one("\0")
        probe = "The END of Words, a.b. IS here, Mr. X."
        if self.encode([probe]) != [self._one(probe)]:
            raise ValueError(f"{path} does not treat words apart, without case and without the stops after them")

    def _one(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Tokenize many new words in one call, with a zero character between them."""
        ids = np.array(self.tokenizer.encode_batch_fast([" \0 ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.append(np.flatnonzero(ids == np.frombuffer(self.between, "<u4")[0]), len(ids)).tolist()
        data, start = ids.tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            self.known[word] = data[4 * start:4 * end]
            start = end + 1

    @staticmethod
    def _parts(word: str) -> tuple[str, str]:
        """A word without the full stops and commas after its last letter, in lower case if it is ASCII; and those."""
        core = word.rstrip(".,")
        if not core or core is word or not core[-1].isalpha():
            core = word
        return (core.lower() if core.isascii() else core), word[len(core):]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        words = set().union(*split)
        if len(self.known) + len(words) > self.most:
            self.known.clear()
        parts = {w: self._parts(w) for w in words if w not in self.known}
        new = sorted(x for x in {x for pair in parts.values() for x in pair} if x not in self.known)
        plain = [w for w in new if w and "\0" not in w]
        for at in range(0, len(plain), 500):
            self._learn(plain[at:at + 500])
        for word in new:
            if word not in self.known:
                self.known[word] = self._one(word)
        for word, (core, tail) in parts.items():
            if tail or core != word:
                self.known[word] = self.known[core] + self.known[tail]
        found = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in [w for w in words if len(w) > LONGEST_KNOWN]:
            for part in {word, *self._parts(word)}:
                self.known.pop(part, None)
        return found


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def pack(lengths: list[int], capacity: int, balance: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths; returns (document, start, length, sequence, offset) for each piece."""
    placed, rest, sequences = [], [], 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            placed.append((doc, start, capacity, sequences, 0))
            sequences += 1
        if length % capacity:
            rest.append((length % capacity, doc, length - length % capacity))
    count = math.ceil(sum(n for n, *_ in rest) / capacity)
    cost, room = np.zeros(count), np.full(count, capacity)
    for length, doc, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        while length:
            fits = np.flatnonzero(room >= length)
            at = int(fits[np.argmin(cost[fits])] if len(fits) else np.argmax(room))
            size = min(length, int(room[at]))
            placed.append((doc, start, size, sequences + at, capacity - int(room[at])))
            room[at] -= size
            cost[at] += size + size * size / balance
            length, start = length - size, start + size
    return placed


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048,
                   balance: float = 4096.0) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``end_id`` follows each document, so a null or empty text is that one
    token.  Returns a row for each piece: ``doc_id``, ``start`` (the
    document's tokens before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` (little-endian
    32-bit numbers).  Every row of ``docs`` is packed, repeated ones too; a
    null doc_id stays null.  An empty table gives no pieces.

    Each partition is packed by itself in groups of about two million tokens,
    without a shuffle, so the padding is less than a sequence a group.
    """
    end = int(end_id).to_bytes(4, "little")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, first = _tokenizer(tokenizer_file), TaskContext.get().partitionId() << 33

        def packed(group: list[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
            nonlocal first
            pieces = pack([len(ids) // 4 for _, ids in group], capacity, balance)
            for at in range(0, len(pieces), 4096):
                part = pieces[at:at + 4096]
                doc, start, length, sequence, offset = map(list, zip(*part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group[d][0] for d in doc], pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array([len(group[d][1]) // 4 for d in doc], pa.int64()), pa.array([first + s for s in sequence], pa.int64()),
                     pa.array(offset, pa.int64()), pa.array([group[d][1][4 * s:4 * (s + n)] for d, s, n, *_ in part], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            first += 1 + max((p[3] for p in pieces), default=-1)

        group, held = [], 0
        for batch in slices(batches):
            gc.disable()  # it would search millions of words for cycles, and they have none
            try:
                encoded = tokenizer.encode(batch.column("text").to_pylist())
            finally:
                gc.enable()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                group.append((doc_id, ids + end))
                held += len(ids) // 4 + 1
            if held >= GROUP_TOKENS:
                yield from packed(group)
                group, held = [], 0
        yield from packed(group)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, _SCHEMA)

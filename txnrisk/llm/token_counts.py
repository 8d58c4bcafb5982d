"""Counting word pieces with a linear longest-match automaton.

A vocabulary trie gets failure links: when no child matches the next
character, the longest piece read so far is taken and matching goes on from
the node that stands for the rest.  Each node knows how many pieces its
failure link takes, so a word's count comes from one pass over its
characters, and no piece is ever built.
"""

from __future__ import annotations

import functools
import json
import re
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.words import slices, split_words

_RUNS = re.compile(r"[^\W\d_]+|\d+|(?:[^\w\s]|_)+")


class PieceCounter:
    """Greedy longest-match piece counts over a vocabulary; a character in no piece counts as a piece."""

    def __init__(self, pieces: Iterable[str]):
        self.children, ends = [{}], [False]
        for piece in pieces:
            node = 0
            for char in piece:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    ends.append(False)
                node = self.children[node][char]
            ends[node] = True
        self.failure, self.popped = [0] * len(ends), [0] * len(ends)
        queue = deque((0, char, child) for char, child in self.children[0].items())
        while queue:
            parent, char, node = queue.popleft()
            if ends[node] or parent == 0:
                self.failure[node], self.popped[node] = 0, 1
            else:
                self.failure[node], self.popped[node] = self._step(self.failure[parent], char)
                self.popped[node] += self.popped[parent]
            queue.extend((node, c, child) for c, child in self.children[node].items())

    def _step(self, node: int, char: str) -> tuple[int, int]:
        """The node after one more character, and the pieces taken on the way."""
        taken = 0
        while char not in self.children[node]:
            if node == 0:
                return 0, taken + 1
            taken += self.popped[node]
            node = self.failure[node]
        return self.children[node][char], taken

    def count(self, word: str) -> int:
        node = total = 0
        for char in word:
            node, taken = self._step(node, char)
            total += taken
        while node:
            total += self.popped[node]
            node = self.failure[node]
        return total


def byte_letters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class TextPieces:
    """Piece counts of white-space separated words for a byte-level vocabulary file.

    A word is cut into runs of letters, digits and other characters; the
    first run carries the space before it, as such vocabularies write it.
    """

    def __init__(self, path: str, most: int = 500_000):
        with open(path, encoding="utf-8") as file:
            self.counter = PieceCounter(json.load(file)["model"]["vocab"])
        self.letters, self.known, self.most = byte_letters(), {}, most

    def count(self, word: str) -> int:
        if word in self.known:
            return self.known[word]
        first, *rest = _RUNS.findall(word) or [word]
        found = sum(self.counter.count("".join(self.letters[b] for b in run.encode())) for run in [" " + first, *rest])
        if len(word) <= LONGEST_KNOWN:
            if len(self.known) >= self.most:
                self.known.clear()
            self.known[word] = found
        return found


#: Longer words, such as sentences written without spaces, are not remembered, so the memory has a limit in bytes too.
LONGEST_KNOWN = 100


@functools.cache
def _pieces(path: str) -> TextPieces:
    return TextPieces(path)


def token_counts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Count each text's words and greedy word pieces.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_words`` and ``n_pieces`` for every row, repeated ones too;
    null and empty texts have none of either.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(vocabulary_file)
        for batch in slices(batches):
            words, starts = split_words(batch.column("text"))
            coded = words.dictionary_encode()
            lengths = np.fromiter(map(pieces.count, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
            before = np.concatenate([[0], np.cumsum(lengths[coded.indices.to_numpy()] if len(words) else [])]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pc.cast(batch.column("doc_id"), pa.int64()), pa.array(np.diff(starts)), pa.array(np.diff(before[starts]))],
                names=["doc_id", "n_words", "n_pieces"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(rows, "doc_id long, n_words long, n_pieces long"))

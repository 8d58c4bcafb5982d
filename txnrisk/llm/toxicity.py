"""Toxic documents, with disguised words restored first.

Writers hide insults from word lists by digits for letters (1d10t), by
spaces or dots between letters (i d i o t) and by repetition (idiooot).  A
disguised word is taken as a plain word sent through a noisy channel: every
sign becomes a set of readings, and the Viterbi algorithm finds the likeliest
way through this lattice under a trigram model of characters, counted over the
whole corpus.  The restored words are then scored by how much more often they
occur in documents labelled toxic.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import sum_arrays
from txnrisk.llm.words import distinct, slices, split_words
from txnrisk.sources.storage import saved

#: Classes of characters in the language model: a to z, the edge of a word, and any other letter.
CLASSES, EDGE, OTHER = 28, 26, 27
#: Letters that a sign may stand for; a star may hide any vowel.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
            "|": "il", "+": "t", "(": "c", "*": "aeiou"}
#: Log-probabilities of the channel: a sign for a letter, a sign that was put in, an edge where a separator stands, a letter doubled by mistake.
_SIGN, _ADDED, _SPLIT, _DOUBLED = -1.0, -2.0, -1.0, -3.0
_TRIMMED = ".,;:?!\"'()[]{}<>|&%#=~^`_-/\\*+"
_RUNS = "|".join(c * 3 for c in string.ascii_lowercase)
_CLASS_OF_BYTE = np.full(256, EDGE, np.uint8)
_CLASS_OF_BYTE[128:] = OTHER
_CLASS_OF_BYTE[[*range(97, 123)]] = _CLASS_OF_BYTE[[*range(65, 91)]] = np.arange(26)


def count_trigrams(texts: pa.Array) -> np.ndarray:
    """How often each three classes of characters follow each other, words apart."""
    classes = _CLASS_OF_BYTE[np.frombuffer(" ".join(["", *filter(None, texts.to_pylist()), ""]).encode(), np.uint8)].astype(np.int32)
    if len(classes) < 3:
        return np.zeros(CLASSES ** 3, np.int64)
    return np.bincount((classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:], minlength=CLASSES ** 3)


def language_model(counts: np.ndarray) -> np.ndarray:
    """Log-probabilities of a class after two others; rare contexts lean on shorter ones."""
    three = counts.reshape((CLASSES,) * 3).astype(float)
    two, one = three.sum(axis=0), three.sum(axis=(0, 1)) + 1
    one = one / one.sum()
    two = (two + 5 * one) / (two.sum(axis=1, keepdims=True) + 5)
    return np.log((three + 5 * two) / (three.sum(axis=2, keepdims=True) + 5))


def _class(letter: str) -> int:
    return ord(letter) - 97 if "a" <= letter <= "z" else EDGE if letter == " " else OTHER


class Restorer:
    """Restores disguised words under a language model."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    @staticmethod
    def lattice(text: str) -> Iterator[list[tuple[str, float]]]:
        """For every run of equal characters, what it may stand for and how likely the channel makes that of it."""
        for sign, run in groupby(text):
            size = sum(1 for _ in run)
            if sign.isalpha():
                yield [(sign, 0.0)] if size == 1 else [(sign * 2, 0.0), (sign, _DOUBLED if size == 2 else 0.0)]
            elif sign in READINGS:
                read = [(letter, _SIGN) for letter in READINGS[sign]]
                yield read + [(2 * letter, _SIGN) for letter, _ in read if size > 1] + [("", _ADDED)] * (not sign.isdigit())
            else:  # between letters, a separator was put in or parts two words
                yield [("", 0.0), (" ", _SPLIT)]

    def restore(self, text: str) -> str:
        """The likeliest plain words behind ``text`` (in lower case)."""
        best = {(EDGE, EDGE): (0.0, None)}
        for readings in self.lattice(text):
            ahead: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, path) in best.items():
                for letters, cost in readings:
                    one, two, total = a, b, score + cost
                    for letter in letters:
                        new = _class(letter)
                        total += self.model[one][two][new]
                        one, two = two, new
                    if (one, two) not in ahead or total > ahead[one, two][0]:
                        ahead[one, two] = total, (letters, path)
            best = ahead
        _, path = max(((score + self.model[a][b][EDGE], path) for (a, b), (score, path) in best.items()), key=lambda x: x[0])
        letters = []
        while path:
            letters.append(path[0])
            path = path[1]
        return "".join(reversed(letters))


def restored_words(texts: pa.Array, restorer: Restorer) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct restored words of some texts, and each text with each of its words once, as (text, word) places.

    A plain word has one way through its lattice and is taken as it is.
    """
    words, starts = split_words(texts)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64) if len(words) else np.zeros(0, np.int64)
    bare = pc.utf8_trim(pc.utf8_lower(coded.dictionary), _TRIMMED)
    odd = pc.and_(pc.match_substring_regex(bare, rf"[^\p{{L}}]|{_RUNS}"), pc.match_substring_regex(bare, r"\p{L}")).to_numpy(zero_copy_only=False)
    plain = pc.match_substring_regex(bare, r"^\p{L}+$").to_numpy(zero_copy_only=False) & ~odd
    found, counts = [], plain.astype(np.int64)
    for place, word in zip(np.flatnonzero(odd).tolist(), bare.filter(pa.array(odd)).to_pylist()):
        restored = restorer.restore(word).split()
        found += restored
        counts[place] = len(restored)
    first = np.zeros(len(bare), np.int64)
    first[plain] = np.arange(plain.sum())
    first[odd] = plain.sum() + np.cumsum(counts[odd]) - counts[odd]

    times = counts[codes]
    ends = np.cumsum(times)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[codes] - ends + times, times)
    text = np.repeat(owner, times)

    # Letters with spaces between them: three or more words of one sign in a row.
    single = pc.match_substring_regex(coded.dictionary, r"^[A-Za-z0-9@$!]$").to_numpy(zero_copy_only=False)[codes] if len(words) else np.zeros(0, bool)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.where(single, owner + 1, 0), [0]])))
    spaced = [(s, e) for s, e in zip(edges[:-1].tolist(), edges[1:].tolist()) if e - s > 2 and single[s]]
    texts_of, begin = [], plain.sum() + len(found)
    for s, e in spaced:
        letters = " ".join(words[s:e].to_pylist()).lower()
        restored = restorer.restore(letters).split() if re.search("[a-z]", letters) else []
        found += restored
        texts_of += [owner[s]] * len(restored)
    all_words = pa.concat_arrays([bare.filter(pa.array(plain)), pa.array(found, pa.string())]).dictionary_encode()
    at = np.concatenate([at, begin + np.arange(len(texts_of))]).astype(np.int64)
    text = np.concatenate([text, np.array(texts_of, np.int64)])
    size = max(1, len(all_words.dictionary))
    return all_words.dictionary, *np.divmod(distinct(text * size + all_words.indices.to_numpy()[at]) if len(at) else np.zeros(0, np.int64), size)


@dataclass
class ToxicityModel:
    """Telling words with the log-odds that each adds when present, the log-odds without any, and the language model.

    Missing words add nothing: one insult is enough, whatever others a document does not hold.
    """

    words: list[str]
    weights: np.ndarray
    start: float
    language: np.ndarray

    def scores(self, texts: pa.Array, restorer: Restorer) -> np.ndarray:
        known, text, word = restored_words(texts, restorer)
        place = pc.fill_null(pc.index_in(known, value_set=pa.array(self.words, pa.string())), -1).to_numpy(zero_copy_only=False)
        added = np.append(self.weights, 0.0)[place[word]] if len(word) else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.start + np.bincount(text, added, minlength=len(texts)), -500, 500)))


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 200_000, significance: float = 30.0) -> ToxicityModel:
    """Count the characters of all ``docs``, and weigh words by the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is left out).  At
    most ``most`` labels are used, those whose key has the smallest hashes.
    A word tells something if the likelihood ratio test between toxic and other
    documents gives at least ``significance``.  Without labels every score is one half.
    """
    counts = sum_arrays(docs.select("text"), lambda batch: sum(count_trigrams(part.column("text")) for part in slices([batch])),
                        CLASSES ** 3, "<i8")
    language = language_model(counts)
    chosen = (labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(most))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(language)
        for part in slices(batches):
            known, text, word = restored_words(part.column("text"), restorer)
            toxic = part.column("toxic").to_numpy() == 1
            # The null word stands for the documents themselves.
            yes = np.append(np.bincount(word[toxic[text]], minlength=len(known)), toxic.sum())
            every = np.append(np.bincount(word, minlength=len(known)), len(toxic))
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([known, pa.nulls(1, pa.string())]), pa.array(yes.astype(np.int64)),
                                              pa.array((every - yes).astype(np.int64))], names=["word", "toxic", "other"])

    # At most ``most`` rows of two numbers, so they may go to every task.
    found = (docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["labelled"]).select("toxic", docs["text"])
             .mapInArrow(rows, "word string, toxic long, other long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .where("toxic + other >= 5"))
    found = saved(found)
    total = found.where("word is null").first()
    if total is None or not total.toxic or not total.other:
        return ToxicityModel([], np.zeros(0), 0.0 if total is None else float(np.log((total.toxic + 0.5) / (total.other + 0.5))), language)

    def part(count, whole):
        return F.when(count > 0, count * F.log(count / whole)).otherwise(0.0)

    toxic, other, both = F.col("toxic"), F.col("other"), total.toxic + total.other
    share = (toxic + other) / both
    ratio = 2 * (part(toxic, share * total.toxic) + part(other, share * total.other)
                 + part(total.toxic - toxic, (1 - share) * total.toxic) + part(total.other - other, (1 - share) * total.other))
    telling = found.where(F.col("word").isNotNull() & (ratio >= significance)).orderBy("word").toPandas()
    yes = (telling["toxic"].to_numpy(float) + 0.5) / (total.toxic + 1)
    no = (telling["other"].to_numpy(float) + 0.5) / (total.other + 1)
    return ToxicityModel(telling["word"].tolist(), np.log(yes / no), float(np.log(total.toxic / total.other)), language)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id`` and ``score`` (0 to 1, higher is more toxic) for every row,
    repeated ones too.  Null and empty texts have no words.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.language)
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text"), restorer))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, "doc_id long, score double")

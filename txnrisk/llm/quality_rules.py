"""Quality rules as weak supervision.

Each rule votes for or against a document or abstains.
Expectation-maximisation over the counts of vote patterns estimates how
reliable every rule is, without labels, and a document is kept by its
posterior probability of being good instead of having to pass every rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import map_whole_rows
from txnrisk.llm.words import STOP_WORDS, distinct, hash_windows, hash_words, split_words
from txnrisk.sources.storage import saved

WINDOW = 8
_KEY_BITS = np.uint64(52)
_COUNTS = ("n_words long, word_chars long, n_symbols long, n_capitals long, n_shouts long, n_odd_words long, n_stop_words long, "
           "n_distinct_words long, n_lines long, n_dup_lines long, n_repeat_words long")

#: A part and the whole of which it is a share, and where the share it starts to speak against and for the document; between them the rule abstains.
RULES: dict[str, tuple[str, str, float, float]] = {
    "repeated_windows": ("n_repeat_words", "n_words", 0.3, 0.1),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3, 0.1),
    "symbols": ("n_symbols", "n_words", 0.2, 0.05),
    "capitals": ("n_capitals", "word_chars", 0.4, 0.2),
    "shouting": ("n_shouts", "n_words", 0.2, 0.05),
    "few_distinct_words": ("n_words - n_distinct_words", "n_words", 0.8, 0.6),
    "odd_words": ("n_odd_words", "n_words", 0.25, 0.1),
    "no_stop_words": ("n_words - n_stop_words", "n_words", 0.94, 0.85),
    "long_words": ("word_chars", "n_words", 12, 8),
    "short_text": ("20", "n_words", 1.0, 0.5),
}


def _per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[starts])


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts that the rules use, for each text."""
    texts = pc.fill_null(texts, "")
    words, starts = split_words(texts)
    counts, hashes = np.diff(starts), hash_words(words)
    coded = words.dictionary_encode()
    bare = pc.utf8_rtrim(pc.utf8_lower(coded.dictionary), ".,;:?")

    def among(chosen: pa.Array) -> np.ndarray:
        """How many of each text's words are chosen; ``chosen`` has a flag for each distinct word."""
        return _per_text(chosen.to_numpy(zero_copy_only=False)[coded.indices.to_numpy()] if len(words) else np.zeros(0), starts)

    owner = np.repeat(np.arange(len(counts)), counts)

    windows = hash_windows(hashes, WINDOW)
    whole = np.flatnonzero(np.arange(len(windows)) + WINDOW <= starts[owner[:len(windows)] + 1])
    keys = (owner[whole].astype(np.uint64) << _KEY_BITS) | (windows[whole] >> (np.uint64(64) - _KEY_BITS))
    _, at, times = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = whole[times[at] > 1]
    edges = np.bincount(repeated, minlength=len(words) + WINDOW) - np.bincount(repeated + WINDOW, minlength=len(words) + WINDOW)

    lines = pc.split_pattern(texts, "\n")
    flat, line_starts = lines.flatten(), lines.offsets.to_numpy()
    filled = pc.not_equal(pc.ascii_trim_whitespace(flat), "").to_numpy(zero_copy_only=False)
    line_keys = np.repeat(np.arange(len(counts)), np.diff(line_starts)) * (len(flat) + 1) + flat.dictionary_encode().indices.to_numpy()
    distinct_lines = np.bincount(distinct(line_keys[filled]) // (len(flat) + 1), minlength=len(counts))
    n_lines = _per_text(filled, line_starts)

    word_keys = (owner.astype(np.uint64) << _KEY_BITS) | (hashes >> (np.uint64(64) - _KEY_BITS))
    return {
        "n_words": counts,
        "word_chars": _per_text(pc.utf8_length(words).to_numpy(), starts),
        "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]").to_numpy(),
        "n_capitals": pc.count_substring_regex(texts, r"\p{Lu}").to_numpy(),
        "n_shouts": pc.count_substring(texts, "!").to_numpy(),
        "n_odd_words": counts - among(pc.match_substring_regex(bare, r"^\p{L}+$")),
        "n_stop_words": among(pc.is_in(bare, value_set=pa.array(sorted(STOP_WORDS)))),
        "n_distinct_words": np.bincount((distinct(word_keys) >> _KEY_BITS).astype(np.int64), minlength=len(counts)),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - distinct_lines,
        "n_repeat_words": _per_text(np.cumsum(edges)[:len(words)] > 0, starts),
    }


def _count_columns(texts: pa.Array) -> dict[str, pa.Array]:
    return {name: pa.array(values.astype(np.int64)) for name, values in count_texts(texts).items()}


def votes() -> list[Column]:
    """Each rule's vote on a document's counts: -1 against the document, 1 for it, 0 if the rule abstains."""
    def vote(part: str, whole: str, against: float, good: float) -> Column:
        share = F.try_divide(F.expr(part), F.expr(whole))
        return F.when(share >= against, -1).when(share <= good, 1).otherwise(0)
    return [vote(*rule).alias(name) for name, rule in RULES.items()]


def fit_rules(patterns: np.ndarray, counts: np.ndarray, passes: int = 100) -> tuple[float, np.ndarray]:
    """Estimate the share of good documents and each rule's vote probabilities by expectation-maximisation.

    ``patterns`` (patterns x rules) holds votes -1, 0 and 1.  Returns the
    prior log-odds of a good document and the log-odds that each vote of each
    rule adds (rules x 3).
    """
    good = np.where((patterns == -1).any(axis=1), 0.1, 0.9)  # at first, one vote against decides
    chosen = np.stack([patterns == v for v in (-1, 0, 1)], axis=2)
    for _ in range(passes):
        weights = np.stack([counts * (1 - good), counts * good])
        prior = np.log((weights[1].sum() + 1) / (weights[0].sum() + 1))
        tables = np.einsum("cp,prv->crv", weights, chosen) + 1.0
        tables = np.log(tables / tables.sum(axis=2, keepdims=True))
        odds = tables[1] - tables[0]
        good = 1 / (1 + np.exp(-np.clip(prior + np.einsum("prv,rv->p", chosen, odds), -500, 500)))
    return float(prior), odds


def _verdict(counts: DataFrame, least: float) -> tuple[Column, Column, Column]:
    """Fit the rules to counted documents; returns whether a document fails outright, its quality, and whether it is kept."""
    names = list(RULES)
    # At most 3 to the power of the number of rules rows, whatever the input.
    rows = counts.select(*votes()).groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect()
    patterns = np.array([[r[n] for n in names] for r in rows], np.int64).reshape(-1, len(names))
    prior, odds = fit_rules(patterns, np.array([r["n"] for r in rows], float))
    score = F.lit(prior)
    for vote, (against, none, good) in zip(votes(), odds.tolist()):
        score = score + F.when(vote == -1, against).when(vote == 1, good).otherwise(none)
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    quality = 1 / (1 + F.exp(-score))
    return failed, quality, ~failed & (quality >= least)


def quality_by_rules(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Judge documents by rules whose reliability is estimated from the documents themselves.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns,
    for every row, ``doc_id``, the counts, ``base_failed`` (fewer than 20
    words, or over 30% of the words in repeated windows of eight),
    ``quality`` (posterior probability of a good document) and ``kept``
    (false if ``base_failed``, else ``quality`` >= ``least``).  Null and
    empty texts fail.  An empty table gives an empty result.
    """
    counts = saved(map_whole_rows(docs.select("doc_id", "text"), _count_columns, _COUNTS, with_text=False))
    failed, quality, kept = _verdict(counts, least)
    return counts.select("*", failed.alias("base_failed"), quality.alias("quality"), kept.alias("kept"))


def keep_good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``quality_by_rules`` keeps, with their columns; texts are read twice and never shuffled.

    Null and empty texts go, repeated rows stay or go alike, and an empty table stays empty.
    """
    _, _, kept = _verdict(map_whole_rows(docs.select("text"), _count_columns, _COUNTS, with_text=False), least)
    return map_whole_rows(docs, _count_columns, _COUNTS, keep=kept)

"""Finding personal data with candidate generators and gradient-boosted trees.

Fixed patterns with their checks (address ranges, card check digits) give the
base spans, which always count.  Generators of high recall then propose
further spans, overlapping ones too: disguised email addresses, numbers in
any grouping, account codes and secrets.  Boosted trees judge each by its
format and the words before it, and a threshold for each kind, calibrated on
separate examples, selects those to redact.

No text comes with marked personal data, so the trees learn from examples
made here: written forms of personal data, and harmless dates, versions,
prices and order numbers.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.frames import map_whole_rows
from txnrisk.llm.words import slices

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "secret")

# No match can begin within a run of letters or digits whose beginning failed, so long runs are read once.
_BASE = {
    "email": re.compile(r"(?:(?<![A-Za-z0-9._%+-])|(?<=[A-Za-z0-9-])(?=[._%+]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_AT, _DOT = r"(?:\s?@\s?|\s?[(\[]at[)\]]\s?|\sat\s)", r"(?:\.|\s?[(\[]dot[)\]]\s?|\sdot\s)"
#: Generators of candidates; each kind's candidates may overlap those of others.
_GENERATORS = {
    "email": re.compile(rf"(?<![\w.+-])[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{2,63}})+", re.I),
    "phone": re.compile(r"(?<![\w.])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![\w])"),
    "account": re.compile(r"(?<!\w)(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9]{3}-[0-9]{2}-[0-9]{4})(?!\w)"),
    "secret": re.compile(r"(?<![\w/+-])[A-Za-z0-9_+/-]{16,}(?![\w/+-])"),
}
#: What every match of the patterns and generators holds: a digit, an @, or another way to write it before a domain.
_MAYBE = re.compile(rf"[0-9@]|{_AT}[\w-]{{1,63}}{_DOT}[\w-]{{2}}", re.I)
#: Words that often stand before personal data, and before harmless numbers.
_CUES = frozenset("account call card cell contact email fax iban key mail mobile passport password phone reach secret security ssn tel telephone "
                  "token whatsapp".split())
_HARMLESS = frozenset("article build chapter date edition figure id invoice isbn issue item no order page part price ref "
                      "reference release section serial total version vol volume year".split())
FEATURES = ("length", "digits", "letters", "capitals", "separators", "groups", "longest_group", "variety", "hexadecimal", "at_sign",
            "dots", "slashes", "parentheses", "cue", "harmless", "assigned", "year_first",
            "spoken_at", "joined_name", "site_or_sentence", *(f"is_{k}" for k in _GENERATORS))


def _passes(kind: str, span: str) -> bool:
    digits = [int(c) for c in span if "0" <= c <= "9"]
    if kind == "ip":
        parts = [p.lstrip("0") for p in span.split(".")]
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    if kind == "card":
        doubled = (sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of the fixed patterns that pass their checks, as (start, end, kind) in text order."""
    found = []
    for order, kind in enumerate(BASE_KINDS):
        if {"email": "@", "phone": "+", "ip": "."}.get(kind, "") in text:
            found += [(m.start(), order, m.end(), kind) for m in _BASE[kind].finditer(text) if _passes(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def describe(text: str, start: int, end: int, kind: str) -> list[float]:
    """Format and context of a candidate, in the order of ``FEATURES``."""
    span, before = text[start:end], text[max(0, start - 40):start]
    groups = re.findall(r"[0-9]+", span)
    near = {w.lower() for w in re.findall(r"[^\W\d_]+", before)[-3:]}
    return [float(x) for x in (
        len(span), sum(map(len, groups)), sum(c.isalpha() for c in span), sum(c.isupper() for c in span),
        len(re.findall(r"[^\w]+", span)), len(groups), max(map(len, groups), default=0), len(set(span)) / len(span),
        re.fullmatch(r"[0-9a-fA-F]+", span) is not None, "@" in span or re.search(r"[(\[]at|\sat\s", span, re.I) is not None,
        span.count("."), span.count("/"), span.count("("), bool(near & _CUES), bool(near & _HARMLESS),
        re.search(r"[=:]\s*[\"']?$", before) is not None, re.match(r"(?:19|20)[0-9]{2}(?![0-9])", span) is not None,
        *((re.search(r"\sat\s", span, re.I) is not None, re.match(r"[^\W\d_]+[\w.+-]*[\d_.+-]", span) is not None,
           re.search(r"\bwww\.|\.[A-Z][a-z]", span) is not None) if kind == "email" else (False,) * 3),
        *(kind == k for k in _GENERATORS))]


def candidates(text: str) -> Iterator[tuple[int, int, str]]:
    for kind, pattern in _GENERATORS.items():
        for m in pattern.finditer(text):
            if kind != "secret" or re.search(r"[0-9]", m[0]) and re.search(r"[A-Za-z]", m[0]):
                yield m.start(), m.end(), kind


def made_up_examples(count: int, seed: int) -> list[tuple[str, bool]]:
    """Invented texts with one written number, code or address each, and whether it is personal."""
    r = random.Random(seed)

    def some(pattern: str) -> str:
        """9 becomes a digit, x a hexadecimal digit, k a letter or digit, a a small letter."""
        sets = {"9": "0123456789", "x": "0123456789abcdef", "k": "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789",
                "a": "abcdefghijklmnoprstuvw", "A": "ABCDEFGHKLMNPRSTVW"}
        return "".join(r.choice(sets[c]) if c in sets else c for c in pattern)

    personal = ["aaaa.aaaaa (@) aaaaaa(.)com", "aaaaa99(@)aaaaa(.)org", "aaaaa(@)aaaaaa(.)com", "(999) 999-9999", "999-999-9999",
                "999.999.9999", "0999 999 9999", "099 9999 9999", "999-99-9999", "AA99 9999 9999 9999 9999 99", "AA999999999999999999",
                "x" * 32, "x" * 40, "x" * 64, "k" * 24, "k" * 40, "x" * 256, "x" * 600, "k" * 90, "k" * 240, "k" * 900]
    harmless = ["2099-09-09 09:99", "1999-2009", "09/09/2099", "9999999", "9 999 999", "99.99.9999", "999-9-99-999999-9", "99999999",
                "2099/09/09/99999", "20990909999999", "aaaa(@)aaaaaa(.)com", "aaaa(@)www.aaaaaa(.)org", "aaa(@)aaaa(.)Aaaa", "Aaaa(@)aaaa(.)Aa",
                "aaaa-aaaaaa-aaaaaaa-99", "aaaaaaaaaaaaaaaaaa9", "aaaa/aaaaaa/aaaaa/99", "999 999 999", "9.99999999999999", "99.99999999",
                "aaaaaa-aaa-" * 25 + "9", "aaaa/aaaaaaa/" * 40 + "99", "-" * 300 + "a9", "a" + "0" * 250, "b7" * 150]
    out = []
    for _ in range(count):
        good = r.random() < 0.5
        shape = r.choice(personal if good else harmless)
        # Harmless: "a look at example.com", or a sentence that begins without a space.
        disguise = r.choice([(" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", "."), (" (at) ", "."), ("[at]", "."),
                             (" at ", ".")]) if good else (" at ", ".")
        if "(@)" in shape:
            left, right = re.sub("aaa+", lambda m: "a" * r.randint(2, 11), shape).split("(@)")
            middle, last = right.split("(.)")
            value = some(left.strip()) + disguise[0] + some(middle.strip()) + disguise[1] + some(last)
        else:
            value = some(shape)
        cue = r.choice(sorted(_CUES if good else _HARMLESS)) if r.random() < 0.6 or good and "aaaaa(@)a" in shape else some("aaaaa")
        out.append((f"{some('aaa aaaaaa')} {cue}{r.choice([' ', ': ', ' = ', ' = ' + chr(34)])}{value} {some('aaaa aa')}", good))
    return out


class Trees:
    """Boosted trees as nested tuples, small enough to travel with each task."""

    def __init__(self, trees: list, weights: list[float], thresholds: dict[str, float]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def chance(self, features: list[float]) -> float:
        total = 0.0
        for node, weight in zip(self.trees, self.weights):
            while isinstance(node, tuple):
                feature, limit, low, high = node
                node = low if features[feature] <= limit else high
            total += weight * node
        return 1 / (1 + math.exp(-2 * total))


def _read_tree(lines: Iterator[str]):
    line = next(lines).strip()
    if line.startswith("Predict"):
        return float(line.split(":")[1])
    feature, limit = re.match(r"If \(feature (\d+) <= (.+)\)", line).groups()
    low = _read_tree(lines)
    next(lines)  # the matching Else
    return int(feature), float(limit), low, _read_tree(lines)


def train_trees(spark: SparkSession, examples: int = 3000, precision: float = 0.99, seed: int = 7) -> Trees:
    """Fit the trees to made-up examples, and each kind's threshold to a third as many others."""
    def rows(count: int, seed: int) -> list[tuple[str, list[float], float]]:
        return [(kind, describe(text, start, end, kind), float(good)) for text, good in made_up_examples(count, seed)
                for start, end, kind in candidates(text)]

    data = spark.createDataFrame(rows(examples, seed), "kind string, features array<double>, label double").coalesce(1)
    model = GBTClassifier(maxIter=15, maxDepth=4, seed=seed).fit(data.select(array_to_vector("features").alias("features"), "label"))
    trees = Trees([_read_tree(iter(t.toDebugString.strip().splitlines()[1:])) for t in model.trees], list(model.treeWeights), {})
    held = [(kind, trees.chance(features), label) for kind, features, label in rows(examples // 3, seed + 1)]
    for kind in _GENERATORS:
        ranked = sorted(((chance, label) for k, chance, label in held if k == kind), reverse=True)
        right, trees.thresholds[kind] = 0.0, 1.1
        for n, (chance, label) in enumerate(ranked, 1):
            right += label
            if right >= precision * n:
                trees.thresholds[kind] = max(chance, 0.5)
    return trees


def find_spans(text: str | None, trees: Trees) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """The base spans, and all spans: those and the selected candidates that overlap none, in text order."""
    if not text or not _MAYBE.search(text):
        return [], []
    base = base_spans(text)
    judged = sorted(((-trees.chance(describe(text, *c)), *c) for c in candidates(text)))
    added: list[tuple[int, int, str]] = []
    taken = bytearray(len(text))
    for start, end, _ in base:
        taken[start:end] = b"\1" * (end - start)
    for chance, start, end, kind in judged:
        if -chance >= trees.thresholds[kind] and not any(taken[start:end]):
            added.append((start, end, kind))
            taken[start:end] = b"\1" * (end - start)
    return base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """Replace each span by its kind in angle brackets; spans that overlap are replaced as one."""
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def personal_data(docs: DataFrame, trees: Trees | None = None) -> DataFrame:
    """Find and redact personal data in every text.

    ``docs`` has ``text``; its other columns are kept as they are.  Adds
    ``base_spans``, ``spans`` (both arrays of start, end and kind, in code
    points, end exclusive) and ``redacted``, the text with every span
    replaced by its kind.  Null and empty texts have no spans and stay as
    they are; repeated rows stay.  Columns of ``docs`` with these names are replaced.
    """
    trees = trees or train_trees(docs.sparkSession)
    docs = docs.drop("base_spans", "spans", "redacted")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            found = [find_spans(t, trees) for t in texts]
            base, spans = ([[{"start": s, "end": e, "kind": k} for s, e, k in f[i]] for f in found] for i in (0, 1))
            redacted = [redact(t, f[1]) if f[1] else t for t, f in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(base, _SPANS), pa.array(spans, _SPANS), pa.array(redacted, pa.string())],
                names=[*batch.schema.names, "base_spans", "spans", "redacted"])

    span = "array<struct<start: long, end: long, kind: string>>"
    schema = docs.limit(0).select("*", F.lit(None).cast(span).alias("base_spans"), F.lit(None).cast(span).alias("spans"),
                                  F.lit(None).cast("string").alias("redacted")).schema
    return docs.mapInArrow(rows, schema)


def redact_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with personal data replaced in ``text``, and ``n_chars``, if there, counted anew.

    Every row stays, repeated ones and those with null or empty texts too.
    """
    trees = train_trees(docs.sparkSession)

    def work(texts: pa.Array) -> dict[str, pa.Array]:
        redacted = pa.array([redact(t, find_spans(t, trees)[1]) if t else t for t in texts.to_pylist()], pa.string())
        return {"text": redacted, "n_chars": pc.utf8_length(redacted)}

    return map_whole_rows(docs, work, replaced="text n_chars")

"""The corpus jobs' columns against plain Python versions, on odd texts."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_operators import naive_counts, near_groups, prose
from txnrisk.llm import queries

# Invented data: none of these belongs to anyone; the card numbers are well-known test numbers.
PERSONAL = ("é write to ann.lee@mail.example.com, b@c.d@e.f or x@y from 10.0.0.255, 10.0.0.256 and 1.2.3.4.5; cards 4111 1111 1111 1111, 4111-1111-1111-1112 "
            "and 5500000000000004; call +1 (555) 010-9999 or +12 34")
TEXTS = {1: None, 2: "", 3: " \n\t ", 4: "one", 5: PERSONAL, 6: prose(1, 5000), 7: prose(2, 60), 8: prose(2, 60), 9: prose(2, 60).upper() + " end",
         10: "the same eight words come here once more " * 9, 11: "a line\na line\n\n# $ | <b>\na line", 12: "Σ É é ﬁ 日本語   x y \0", 13: "x" * 9000,
         **{i: prose(i, 25 + i) for i in range(20, 60)}}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def by_document(frame):
    rows = frame.collect()
    assert sorted(r.doc_id for r in rows) == sorted(TEXTS)
    return {r.doc_id: r for r in rows}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal_spans(text):
    """Leftmost matches of each kind that pass its test, by start and then kind."""
    digits = re.compile("[^0-9]")
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits.sub("", m)) <= 19 and luhn(digits.sub("", m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits.sub("", m)) <= 15)]
    found = [(m.start(), n, kind, m.end()) for n, (kind, pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text or "") if good(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data_columns(spark, folder):
    got = by_document(queries.find_personal_data(spark, folder))
    assert len(personal_spans(PERSONAL)) == 7
    for i, text in TEXTS.items():
        spans = personal_spans(text)
        written = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert got[i].base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [got[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        assert set(written) <= set(got[i].spans.split(","))


def test_packing_columns(spark, folder):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.pack_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(TEXTS)
    for i, text in TEXTS.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.length > 0 and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(held)])
        assert [offset for offset, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_quality_rule_columns(spark, folder):
    for i, r in by_document(queries.judge_by_rules(spark, folder)).items():
        counts = naive_counts(TEXTS[i])
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (*counts, failed)
        assert not (failed and r.kept)


def test_shard_columns(spark, folder):
    slots = defaultdict(list)
    for i, r in by_document(queries.assign_shards(spark, folder)).items():
        data = (TEXTS[i] or "").encode()
        assert r["size"] == len(data) + 8 and r.law == "key" and 0 <= r.shard < 24 and r.grown_shard in (r.shard, 24)
        assert r.text_crc32 == zlib.crc32(data)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_near_duplicate_columns(spark, folder):
    top, sets = near_groups(TEXTS, 2, 80)
    for i, r in by_document(queries.group_near_duplicates(spark, folder)).items():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[i]), top[i], top[i] == i)
    assert top[8] == top[9] == 7

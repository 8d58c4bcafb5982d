import itertools
import os
import random
import re
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnrisk.llm import decontamination, html_text, licences, line_quality, near_duplicates, packing, personal_data
from txnrisk.llm import quality_rules, sharding, token_counts

WORDS = [a + b for a in ("ka", "lo", "mi", "ten", "sur") for b in ("ra", "del", "no", "vis", "e")]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(30)) * (r.random() < 0.5) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, tiny, long, repeated and clashing rows."""
    long = prose(1, 30_000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long), (6, long + " end"), (7, prose(2, 60)), (7, prose(2, 60)), (None, prose(3, 60)),
            (8, "\0 <|endoftext|> Σ É é ﬁ"), (9, "x" * 50_000)]
    return spark.createDataFrame([(i, t, "a", "b", 1) for i, t in rows], "doc_id long, text string, band string, counts string, n_chars long")


def shingles_of(text, size):
    words = (text or "").encode().lower().split()
    return set(zip(*(words[k:] for k in range(size)))) if len(words) >= size else {tuple(words)} - {()}


def near_groups(docs, size, percent):
    """Components by comparing all pairs."""
    sets, top = {i: shingles_of(t, size) for i, t in docs.items()}, {i: i for i in docs}
    for a, b in itertools.combinations(sorted(docs), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            one, other = sorted((top[a], top[b]))
            top = {k: one if v == other else v for k, v in top.items()}
    return top, sets


def test_near_duplicates_match_all_pairs(spark):
    r, docs = random.Random(5), {}
    base = prose(0, 120).split()
    for i in range(90):  # a family whose members often resemble each other but not the first
        words = list(base)
        for _ in range(r.randrange(14)):
            words[r.randrange(len(words))] = "new" + str(r.randrange(999))
        docs[i] = " ".join(words)
    docs |= {100 + i: prose(i, 80) for i in range(20)} | {200: docs[3].upper(), 201: "two words", 202: "Two  words", 203: None, 204: ""}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    for size in (2, 5):
        top, sets = near_groups(docs, size, 80)
        got = {x.doc_id: x for x in near_duplicates.near_duplicates(frame, size).collect()}
        assert {i: x.component_id for i, x in got.items()} == top
        assert all(x.n_shingles == len(sets[i]) and x.kept == (top[i] == i) for i, x in got.items())


def test_near_duplicates_in_a_large_family_just_under_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20_000)  # so that the bands of the family need several blocks
    r, base, docs = random.Random(9), prose(50, 150).split(), {}
    for i in range(400):
        words = list(base)
        for at in r.sample(range(150), 8 if i % 40 else 2):
            words[at] = f"other{r.randrange(10**6)}"
        docs[i] = " ".join(words)
    top, _ = near_groups(docs, 2, 80)
    got = {x.doc_id: x.component_id for x in near_duplicates.near_duplicates(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), 2).collect()}
    assert got == top and 1 < len(set(top.values())) < 400


def test_rows_that_share_a_doc_id_are_grouped_by_their_own_text(spark):
    rows = [(5, prose(1, 90)), (5, prose(2, 90)), (7, prose(2, 90) + " end"), (8, prose(1, 90) + " end"), (9, prose(3, 90))]
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, version int")
    got = sorted((x.doc_id, x.component_id, x.kept) for x in near_duplicates.near_duplicates(frame).collect())
    assert got == [(5, 5, True), (5, 5, True), (7, 5, False), (8, 5, False), (9, 9, True)]
    assert sorted((x.doc_id, x.text) for x in near_duplicates.drop_near_duplicates(frame).collect()) == sorted([*rows[:2], rows[4]])


def test_circulant_signatures_estimate_similarity():
    a, b = np.arange(0, 900, dtype=np.uint64), np.arange(100, 1000, dtype=np.uint64)
    one, two = (near_duplicates.signatures(x, np.array([0]), 600)[:, 0] for x in (a, b))
    assert abs(np.mean(one == two) - 0.8) < 0.06


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("abc", min_size=1, max_size=5), min_size=1, max_size=15), st.text("abcd", max_size=25))
def test_piece_counts_equal_greedy_matching(pieces, word):
    at = n = 0
    while at < len(word):
        at += max((k for k in range(1, 6) if word[at:at + k] in pieces), default=1)
        n += 1
    assert token_counts.PieceCounter(pieces).count(word) == n


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("ab C.,'\n \t!9éÉΣ\0<|>"), st.characters(exclude_categories=["Cs"])), max_size=30), max_size=4))
def test_words_tokenize_as_the_whole_text(texts):
    tokenizer = packing._tokenizer(tokenizer_path("word_bpe_49k.json"))
    want = [e.ids for e in tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(texts)] == want


def test_packed_sequences_hold_every_token_once(spark, odd_docs):
    path = tokenizer_path("word_bpe_49k.json")
    pieces = packing.pack_documents(odd_docs, path, 1).toPandas()
    whole = packing._tokenizer(path).encode([r.text for r in odd_docs.collect()])
    assert pieces.length.sum() == sum(len(ids) // 4 + 1 for ids in whole)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 2048
    long = pieces[pieces.doc_id == 5].sort_values("start")
    assert b"".join(long.ids) == whole[4] + (1).to_bytes(4, "little")
    assert len(set(pieces.sequence_id)) * 2048 - pieces.length.sum() < 2048 * odd_docs.rdd.getNumPartitions()


def test_sequences_cost_about_the_same():
    lengths = [random.Random(i).randrange(20, 900) for i in range(2000)]
    cost = {}
    for _, _, size, sequence, _ in packing.pack(lengths, 2048, 4096.0):
        cost[sequence] = cost.get(sequence, 0) + size + size * size / 4096
    assert np.std(list(cost.values())) < 0.03 * np.mean(list(cost.values()))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=25), st.lists(st.integers(1, 4), min_size=1, max_size=15))
def test_tiles_are_common_runs_without_overlap(text, item):
    found = decontamination.tiles(text, item, 3)
    places = [p for i, j, k in found for p in range(i, i + k)], [p for i, j, k in found for p in range(j, j + k)]
    assert all(len(p) == len(set(p)) for p in places)
    assert all(text[i:i + k] == item[j:j + k] and k >= 3 for i, j, k in found)
    runs = [k for i in range(len(text)) for j in range(len(item)) for k in range(3, 16) if text[i:i + k] == item[j:j + k] and i + k <= len(text) and j + k <= len(item)]
    assert bool(found) == bool(runs)


def greedy_tiles(text, item, least):
    """Always the longest common run among free words, the first in the text and then in the item."""
    free, found = ([True] * len(text), [True] * len(item)), []
    while True:
        runs = []
        for i, j in itertools.product(range(len(text)), range(len(item))):
            k = 0
            while i + k < len(text) and j + k < len(item) and free[0][i + k] and free[1][j + k] and text[i + k] == item[j + k]:
                k += 1
            runs.append((-k, i, j))
        k, i, j = min(runs, default=(0, 0, 0))
        if -k < least:
            return sorted(found)
        free[0][i:i - k] = free[1][j:j - k] = [False] * -k
        found.append((i, j, -k))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=18), st.lists(st.integers(1, 3), min_size=1, max_size=12))
def test_tiles_are_taken_longest_first(text, item):
    assert sorted(decontamination.tiles(text, item, 2)) == greedy_tiles(text, item, 2)


def test_leaks_are_found_in_any_order(spark):
    items = spark.createDataFrame([(i, prose(100 + i, 30)) for i in range(5)] + [(9, None), (10, "short item")], "item_id long, text string")
    words = prose(102, 30).split()
    docs = spark.createDataFrame([
        (1, prose(1, 200) + " " + prose(101, 30).upper().replace(" ", ", ") + " " + prose(2, 50)),
        (2, " ".join([*words[20:], "between", *words[10:20], "them", *words[:10]])), (3, prose(3, 300)), (4, None),
        (5, " ".join(words[:8]) + " " + prose(5, 40))], "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.coverage for r in decontamination.leaked_items(docs, items).collect()}
    assert got == {(1, 1): 1.0, (2, 2): 1.0}


def test_leaks_of_items_that_repeat_themselves_are_found(spark):
    items = {1: "one small step at once " * 12, 2: "0 1 1 0 " * 20, 3: prose(7, 30)}
    docs = {i: f"{prose(10 + i, 90)} {text} {prose(20 + i, 40)}" for i, text in items.items()} | {4: prose(4, 90) + " one small step at once"}
    tables = [spark.createDataFrame(list(t.items()), f"{key} long, text string") for t, key in ((docs, "doc_id"), (items, "item_id"))]
    assert {(r.doc_id, r.item_id): r.coverage for r in decontamination.leaked_items(*tables).collect()} == {(i, i): 1.0 for i in items}


def test_common_seeds_meet_their_items_once(spark):
    r = random.Random(6)
    docs = spark.createDataFrame([(i, 7 if i % 3 else r.randrange(90)) for i in range(3000)], "doc_id long, seed long")
    items = spark.createDataFrame([(i, r.choice([7, 8, i])) for i in range(90)], "item_id long, seed long")
    met = decontamination._met(docs, items, share=0.05, parts=8)
    assert met.where("seed = 7").select("part").distinct().count() == 8 and met.where("seed <> 7").select("part").distinct().count() == 1
    plain = docs.join(items, "seed")
    assert met.drop("part").exceptAll(plain).isEmpty() and plain.exceptAll(met.drop("part")).isEmpty()


def test_new_shard_takes_rows_only_into_itself(spark, odd_docs):
    docs = spark.range(6000).selectExpr("id as doc_id", "cast(id as string) as text").union(odd_docs.select("doc_id", "text"))
    layout = sharding.even_layout(6, per_rack=2)
    rows = sharding.shard_documents(docs, layout, sharding.even_layout(7, built=6, per_rack=2)).toPandas()
    assert set(rows.grown_shard[rows.shard != rows.grown_shard]) == {6}
    sizes = rows.groupby("shard").slot.apply(sorted)
    assert all(s == list(range(len(s))) and 850 < len(s) < 1150 for s in sizes) and len(sizes) == 6
    heavier = {"region-0": layout["region-0"], "region-1": {"rack-2": {4: 3.0, 5: 1.0}}}
    moved = docs.select(sharding.shard_of(F.col("doc_id"), layout).alias("a"), sharding.shard_of(F.col("doc_id"), heavier).alias("b")).where("a <> b")
    moves = {(r.a, r.b) for r in moved.distinct().collect()}
    assert {b for a, b in moves if a < 4} == {4, 5} and {m for m in moves if m[0] >= 4} == {(5, 4)}


def test_each_number_of_shards_follows_from_the_one_before(spark):
    keys = spark.range(20_000).select("id", *(sharding.shard_of(F.col("id"), sharding.even_layout(n, built=24)).alias(f"s{n}") for n in range(24, 31))).toPandas()
    for n in range(24, 30):
        moved = keys[f"s{n}"] != keys[f"s{n + 1}"]
        assert set(keys[f"s{n + 1}"][moved]) == {n} and abs(moved.mean() - 1 / (n + 1)) < 0.01


def test_tokenizers_that_join_words_are_refused():
    with pytest.raises(ValueError, match="apart"):
        packing.WordTokenizer(tokenizer_path("byte_bpe_50k.json"))


def test_long_words_are_not_remembered():
    tokenizer, pieces = packing.WordTokenizer(tokenizer_path("word_bpe_49k.json")), token_counts.TextPieces(tokenizer_path("byte_bpe_50k.json"))
    assert tokenizer.encode(["short " + "long" * 5000 + "."]) == [tokenizer._one("short " + "long" * 5000 + ".")]
    assert pieces.count("long" * 5000) > 1000 and max(map(len, [*tokenizer.known, *pieces.known])) < 100


def naive_counts(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\v\f")]
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from("aa é\n #! "), max_size=80)), max_size=5))
def test_rule_counts_match_their_definition(texts):
    got = quality_rules.count_texts(pa.array(texts, pa.string()))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(int(got[n][i]) for n in names) for i in range(len(texts))] == [naive_counts(t) for t in texts]


def test_rules_learn_without_labels_which_votes_count(spark):
    r = random.Random(4)
    good = [(i, " ".join("the" if k % 4 == 0 else "".join(r.choices("abdeilmnorst", k=6)) for k in range(100))) for i in range(80)]
    noise = [(100 + i, " ".join(w + "***" for w in prose(i, 80).split())) for i in range(12)]
    docs = spark.createDataFrame(good + noise, "doc_id long, text string")
    got = {r.doc_id: r.kept for r in quality_rules.quality_by_rules(docs).collect()}
    assert [i for i, kept in got.items() if not kept] == [100 + i for i in range(12)]
    assert quality_rules.keep_good_documents(docs).count() == 80


def test_field_marginals_match_enumeration():
    r = np.random.default_rng(1)
    field = line_quality.LineField(r.normal(size=3), r.normal(size=(2, 2)))
    rows, starts = r.normal(size=(9, 3)), np.array([0, 4, 5, 5, 9])
    chance, pairs = field.marginals(rows, starts)
    want, expected = np.zeros(9), np.zeros((2, 2))
    for a, b in zip(starts[:-1], starts[1:]):
        total, good, joint = 0.0, np.zeros(b - a), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=b - a):
            p = np.exp(sum(y * (rows[a + i] @ field.emission) for i, y in enumerate(labels)) + sum(field.transition[y, z] for y, z in zip(labels, labels[1:])))
            total, good = total + p, good + p * np.array(labels)
            for y, z in zip(labels, labels[1:]):
                joint[y, z] += p
        want[a:b], expected = good / total, expected + joint / total
    assert np.allclose(chance, want) and np.allclose(pairs, expected)


def test_field_treats_long_texts_as_one_chain(monkeypatch):
    r = np.random.default_rng(2)
    field = line_quality.LineField(r.normal(size=3), r.normal(size=(2, 2)) * 2)
    rows, starts, weight = r.normal(size=(700, 3)), np.array([0, 1, 300, 364, 364, 700]), r.random(700)
    blocks = field.marginals(rows, starts, weight)
    monkeypatch.setattr(line_quality, "BLOCK_LINES", 1000)
    whole = field.marginals(rows, starts, weight)
    assert np.allclose(blocks[0], whole[0]) and np.allclose(blocks[1], whole[1])


def test_field_slope_matches_differences_of_the_likelihood():
    r = np.random.default_rng(3)
    size, starts, good, worth = 1 + 3 * 2, np.array([0, 3, 4, 8]), np.array([1, 0, 1]), np.array([0.5, 0.2, 0.3])
    features, weights = r.normal(size=(8, 2)), r.normal(size=size + 4)
    rows = line_quality.with_neighbours(features, starts)

    def likelihood(w):
        score, pair, total = rows @ w[:size], w[size:].reshape(2, 2), 0.0
        for text, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            def value(labels):
                return sum(y * score[a + i] for i, y in enumerate(labels)) + sum(pair[y, z] for y, z in zip(labels, labels[1:]))
            every = np.logaddexp.reduce([value(labels) for labels in itertools.product((0, 1), repeat=b - a)])
            total += worth[text] / (b - a) * (value([good[text]] * (b - a)) - every)
        return total

    slope = line_quality.LineField(weights[:size], weights[size:].reshape(2, 2)).slope(features, starts, good, worth)
    assert np.allclose(slope, [(likelihood(weights + e) - likelihood(weights - e)) / 2e-5 for e in np.eye(size + 4) * 1e-5], atol=1e-6)


def test_climb_finds_the_top():
    r = np.random.default_rng(4)
    a = r.normal(size=(50, 8)) * np.array([0.1, 1, 1, 1, 1, 1, 3, 5])
    label = r.integers(0, 2, 50)

    def slope(w):
        return a.T @ (label - 1 / (1 + np.exp(-a @ w))) / 50 - 0.01 * w
    assert np.linalg.norm(slope(line_quality.climb(slope, 8, 100, least=1e-6))) < 1e-6


def test_quality_model_separates_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    scored = line_quality.quality_scores(docs, line_quality.train_field(docs, labels.where(~held))).join(labels.where(held), "doc_id").toPandas()
    assert np.mean((scored.score >= 0.3) == (scored.quality == 1)) > 0.95


def test_personal_data_spans(spark):
    trees = personal_data.train_trees(spark)
    # Invented data: none of these belongs to anyone.
    text = ("write to ann.lee@mail.example.com or ann.lee (at) example (dot) com from 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 not "
            "4111111111111112, +1 (555) 010-9999, key = \"0f3a9c51d27be84460aa17c3952de8f1\" é, version 2024-01-05")
    base, spans = personal_data.find_spans(text, trees)
    assert [(k, text[s:e]) for s, e, k in base] == [("email", "ann.lee@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                                                    ("phone", "+1 (555) 010-9999")]
    assert set(base) < set(spans)
    added = {text[s:e] for s, e, _ in set(spans) - set(base)}
    assert "0f3a9c51d27be84460aa17c3952de8f1" in added and "2024-01-05" not in added
    assert "ann.lee" not in personal_data.redact(text, spans)


def test_addresses_of_many_digits_are_judged():
    assert personal_data.base_spans("10.0.0." + "0" * 5000 + "1")[0][2] == "ip"
    assert [k for *_, k in personal_data.base_spans("10.0.0." + "9" * 5000)] == []


def test_spelled_addresses_need_no_digit(spark):
    trees = personal_data.train_trees(spark)
    # Invented addresses.
    for address in ("jane.roe (at) example.com", "jane.roe[at]example.com", "jane.roe at example.com", "jane.roe (at) example (dot) com"):
        text = f"Write to {address} for more"
        assert personal_data.redact(text, personal_data.find_spans(text, trees)[1]) == "Write to <email> for more"
    for text in ("Have a look at example.com for more", "There is more at www.example.com today", "We met at home.Then we left", "Look at this.It is late"):
        assert personal_data.find_spans(text, trees) == ([], [])


def test_long_secrets_are_found_whole(spark):
    trees, r = personal_data.train_trees(spark), random.Random(8)
    for size in (150, 201, 500, 3000):
        for letters in ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"):
            secret = "".join(r.choices(letters, k=size))  # made up for this test
            assert personal_data.find_spans(f"token = {secret} end", trees)[1] == [(8, 8 + size, "secret")]
    for harmless in ("some/folder/name/" * 30 + "99", "long-title-words-" * 20 + "9", "=" * 9 + "-" * 400 + "a1"):
        assert personal_data.find_spans(f"see {harmless} end", trees)[1] == []


@settings(max_examples=300, deadline=None)
@given(st.text("a1._+@- ", max_size=40))
def test_base_spans_are_leftmost_matches(text):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    want = [(m.start(), m.end(), kind) for kind, pattern in plain.items() for m in re.finditer(pattern, text)
            if kind == "email" or all(int(part) <= 255 for part in m[0].split("."))]
    assert [s for s in personal_data.base_spans(text) if s[2] in plain] == sorted(want, key=lambda s: (s[0], s[2]))


def test_long_runs_and_pages_take_linear_time():
    """If every place started a new search over the rest, these would take very long."""
    assert personal_data.base_spans("1" * 1_000_000 + ". x" + "a" * 1_000_000 + " @") == []
    assert html_text.main_text("<div>" + "<p>Some words" * 60_000 + "</div>") == ""


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p", ""),
    ("<nav><a href=x>Home</a></nav><article><h1>A &amp; b</h1><p>One<br>two  three<p>Four &am</article><footer>&copy; me</footer>", "A & b\n\nOne two three\n\nFour &am"),
    ("<main><div class='comments'><p>I think this is the best of all the things that I have read</p></div><p>Text</p><form>Name <input></form></main>", "Text"),
    ("<script>var a='<p>no</p>'</script><!-- <p>no</p> --><article><p>yes 1 < 2</p></article>", "yes 1 < 2"),
    ("<div><a href=a>Some links to the other pages of this site that are long</a></div><p>" + "It is the end of the day and we are at home. " * 6 + "</p><p>Short.</p>",
     ("It is the end of the day and we are at home. " * 6).strip() + "\n\nShort."),
])
def test_main_text_of_pages(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("wrapper", ["layout has-sidebar", "no-sidebar", "page page--with-banner", "sidebar-layout", "post comments-open"])
@pytest.mark.parametrize("tag", ["article", "main"])
def test_names_of_wrappers_never_discard_the_article(wrapper, tag):
    page = f"<div class='{wrapper}'><div class='sidebar'><p>Other</p></div><{tag}><p>Text</p><div class='comments'><p>Reply</p></div></{tag}></div>"
    assert html_text.main_text(page) == "Text"


def test_layout_names_declare_nothing():
    text = ("It is the end of the day and we are at home. " * 6).strip()
    assert html_text.main_text(f"<div class='has-sidebar'><p>{text}</p></div><div class='sidebar'><p>{text}</p></div>") == text
    assert html_text.main_text("<main><p>Text</p><div class='comments'><article class='comment'>Reply</article></div></main>") == "Text"


def test_linked_blocks_of_an_article_stay():
    text = ("It is the end of the day and we are at home. " * 6).strip()
    cited = "As <a href=a>the first report</a> and <a href=b>the second one</a> say, it was late in the day."
    others = "<ul><li><a href=d>Another page</a></li><li><a href=e>One more page</a></li></ul>"
    for tag in ("article", "main"):
        page = f"{others}<{tag}><h1><a href=c>Title</a></h1><p>{text}</p><p>{cited}</p><ul><li><a href=f>Source</a></li></ul><p>{text}</p></{tag}>{others}"
        assert html_text.main_text(page) == "\n\n".join(["Title", text, re.sub("<.*?>", "", cited), "Source", text])
    assert html_text.main_text(f"<article><p>{cited}</p></article>") == re.sub("<.*?>", "", cited)
    assert html_text.main_text(f"<main><h1>Pages</h1>{others}</main>") == ""


def test_licences_match_in_any_dress(spark):
    mit = dict(licences.LICENCES)["MIT"].replace("Permission", "Copyright (c) 2020 A. Person\n\nPermission", 1)
    docs = spark.createDataFrame([(1, mit.upper().replace('"', "'").replace("LICENSE", "LICENCE")), (2, mit + " and more"), (3, None),
                                  (4, "Some text.\nreleased under the MIT licence\nLicensed under CC BY 4.0.")], "doc_id long, text string")
    got = {r.doc_id: (r.licence, r.notices) for r in licences.licence_scan(docs).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, []), 4: (None, ["CC-BY-4.0", "MIT"])}


def test_notices_of_the_caller_match_at_any_length(spark):
    assert re.findall(r"[\w\[\]]+", licences._telling_words([text for _, text in licences.NOTICES])[4:]) == ["li[csz]en[csz]ed", "relea[csz]ed"]
    docs = spark.createDataFrame([(1, "a\nSPDX: MIT\nb"), (2, "Licensed under" + " " * 500 + "the MIT License"), (3, "spdx")], "doc_id long, text string")
    own = [("MIT", "SPDX MIT"), ("MIT", "Licensed under the MIT License")]
    assert {r.doc_id: r.notices for r in licences.licence_scan(docs, notices=own).collect()} == {1: ["MIT"], 2: ["MIT"], 3: []}


def test_long_licences_are_known_whole(spark):
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"]
    texts = [(resources.files("txnrisk.llm") / "licence_texts" / f"{name}.txt").read_text("utf-8") for name in names]
    texts += [" ".join(texts[0].split("END OF TERMS")[0].split()), texts[1][:-200]]
    got = licences.licence_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.licence for r in sorted(got)] == [*names, "Apache-2.0", None]


def test_copyright_lines_need_no_year(spark):
    # Invented holders.
    lines = ["Copyright (c) Some Corporation.", "Copyright © Some Corporation. All rights reserved.", "© A. Person", "Copyright A. Person and others",
             "(c) Copyright The Authors", "# COPYRIGHT (C) SOME CORPORATION"]
    known = {name: text for name, text in licences.LICENCES if name in ("MIT", "BSD-3-Clause")}
    docs = [(name, f"{line}\n\n{text}") for name, text in known.items() for line in lines]
    # Wrapped so that every sentence that speaks of copyright has the word at the start or the end of a line.
    sentence = r"(?i)\b(copyright)\b(?! \(c\)| \[| owner\])"
    docs += [(name, re.sub(sentence, wrap, text)) for name, text in licences.LICENCES for wrap in (r"\n\1", r"\1\n")]
    got = licences.licence_scan(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(docs)], "doc_id long, text string")).collect()
    assert [r.licence for r in sorted(got)] == [name for name, _ in docs]


def test_odd_rows_and_empty_tables(spark, odd_docs):
    layout, trees = sharding.even_layout(3), personal_data.train_trees(spark, 300)
    items = spark.createDataFrame([(1, None)], "item_id long, text string")
    field = line_quality.train_field(odd_docs, spark.createDataFrame([], "doc_id long, quality int"))
    per_row = [lambda d: near_duplicates.near_duplicates(d, 2), lambda d: token_counts.token_counts(d, tokenizer_path("byte_bpe_50k.json")),
               quality_rules.quality_by_rules, lambda d: sharding.shard_documents(d, layout), lambda d: personal_data.personal_data(d, trees),
               licences.licence_scan, lambda d: line_quality.quality_scores(d, field)]
    for f in per_row:
        assert f(odd_docs).count() == odd_docs.count() and f(odd_docs.limit(0)).count() == 0
    assert packing.pack_documents(odd_docs.limit(0), tokenizer_path("word_bpe_49k.json"), 1).count() == 0
    assert decontamination.leaked_items(odd_docs, items).count() == 0
    for stage in (near_duplicates.drop_near_duplicates, lambda d: decontamination.drop_leaks(d, items.limit(0)), personal_data.redact_documents,
                  quality_rules.keep_good_documents):
        assert stage(odd_docs).columns == odd_docs.columns and stage(odd_docs.limit(0)).count() == 0
    assert sorted(str(r.doc_id) for r in near_duplicates.drop_near_duplicates(odd_docs).select("doc_id").collect()) == [
        "1", "2", "3", "4", "5", "7", "8", "9", "None"]


def test_rules_find_the_text_without_article_tags(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    plain = pages.withColumn("html", F.regexp_replace("html", r"<(/?)article\b", "<$1div"))
    known, found = ({r.page_id: r.text for r in html_text.extract_main_text(p).collect()} for p in (pages, plain))
    blocks = {i: set(text.split("\n\n")) for i, text in known.items()}
    assert all(b in blocks[i] for i, text in found.items() if text for b in text.split("\n\n"))
    assert sum(map(len, found.values())) > 0.9 * sum(map(len, known.values()))
    stop_words = html_text.learn_stop_words(pages)
    assert len(stop_words.words) == html_text.FREQUENT and {"the", "und", "et", "de"} <= stop_words.words
    assert html_text.learn_stop_words(pages.limit(0)) == html_text.StopWords()

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from txnrisk.llm import toxicity
from txnrisk.llm.queries import score_toxicity

#: Mild insults, disguised for the tests.
DISGUISED = {"1d10t": "idiot", "m0r0n": "moron", "i d i o t": "idiot", "stuuupid": "stupid", "$tupid": "stupid", "l.o.s.e.r": "loser", "cl0wnnn": "clown"}


@pytest.fixture(scope="module")
def restorer(sf001, spark):
    texts = pa.array([r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()])
    return toxicity.Restorer(toxicity.language_model(toxicity.count_trigrams(texts)))


def test_disguised_words_are_restored(restorer):
    assert {w: restorer.restore(w) for w in DISGUISED} == DISGUISED
    assert restorer.restore("") == "" and restorer.restore("plain") == "plain" and restorer.restore("1" * 5000)


def test_decoding_finds_the_best_way_through_the_lattice(restorer):
    def value(text):
        codes = [toxicity.EDGE, toxicity.EDGE, *map(toxicity._class, text), toxicity.EDGE]
        return sum(restorer.model[a][b][c] for a, b, c in zip(codes, codes[1:], codes[2:]))

    r = random.Random(3)
    for _ in range(150):
        text = "".join(r.choice("aab10$*-.és") for _ in range(r.randrange(1, 6)))
        ways = itertools.product(*restorer.lattice(text))
        best = max((value("".join(s for s, _ in way)) + sum(c for _, c in way)) for way in ways)
        got = restorer.restore(text)
        costs = [sum(c for _, c in way) for way in itertools.product(*restorer.lattice(text)) if "".join(s for s, _ in way) == got]
        assert math.isclose(value(got) + max(costs), best, abs_tol=1e-9)


def test_words_of_each_text(restorer):
    texts = pa.array([None, "", "You, i d i o t! And m0r0n and", "and AND 12 %%% é", "a b"])
    known, text, word = toxicity.restored_words(texts, restorer)
    got = [{known[int(w)].as_py() for w in word[text == i]} for i in range(5)]
    assert got[:2] == [set(), set()] and {"you", "and", "moron"} <= got[2] and got[3:] == [{"and", "é"}, {"a", "b"}]
    assert len(set(zip(text, word))) == len(text)


def test_held_out_toxic_words_are_found(spark, sf001):
    """Documents whose label follows from their words; the disguised ones are made up for the test."""
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.train_toxicity(docs, labels)
    assert {"idiot", "moron", "stupid"} <= set(model.words)
    rows = [(i, f"The and of it {w} that was to be") for i, w in enumerate(DISGUISED)] + [(100, "The and of it that was to be"), (101, None), (102, ""), (102, "")]
    got = toxicity.toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert len(got) == len(rows) and {r.doc_id for r in got if r.score >= 0.5} == set(range(len(DISGUISED)))
    scored = score_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    assert np.mean(scored.toxic[scored.predicted == 1]) > 0.95 and np.mean(scored.predicted == scored.toxic) > 0.92


def test_without_labels_every_score_is_one_half(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    assert [r.score for r in toxicity.toxicity_scores(docs, model).collect()] == [0.5, 0.5]
    assert toxicity.toxicity_scores(docs.limit(0), toxicity.train_toxicity(docs.limit(0), labels)).count() == 0

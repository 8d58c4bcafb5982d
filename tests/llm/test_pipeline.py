import random

import numpy as np

import corpus_pipeline


def english(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abdeilmnorst", k=6)) if i % 4 else "the" for i in range(n))


def test_pipeline_keeps_each_clean_text_once(spark, tmp_path):
    """Odd rows included; the card number is a well-known test number."""
    clean = {i: english(i, 120) for i in range(1, 40)}
    item = english(99, 40)
    rows = [*clean.items(), (3, clean[3]), (50, clean[5] + " end"), (51, None), (52, ""), (53, "the same words again " * 30), (54, english(54, 50) + " " + item),
            (60, english(60, 90) + " card 4111 1111 1111 1111"), (None, english(61, 90))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns, name
        gone = {r.doc_id for r in before.select("doc_id").exceptAll(kept.select("doc_id")).collect()}
        assert gone == {"quality_rules": {51, 52, 53}, "near_duplicates": {3, 50}, "decontamination": {54}, "personal_data": set()}[name]
    assert kept.where("doc_id = 60 and text like '%<card>' and n_chars = length(text)").count() == 1
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(pieces.doc_id.dropna().astype(int)) == {*clean, 60} and pieces.doc_id.isna().any()
    assert pieces.groupby(pieces.doc_id.fillna(-1)).length.sum().equals(pieces.groupby(pieces.doc_id.fillna(-1)).doc_tokens.first())
    assert np.all(pieces.ids.map(len) == 4 * pieces.length)

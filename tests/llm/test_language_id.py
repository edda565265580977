import numpy as np

from cadenza.llm import language_id as lid


def test_held_out_accuracy(spark, sf01):
    out = lid.predict_languages(spark, sf01)
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang", "text")
    rows = out.join(docs, "doc_id").where("held_out and lang is not null and length(text) > 40").select("lang", "lang_pred", "score").collect()
    assert len(rows) > 200
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert out.count() == docs.count()


def test_odd_rows(spark):
    rows = [(1, "the cat sat on the mat", "en", 1), (2, "le chat est sur la table", "fr", 2), (None, None, None, 3), (5, "", "en", 4), (6, "123 $$$", None, 5), (7, "the dog " * 40000, "en", 6), (7, "the dog", "en", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = lid.train(docs)
    out = {r["lang_pred"] for r in lid.predict(docs, model).where("text is null or text in ('', '123 $$$')").collect()}
    assert out == {"und"}
    assert lid.predict(docs, model).count() == 7
    empty = lid.train(docs.limit(0))
    assert [r["lang_pred"] for r in lid.predict(docs, empty).select("lang_pred").distinct().collect()] == ["und"]


def test_grams_of_long_texts_equal_one_pass(monkeypatch):
    text = "Ünder the bridge " * 50
    whole = lid.gram_counts(text)
    monkeypatch.setattr(lid, "_CHUNK", 7)
    assert (lid.gram_counts(text) == whole).all()
    assert whole.sum() == 3 * len(text) - 3

import corpus_pipeline
from cadenza.session import new_run_dir, save_table


def test_stages_on_odd_rows(spark, sf01, tmp_path):
    """Every stage takes nulls, empty texts, repeated rows and an empty table, and returns the columns of documents."""
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, f"the house number {i} is near the river and the old mill {i * 7}", "en", "src0", 50) for i in range(40)]
    rows += [(None, None, None, None, None), (3, rows[3][1], "en", "src0", 50), (99, "", "en", None, 0), (98, "!!! ???", None, "src1", 7), (97, None, "en", "src1", 0)]
    for given in (rows, []):
        docs = spark.createDataFrame(given, columns)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = save_table(stage(spark, docs, sf01), new_run_dir(spark, "stage"))
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert docs.count() == (40 if given else 0)
        corpus_pipeline.STAGES[-1][1](spark, docs, sf01).count()


def test_whole_run_keeps_clean_documents(spark, sf01):
    out = corpus_pipeline.run(spark, sf01)
    assert out.select("doc_id").distinct().count() > 200
    assert out.where("text rlike '(?i)token *= *.[0-9a-f]{40}'").count() == 0


def test_documents_stay_when_no_label_exists(spark, sf01):
    docs = spark.createDataFrame([(i, f"some words {i}", None, None, 12) for i in range(5)], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.known_language(spark, docs, sf01).count() == 5


def test_texts_that_share_an_id_are_judged_each(spark, sf01):
    words = lambda seed: " ".join(f"w{(seed * 37 + i * i) % 1009}" for i in range(80))
    rows = [(1, words(1)), (5, words(2)), (5, words(3)), (5, words(1)), (5, words(2)), (6, words(3)), (None, words(1)), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted(corpus_pipeline.one_of_each_group(spark, docs, sf01).collect(), key=str)
    assert out == sorted([(1, words(1)), (5, words(2)), (5, words(3)), (None, words(1)), (7, None)], key=str)

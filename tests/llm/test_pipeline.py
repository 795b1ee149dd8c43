"""The pipeline's stages on texts made up for the tests."""

from corpus_pipeline import known_language


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "12 + 3", None), (3, None, None), (4, "文字", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [1, 4]

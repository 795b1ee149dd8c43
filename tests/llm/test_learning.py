"""Language and quality models on held-out documents."""

import os

from pyspark.sql import functions as F

from cambio.llm.language import has_letter, identified, learn_languages
from cambio.llm.quality import features, learn_quality, scored
from cambio.llm.queries import document_language, document_quality
from cambio.sources.tables import read_table


def test_language_of_held_out_documents(spark, medium):
    known = read_table(spark, medium, "documents").select("doc_id", "lang")
    found = document_language(spark, medium).where("held_out").join(known, "doc_id")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 250 and right > 0.95


def test_texts_without_language(spark, medium):
    model = learn_languages(read_table(spark, medium, "documents"))
    odd = [(1, None, 0.1), (2, "", 0.2), (3, "12 34 !?", 0.3), (4, "the of and that", 0.4), (None, "日本", 0.5)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, score double")
    found = {r.doc.doc_id: r for r in identified(docs, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[4].lang_pred == "en"
    assert found[4].doc.score == 0.4 and all(0 <= r.score <= 1 for r in found.values())


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert {r.lang_pred for r in identified(docs, learn_languages(none)).collect()} == {"und"}
    assert {r.score for r in scored(docs, learn_quality(none, none)).collect()} == {0.5}


def test_quality_of_held_out_documents(spark, medium):
    marked = read_table(spark, medium, "labels").select("doc_id", "quality")
    found = document_quality(spark, medium)
    assert found.count() == read_table(spark, medium, "documents").count()
    held = found.where("held_out").join(marked, "doc_id")
    assert held.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_same_results_on_a_rerun(spark, small):
    assert os.path.isdir(small)
    first, second = (sorted(document_quality(spark, small).collect()) for _ in range(2))
    assert first == second


def test_signs_that_only_look_like_letters_are_no_language():
    assert [has_letter(t) for t in (None, "", "Ⅷ ⓐ 12 !", "x", "日", "ª")] == [False, False, False, True, True, True]


def test_quality_reads_whole_words_in_their_order(spark):
    """The sentences are made up for this test, one in a senseless order."""
    assert (features("internationalization") != features("interxxxxxxxxxxation")).any()
    good, shuffled = "the cat sat on the mat and looked at the rain", "rain the at the mat looked and the on sat cat"
    assert sorted(good.split()) == sorted(shuffled.split())
    rows = [(i, good if i % 2 else shuffled, i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs = docs.withColumn("score", F.lit("clash"))
    model = learn_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in scored(docs, model).collect()}
    assert len(scores) == 200 and min(scores[i] for i in range(1, 200, 2)) > 0.7 > max(scores[i] for i in range(0, 200, 2))


def test_quality_of_odd_rows(spark, small):
    """Repeated rows get equal scores, and a text of many megabytes gets one like its repeated part."""
    model = learn_quality(read_table(spark, small, "documents"), read_table(spark, small, "labels"))
    text = read_table(spark, small, "documents").where("length(text) > 500").orderBy("doc_id").first().text + "\n"
    rows = [(1, text), (1, text), (2, text * (4_000_000 // len(text))), (3, ""), (4, None)]
    found = [(r.doc_id, r.score) for r in scored(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()]
    scores = dict(found)
    assert len(found) == 5 and len({s for i, s in found if i == 1}) == 1
    assert abs(scores[1] - scores[2]) < 0.05 and scores[3] == scores[4]

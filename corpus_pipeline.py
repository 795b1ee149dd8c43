"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, folder)``.  :func:`run` applies
them in order to the ``documents`` table of a folder; every result is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cambio.llm.exact_duplicates import without_duplicates
from cambio.llm.language import UNKNOWN, identified, learn_languages
from cambio.llm.mixing import mixed_documents
from cambio.llm.near_duplicates import without_near_duplicates
from cambio.llm.packing import packed_sequences
from cambio.llm.storage import stored
from cambio.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any text in a language.

    If no document tells its language, those with a letter stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where("text RLIKE '\\\\p{L}' OR lower(text) <> upper(text)")
    found = identified(docs, model)
    return found.where(f"lang_pred <> '{UNKNOWN}'").select("doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return without_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return without_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of the words."""
    return mixed_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mix", weighted_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of a folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

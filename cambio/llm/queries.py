"""The corpus operators applied to stored tables: one function of ``(spark, folder)`` per question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.copied_sources import copied_sources
from cambio.llm.dialogues import perspectives
from cambio.llm.exact_duplicates import duplicate_groups
from cambio.llm.language import identified, learn_languages
from cambio.llm.lexical_search import ranked
from cambio.llm.mixing import source_mix
from cambio.llm.near_duplicates import near_duplicate_groups
from cambio.llm.packing import packed_sequences
from cambio.llm.quality import learn_quality, scored
from cambio.llm.repeated_passages import repeated_passages
from cambio.llm.token_counts import token_counts
from cambio.llm.top_k import top_inner_products
from cambio.llm.url_templates import judged
from cambio.llm.whitening import whitened
from cambio.sources.tables import read_table

#: Scores from which a document counts as good.
GOOD = 0.7


def fold(doc_id: str, folds: int):
    """The fold of a document, from the CRC-32 of its doc_id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the number of documents it is linked with."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), count_links=True)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fold."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold("doc_id", 4) == 2
    model = learn_quality(docs, labels.where(~held_out))
    return scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training example for each of its participants."""
    return perspectives(read_table(spark, folder, "conversations"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of 50 words or more that documents share with others."""
    return repeated_passages(read_table(spark, folder, "documents"))


def nearest_by_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every vector whose vec_id is divisible by 20, among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's whole text, and which of them stays."""
    return duplicate_groups(read_table(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the known languages outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    found = identified(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out)))
    return found.select("doc.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens in every document."""
    return token_counts(read_table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in full training sequences."""
    return packed_sequences(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes into a mix with a target share for each source."""
    mix = source_mix(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mix.select("doc.doc_id", "size", "source_size", "target", "taken", "copies")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the four strongest principal components, scaled to unit variance."""
    return whitened(read_table(spark, folder, "embeddings"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return ranked(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def allowed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by the rules for their host and path or by what similar paths of the host are worth."""
    return judged(read_table(spark, folder, "pages"))


def near_duplicates_across_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources copy from each other, from the groups of near copies among their documents."""
    return copied_sources(read_table(spark, folder, "documents"))

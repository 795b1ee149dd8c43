"""Exact duplicates by content-defined chunk recipes.

A text is cut at line ends that follow a least chunk length, so the cuts
depend on the content alone.  Each distinct chunk moves once, to verify that
its 64-bit identifier stands for no other chunk; documents then are compared
by their ordered lists of identifiers, and long texts move no more.
Identifiers that do stand for several chunks are told apart by the chunks'
SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.llm.storage import broadcast_if_small, cut

#: A chunk: at least 2048 characters up to a line end or the text's end, 16384 at most; or the rest of the text.
CHUNK = r"(?s).{2047,16383}?(?:\n|\z)|.{1,16384}"


def chunks(text: Column) -> Column:
    """The chunks of a text, in order; together they are the whole text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def duplicate_groups(docs: DataFrame, identifier=F.xxhash64) -> DataFrame:
    """The rows of ``docs`` with the group of equal texts that each belongs to.

    Returns the columns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  ``docs`` needs ``doc_id`` and ``text``.  Texts are equal
    when identical; NULL counts as empty.  The row with the largest doc_id
    stays; rows that repeat it stay with it.  A group in which no row has a
    doc_id keeps all its rows.  ``identifier`` names a chunk.
    """
    texts = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    named = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(
        identifier("chunk").alias("id"), "chunk"
    )
    shared = cut(named.distinct().groupBy("id").count().where("count > 1").select("id"))

    recipe = F.transform(chunks(F.col("text")), lambda c: identifier(c).cast("string"))
    recipes = texts.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("length"), recipe.alias("recipe")
    )
    if not shared.isEmpty():
        recipes = _told_apart(texts, shared, identifier)
    groups = recipes.groupBy("length", "recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    copied = cut(groups.where("group_size > 1"))  # on its own, so that Spark can split the rows of a large group
    return recipes.join(copied, ["length", "recipe"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def _told_apart(texts: DataFrame, shared: DataFrame, identifier) -> DataFrame:
    """Recipes in which an identifier shared by different chunks is followed by the chunk's SHA-256."""
    rows = texts.select("*", F.monotonically_increasing_id().alias("row"))
    parts = rows.select("row", "doc_id", F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("length"),
                        F.posexplode_outer(chunks(F.col("text"))).alias("place", "chunk"))
    parts = parts.withColumn("id", identifier("chunk"))
    parts = parts.join(broadcast_if_small(shared.withColumn("many", F.lit(True))), "id", "left")
    name = F.concat_ws(":", F.col("id").cast("string"), F.when(F.col("many"), F.sha2("chunk", 256)))
    return (
        parts.groupBy("row", "doc_id", "text_sha256", "length")
        .agg(F.array_sort(F.collect_list(F.struct("place", name.alias("name")))).alias("named"))
        .select("doc_id", "text_sha256", "length", F.col("named.name").alias("recipe"))
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every text, in all its columns: one with the text's largest doc_id.

    NULL counts as an empty text.  Rows are told apart by doc_id and text, so
    another text under the same doc_id stays.
    """
    rows = duplicate_groups(docs).where("group_size > 1").groupBy("doc_id", "text_sha256")
    rows = rows.agg(F.first("kept").alias("kept"), F.count("*").alias("times")).where("NOT kept OR times > 1")
    rows = cut(rows.select(F.col("doc_id").alias("copied_id"), F.col("text_sha256").alias("copied_text"), "kept"))
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    same = docs["doc_id"].eqNullSafe(F.col("copied_id")) & (digest == F.col("copied_text"))
    others = docs.join(broadcast_if_small(rows), same, "left_anti")
    repeated = rows.where("kept")
    if repeated.isEmpty():
        return others
    again = docs.join(broadcast_if_small(repeated), same, "left_semi").select(F.struct("*").alias("row"), digest.alias("digest"))
    return others.union(again.dropDuplicates(["digest"]).select("row.*"))

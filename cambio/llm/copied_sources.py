"""Which sources copy from each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.llm.near_duplicates import near_duplicate_groups
from cambio.llm.storage import stored

#: Everything but Unicode letters and digits separates words.
_BETWEEN_WORDS = r"[^\p{L}\p{Nd}]+"


def copied_sources(docs: DataFrame, width: int = 3, percent: int = 80) -> DataFrame:
    """Pairs of sources with near copies: ``source_a``, ``source_b``, ``groups``, ``docs_a`` and ``docs_b``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; others are ignored.
    Documents are near copies if they share ``percent`` of their runs of
    ``width`` words, whatever their case and punctuation; ``groups`` counts the
    groups of near copies that hold documents of both sources, ``docs_a`` and
    ``docs_b`` the documents of each in them.  Documents without source or
    words have no part in it.
    """
    words = F.lower(F.regexp_replace("text", _BETWEEN_WORDS, " "))
    docs = stored(docs.where("text IS NOT NULL AND source IS NOT NULL").select("doc_id", "source", words.alias("text")), "document-words")
    groups = near_duplicate_groups(docs, width, percent).where("n_shingles > 0").select("doc_id", "component_id")
    held = docs.select("doc_id", "source").join(groups, "doc_id").groupBy("component_id", "source").agg(F.count(F.lit(1)).alias("docs"))
    held = stored(held, "group-sources")  # one row per group and source, however many copies there are
    a = held.select("component_id", F.col("source").alias("source_a"), F.col("docs").alias("docs_a"))
    b = held.select("component_id", F.col("source").alias("source_b"), F.col("docs").alias("docs_b"))
    return a.join(b, "component_id").where("source_a < source_b").groupBy("source_a", "source_b").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("docs_a").alias("docs_a"), F.sum("docs_b").alias("docs_b")
    )

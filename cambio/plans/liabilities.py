"""Proof of liabilities: one hash that commits the exchange to all customer balances.

The balances are the leaves of a hash tree.  Its root can be published without
any customer's data; each customer gets the few hashes that lead from their own
statement to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambio.operators.ledger_daily import user_net_position
from cambio.session import scratch_folder
from cambio.sources.tables import read_table

#: Leaves of the tree that one task joins, a power of two; the joined hashes are the next leaves.
BLOCK_LEAVES = 4096


def statements(balances: DataFrame) -> DataFrame:
    """Each customer's balances above zero as one line of text: ``user_id``, ``statement``."""
    amount = F.trim(F.to_char("net", F.lit("9" * 19 + "0." + "0" * 18)))  # never in scientific notation
    held = balances.where("net > 0").select("user_id", "currency", F.concat(F.lit(","), "currency", F.lit("="), amount).alias("text"))
    # A customer has at most one row for each currency.
    lines = held.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("currency", "text"))).alias("lines"))
    return lines.select("user_id", F.concat("user_id", F.array_join("lines.text", "")).alias("statement"))


def paths_to_root(leaves: list[bytes]) -> tuple[list[list[str]], bytes]:
    """For every leaf the hashes it is joined with on the way up, each after its side, and the root."""
    paths: list[list[str]] = [[] for _ in leaves]
    height = 0
    while len(leaves) > 1:
        partners = [("R" if i & 1 else "L") + leaf.hex() for i, leaf in enumerate(leaves)]
        for i, path in enumerate(paths):
            other = (i >> height) ^ 1
            if other < len(leaves):  # a last hash without a partner rises unchanged
                path.append(partners[other])
        pairs = [sha256(a + b).digest() for a, b in zip(leaves[::2], leaves[1::2])]
        leaves = pairs + leaves[len(pairs) * 2 :]
        height += 1
    return paths, leaves[0]


def _numbered(spark: SparkSession, leaves: DataFrame, base: str) -> DataFrame:
    """The leaves in order of user_id, with a column ``place`` that counts from 0 without gaps."""
    leaves.orderBy("user_id").withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{base}/leaves")
    held = spark.read.parquet(f"{base}/leaves").withColumn("part", F.shiftright("at", 33))
    # One row for every part that a task has sorted.
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = held.groupBy("part").agg(F.count(F.lit(1)).alias("size")).select("part", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return held.join(F.broadcast(parts), "part").withColumn("place", place).drop("part", "at", "start")


def _proven(spark: SparkSession, leaves: DataFrame, base: str, block: int) -> DataFrame:
    """``place``, ``path`` and ``root`` of every leaf ``(place, leaf)``."""

    def join(key: tuple[pa.Scalar], part: pa.Table) -> pa.Table:
        part = part.sort_by("place")
        paths, root = paths_to_root([bytes.fromhex(h) for h in part.column("leaf").to_pylist()])
        columns = [pa.array([v] * len(part), t) for v, t in ((key[0].as_py(), pa.int64()), (root.hex(), pa.string()))]
        return pa.table([part.column("place"), pa.array(paths, pa.list_(pa.string())), *columns], ["place", "path", "block", "root"])

    number = F.call_function("div", F.col("place"), F.lit(block)).alias("block")
    joined = leaves.select("place", "leaf").groupBy(number).applyInArrow(join, "place long, path array<string>, block long, root string")
    joined.write.parquet(base)
    joined = spark.read.parquet(base)
    roots = joined.where(F.col("place") == F.col("block") * block).select(F.col("block").alias("place"), F.col("root").alias("leaf"))
    if roots.limit(2).count() < 2:
        return joined.select("place", "path", "root")
    above = _proven(spark, roots, f"{base}-above", block).toDF("block", "rest", "top")
    return joined.join(above, "block").select("place", F.concat("path", "rest").alias("path"), F.col("top").alias("root"))


def publish_proofs(spark: SparkSession, balances: DataFrame, proofs: str, root: str, block: int = BLOCK_LEAVES) -> DataFrame:
    """Writes every customer's proof to ``proofs`` and the root alone to ``root``; returns the proofs.

    ``balances`` has one row per ``user_id`` and ``currency`` with its ``net``.
    Proofs are stored in order of user_id, so that reading one customer's skips
    all other files and row groups.
    """
    base = scratch_folder(spark, "liabilities")
    leaves = _numbered(spark, statements(balances).withColumn("leaf", F.sha2("statement", 256)), base)
    found = leaves.join(_proven(spark, leaves, f"{base}/tree", block), "place").select("user_id", "statement", "leaf", "path", "root")
    found.repartitionByRange("user_id").sortWithinPartitions("user_id").write.mode("overwrite").parquet(proofs)
    written = spark.read.schema(found.schema).parquet(proofs)
    written.select("root").limit(1).write.mode("overwrite").parquet(root)
    return written


def proof_of_liabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the root over all balances of a folder's ledger; returns the proofs."""
    balances = user_net_position(*(read_table(spark, folder, name) for name in ("deposits", "withdrawals")))
    base = scratch_folder(spark, "published-liabilities")
    return publish_proofs(spark, balances, f"{base}/proofs", f"{base}/root")

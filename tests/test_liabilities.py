"""Proofs lead from every customer's statement to the published root."""

from __future__ import annotations

import hashlib
import os
import uuid
from decimal import Decimal

import pytest

from cambio.plans import liabilities
from cambio.operators.ledger_daily import user_net_position
from cambio.sources.tables import read_table


def _sha(data: bytes) -> bytes:
    return hashlib.sha256(data).digest()


def _root(leaves: list[bytes]) -> str:
    while len(leaves) > 1:
        leaves = [_sha(b"".join(leaves[i : i + 2])) if i + 1 < len(leaves) else leaves[i] for i in range(0, len(leaves), 2)]
    return leaves[0].hex()


def _climbed(leaf: str, path: list[str]) -> str:
    node = bytes.fromhex(leaf)
    for step in path:
        other = bytes.fromhex(step[1:])
        node = _sha(other + node if step[0] == "L" else node + other)
    return node.hex()


@pytest.mark.parametrize("customers, block", [(1, 4), (4, 4), (5, 4), (23, 2), (70, 4)])
def test_every_path_ends_in_the_root(spark, scratch, customers, block):
    """The customers and their balances are made up."""
    rows = [(f"é{i:03d}", c, Decimal(i + 1) / 10**places) for i in range(customers) for c, places in (("mxn", 2), ("btc", 18))]
    rows += [("zero", "mxn", Decimal(0)), ("owes", "mxn", Decimal(-5))]
    balances = spark.createDataFrame(rows, "user_id string, currency string, net decimal(38,18)")
    base = os.path.join(scratch, f"proofs-{uuid.uuid4().hex[:8]}")
    found = liabilities.publish_proofs(spark, balances, f"{base}/proofs", f"{base}/root", block).orderBy("user_id").collect()
    assert [r.user_id for r in found] == [f"é{i:03d}" for i in range(customers)]
    assert found[0].statement == "é000,btc=0.000000000000000001,mxn=0.010000000000000000"
    assert all(r.leaf == _sha(r.statement.encode()).hex() for r in found)
    root = _root([bytes.fromhex(r.leaf) for r in found])
    assert {r.root for r in found} == {_climbed(r.leaf, r.path) for r in found} == {root}
    assert [tuple(r) for r in spark.read.parquet(f"{base}/root").collect()] == [(root,)]


def test_no_balances(spark, scratch):
    base = os.path.join(scratch, f"proofs-{uuid.uuid4().hex[:8]}")
    none = spark.createDataFrame([], "user_id string, currency string, net decimal(38,18)")
    assert liabilities.publish_proofs(spark, none, f"{base}/proofs", f"{base}/root").collect() == []


def test_statements_cover_all_positive_balances(spark, scratch, medium):
    found = liabilities.proof_of_liabilities(spark, medium).collect()
    net = user_net_position(read_table(spark, medium, "deposits"), read_table(spark, medium, "withdrawals")).where("net > 0").collect()
    assert {(r.user_id, *part.split("=")) for r in found for part in r.statement.split(",")[1:]} == {
        (r.user_id, r.currency, f"{r.net:.18f}") for r in net
    }

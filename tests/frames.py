"""Builders of order-book frames for tests; the ids and values are made up."""

from __future__ import annotations

import datetime as dt
import json


def level(v, r=100.0, a=1.0, side=1, o="TESTLEVEL0000001"):
    return {"o": o, "r": r, "a": a, "v": v, "t": side, "d": 1697324640000, "s": "undefined"}


def orders(book="btc_mxn", sent=1700000123456, bids=None, asks=None, **extra):
    msg = {"type": "orders", "book": book, "payload": {"bids": bids or [], "asks": asks or []}, "sent": sent}
    msg.update(extra)
    return json.dumps(msg)


def rows(values, start=dt.datetime(2023, 10, 14, 23, 0, 0)):
    """(seq, received_at, value) tuples, one second apart."""
    return [(i, start + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]


FRAME_SCHEMA = "seq long, received_at timestamp, value string"

"""Normalisation of account ids, currencies and other free-text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(c: Column | str) -> Column:
    """Trimmed and lower-cased text; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def is_complete(status: Column | str) -> Column:
    """True when a transaction status reads 'complete' after trimming and lower-casing."""
    return F.coalesce(normalized(status) == F.lit("complete"), F.lit(False))

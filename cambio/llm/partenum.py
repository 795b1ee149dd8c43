"""Signatures of sets that every two sufficiently similar sets share.

Sets are put into bands of similar size.  For each band the feature domain is
cut into parts, and a signature is the digest of all of a set's features in
one part.  The threshold and the size of a set limit the features in which it
and a similar set differ, and each of these touches one part.  So a set with
one more filled part than that has a part in common with every similar set.
Its first filled parts, up to that number, are its signatures: of two sets,
the one whose parts end first brings enough of them, and the other has them
all.

A set whose features fall into too few parts also has single features as
signatures, the first ones in hash order: of two similar sets of this kind,
these have at least one in common.
"""

from __future__ import annotations

import math

import numpy as np

from cambio.llm.shingles import mixed

#: Parts for each feature that may differ; the surplus makes up for parts that stay empty.
SURPLUS = 1.15
#: Added before rounding down, so that a bound is never too low.
_MARGIN = 1e-6


def band_of(size: int, threshold: float) -> int:
    """The band of a set: band i holds sizes from threshold**-i up to the next power."""
    return int(math.floor(math.log(size) / -math.log(threshold) + 1e-9))


def band_signatures(features: np.ndarray, band: int, threshold: float, differ: int) -> tuple[np.ndarray, bool]:
    """The signatures of a set (sorted hashed features) within a band, and whether they suffice.

    They do if there are more of them than the ``differ`` features that may differ.
    """
    parts = math.ceil(SURPLUS * (1 - threshold) * threshold ** -(band + 2)) + 1
    slots = (features >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    starts = np.concatenate(([0], np.flatnonzero(slots[1:] != slots[:-1]) + 1))
    digests = np.add.reduceat(mixed(features), starts)[: differ + 1]
    places = slots[starts[: differ + 1]] + np.uint64((band + 1) << 40)
    return mixed(digests + mixed(places)), len(starts) > differ


def signatures(features: np.ndarray, threshold: float) -> np.ndarray:
    """The signatures of which a set has one in common with every set at least ``threshold`` similar.

    A partner may lie in the set's own band or in a neighbouring one, so a set
    also has signatures in the band below its own.  An empty set has none.
    """
    size = len(features)
    if not size:
        return features
    band = band_of(size, threshold)
    found, enough = band_signatures(features, band, threshold, int(size * (1 - threshold) / threshold + _MARGIN))
    found = [found]
    if band:
        differ = int((size + threshold**-band) * (1 - threshold) / (1 + threshold) + _MARGIN)
        below, enough_below = band_signatures(features, band - 1, threshold, differ)
        found.append(below)
        enough = enough and enough_below
    if not enough:
        found.append(mixed(features[: int(size * (1 - threshold) + _MARGIN) + 1]))
    return np.concatenate(found)

"""Near-duplicate documents: groups linked by a high Jaccard similarity of word shingles.

Documents meet through the part signatures of :mod:`cambio.llm.partenum`.
Documents with the same shingle set count once.  In every group of documents
that share a signature, each is first compared with the most central one, the
one whose signatures are the most common.  That brings most copies together
with one comparison per member and signature: an edited copy shares its
untouched parts with the unedited text, and each edited part with the copies
that have the same edit.

Then the members of a signature that are still in different groups meet each
other.  A sketch of each set, the parity of its shingles in ``SLOTS`` slots,
bounds from below how many shingles differ, and rules out most pairs that are
not similar enough.  The others are compared, the most promising ones between
any two groups first, until every pair is compared or in one group.  Every
comparison is exact, on the whole texts.

All links lie within the groups.  To count them, the members of each group are
dealt into blocks, and every two blocks of a group meet once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.llm.components import connected_components
from cambio.llm.partenum import signatures
from cambio.llm.shingles import mixed, shingle_hashes
from cambio.llm.storage import bounded_batches, broadcast_if_small, cut, stored, without_ids

SLOTS = 2048
#: Members of a signature that meet in one task; larger groups are split.
BLOCK = 1000
#: Shingles that the members of a block have together, if no single one has more.
BLOCK_SHINGLES = 500_000
#: Shingles of a block that are compared at once.
_STEP = 4096


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether each slot holds an odd number of shingles, as bits of 64-bit numbers."""
    odd = np.bincount((shingles & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def set_key(shingles: np.ndarray) -> bytes:
    """A digest of a set of shingles, the same for equal sets only."""
    return np.array([shingles.sum(), mixed(shingles + np.uint64(1)).sum()], np.uint64).tobytes()


def _profiles(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, marks, sketches = [], [], [], [np.empty(0, np.int64)]
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                shingles = shingle_hashes(text, width)
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                sketches.append(sketch(shingles))
                marks.append(signatures(shingles, percent / 100).view(np.int64))
            ends = np.cumsum([0, *map(len, marks)], dtype=np.int32)
            marks = pa.ListArray.from_arrays(ends, np.concatenate([*marks, np.empty(0, np.int64)]))
            ends = np.arange(len(sizes) + 1, dtype=np.int32) * (SLOTS // 64)
            sketches = pa.ListArray.from_arrays(ends, np.concatenate(sketches))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), marks, sketches]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "signatures", "sketch"])

    return run


def _links(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, right = None, None
        for batch in batches:
            keep = []
            texts = [batch.column(c).cast(pa.binary()).to_pylist() for c in ("text_a", "text_b")]
            for i, (text_a, text_b) in enumerate(zip(*texts)):
                if right is None or text_b != last:
                    last, right = text_b, shingle_hashes(text_b, width)
                left = shingle_hashes(text_a, width)
                common = len(np.intersect1d(left, right, assume_unique=True))
                if common and 100 * common >= percent * (len(left) + len(right) - common):
                    keep.append(i)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    return run


def _compared(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar enough."""
    wanted = broadcast_if_small(cut(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))
    texts = stored(docs.join(wanted, "doc_id", "left_semi"), "compared-texts")
    sides = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    sides = sides.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return cut(sides.select("a", "b", "text_a", "text_b").mapInArrow(_links(width, percent), "a long, b long"))


def _differ(left: str, right: str) -> str:
    """A lower bound of the shingles that differ, from two sketches."""
    return " + ".join(f"bit_count({left}[{i}] ^ {right}[{i}])" for i in range(SLOTS // 64))


def _shared_signatures(profiles: DataFrame) -> DataFrame:
    marks = profiles.select("doc_id", "n_shingles", F.explode("signatures").alias("signature"))
    members = F.count("*").over(Window.partitionBy("signature"))
    return stored(marks.withColumn("members", members).where("members > 1"), "shared-signatures")


def _central_pairs(marks: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents to compare first: each with the most central one of every signature it shares."""
    score = marks.groupBy("doc_id").agg(F.sum("members").alias("score"))
    central = marks.join(score, "doc_id").groupBy("signature").agg(
        F.max(F.struct("score", (-F.col("doc_id")).alias("place"), F.col("n_shingles").alias("size"))).alias("hub")
    )
    pairs = (
        marks.join(central, "signature")
        .select(F.col("doc_id").alias("a"), (-F.col("hub.place")).alias("b"), "n_shingles", F.col("hub.size"))
        .where(f"a <> b AND 100 * least(n_shingles, size) >= {percent} * greatest(n_shingles, size)")
        .distinct()
    )
    for side in ("a", "b"):
        pairs = pairs.join(profiles.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    near = f"{100 + percent} * ({_differ('sketch_a', 'sketch_b')}) <= {100 - percent} * (n_shingles + size)"
    return pairs.where(near).select("a", "b")


def _pairs_between(marks: DataFrame, profiles: DataFrame, groups: DataFrame, tested: DataFrame, percent: int) -> DataFrame:
    """Untested pairs that share a signature, may be similar enough and lie in different groups.

    Returns ``a``, ``b``, their groups ``low`` and ``high``, and ``differ``, a lower bound of the shingles that differ.
    """
    groups = broadcast_if_small(groups.withColumnRenamed("node", "doc_id"))
    members = marks.where("members > 2").join(groups, "doc_id", "left")
    members = members.withColumn("component", F.coalesce("component", "doc_id"))
    split = members.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    split = cut(split.where("low < high").select("signature"))
    members = members.join(broadcast_if_small(split), "signature", "left_semi")
    members = members.join(profiles.select("doc_id", "sketch"), "doc_id")
    members = stored(members.withColumn("blocks", F.expr(f"int(ceil(members / {BLOCK}))")), "split-signatures")
    left = members.withColumn("block", F.expr("int(pmod(xxhash64(doc_id), blocks))")).alias("l")
    right = members.withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).alias("r")
    differ = _differ("l.sketch", "r.sketch")
    near = F.expr(
        "l.signature = r.signature AND l.block = r.block AND l.doc_id < r.doc_id AND l.component <> r.component"
        f" AND 100 * least(l.n_shingles, r.n_shingles) >= {percent} * greatest(l.n_shingles, r.n_shingles)"
        f" AND {100 + percent} * ({differ}) <= {100 - percent} * (l.n_shingles + r.n_shingles)"
    )
    pairs = left.join(right, near).selectExpr(
        "l.doc_id AS a", "r.doc_id AS b", "least(l.component, r.component) AS low",
        "greatest(l.component, r.component) AS high", f"{differ} AS differ",
    )
    tested = tested.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return cut(pairs.distinct().join(tested, ["a", "b"], "left_anti"))


def _links_between(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> list[DataFrame]:
    """Links that join the groups of ``pairs``; pairs whose groups have come together need no comparison."""
    found, most = [], 1
    order = Window.partitionBy("low", "high").orderBy("differ", "a", "b")
    while not pairs.isEmpty():
        pairs = cut(pairs.withColumn("place", F.row_number().over(order)))
        links = _compared(docs, pairs.where(f"place <= {most}").select("a", "b"), width, percent)
        found.append(links)
        joined = connected_components(pairs.join(links, ["a", "b"]).select(F.col("low").alias("a"), F.col("high").alias("b")))
        pairs = pairs.where(f"place > {most}").drop("place")
        for side in ("low", "high"):
            now = broadcast_if_small(joined.select(F.col("node").alias(side), F.col("component").alias("now")))
            pairs = pairs.join(now, side, "left").withColumn(side, F.coalesce("now", side)).drop("now")
        pairs = pairs.select("a", "b", F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"), "differ")
        pairs = cut(pairs.where("low <> high"))
        most *= 8
    return found


def _linked_copies(sets: list[np.ndarray], copies: np.ndarray, first: np.ndarray, within: bool, percent: int) -> np.ndarray:
    """For each set, the copies of the sets it is linked with.

    ``first`` marks the sets of the first block, which meet those of the second, or each other if ``within``.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    owners, places = owners[shared[places]], (np.cumsum(shared) - 1)[places[shared[places]]]
    order = np.argsort(places, kind="stable")
    owners, places = owners[order], places[order]
    left = np.flatnonzero(first)
    right = left if within else np.flatnonzero(~first)
    common = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, int(shared.sum()), _STEP):
        low, high = np.searchsorted(places, (start, start + _STEP))
        held = np.zeros((len(sets), min(_STEP, int(shared.sum()) - start)), np.float32)
        held[owners[low:high], places[low:high] - start] = 1
        common += (held[left] @ held[right].T).astype(np.int64)
    linked = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
    found = np.zeros(len(sets), np.int64)
    if within:
        np.fill_diagonal(linked, False)
    else:
        found[right] = copies[left] @ linked
    found[left] = linked @ copies[right]
    return found


def _block_links(width: int, percent: int):
    names = ["set_key", "n_shingles", "linked"]

    def tallied(members: dict, within: bool) -> pa.RecordBatch:
        sets, copies, first = zip(*members.values())
        linked = _linked_copies(list(sets), np.array(copies), np.array(first), within, percent)
        columns = [pa.array([key for _, key in members], pa.binary()), pa.array(map(len, sets), pa.int64()), pa.array(linked)]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, members = None, {}
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            columns = (batch.column(c).to_pylist() for c in ("component", "low", "high", "block", "doc_id", "set_key", "copies"))
            for text, component, low, high, block, doc_id, key, copies in zip(texts, *columns):
                if place != (component, low, high):
                    if members:
                        yield tallied(members, place[1] == place[2])
                    place, members = (component, low, high), {}
                shingles = shingle_hashes(text, width)
                if set_key(shingles) == key:  # a repeated doc_id may bring other texts
                    members[doc_id, key] = shingles, copies, block == low
        if members:
            yield tallied(members, place[1] == place[2])

    return run


def _link_counts(docs: DataFrame, sets: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """The number of documents with other sets that each set is linked with: ``set_key``, ``n_shingles``, ``linked``."""
    members = sets.join(broadcast_if_small(groups.withColumnRenamed("node", "first_id")), "first_id", "left")
    members = members.withColumn("component", F.coalesce("component", "first_id"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    several = cut(members.groupBy("component").agg(F.count("*").alias("members"), blocks.alias("blocks")).where("members > 1"))
    members = members.join(broadcast_if_small(several.drop("members")), "component")
    members = cut(members.withColumn("block", F.expr("int(pmod(xxhash64(set_key), blocks))")).withColumnRenamed("first_id", "doc_id"))
    place = ["component", "low", "high"]
    dealt = (
        docs.join(broadcast_if_small(members), "doc_id")
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select(*place, "block", "doc_id", "set_key", "copies", "text")
        .repartition(*place)
        .sortWithinPartitions(*place)
    )
    found = dealt.mapInArrow(_block_links(width, percent), "set_key binary, n_shingles long, linked long")
    return cut(found.groupBy("set_key", "n_shingles").agg(F.sum("linked").alias("linked")))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, count_links: bool = False) -> DataFrame:
    """The group of near copies of every document: ``doc_id``, ``n_shingles``, ``component_id``.

    ``docs`` needs the columns ``doc_id`` and ``text``; others are ignored.
    Two documents are linked when their sets of distinct ``width``-word
    shingles have a Jaccard similarity of at least ``percent`` / 100, and
    ``component_id`` is the smallest doc_id reachable by links.
    With ``count_links``, ``links`` is the number of other rows that a
    document is linked with, copies included.  A missing or wordless text has
    no shingles and is its own group; so is a row without doc_id, whose
    ``component_id`` is NULL.  Rows that repeat a doc_id are each returned, in
    the same group.
    """
    bounded_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, set_key binary, signatures array<long>, sketch array<long>"
    profiles = stored(docs.mapInArrow(_profiles(width, percent), schema), "shingle-profiles")

    named = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["set_key", "n_shingles"]
    sets = named.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    repeated = cut(sets.where("copies > 1"))  # on its own, so that Spark can split the rows of a large group
    copies = stored(
        named.select("doc_id", *same).join(broadcast_if_small(repeated), same).where("doc_id <> first_id").drop("copies"),
        "equal-sets",
    )
    distinct = named.join(broadcast_if_small(copies.drop("first_id")), ["doc_id", *same], "left_anti")
    marks = _shared_signatures(distinct)
    pairs = cut(_central_pairs(marks, distinct, percent))
    links = _compared(docs, pairs, width, percent)
    equal = copies.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(equal.union(links))
    more = _links_between(docs, _pairs_between(marks, distinct, groups, pairs, percent), width, percent)
    if more:
        groups = connected_components(reduce(DataFrame.union, more, equal.union(links)))

    found = profiles.select("doc_id", *same).join(broadcast_if_small(groups.withColumnRenamed("node", "doc_id")), "doc_id", "left")
    columns = ["doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")]
    if count_links:
        linked = _link_counts(docs, sets, groups, width, percent)
        found = found.join(broadcast_if_small(linked), same, "left").join(broadcast_if_small(repeated), same, "left")
        links = F.coalesce("linked", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
        columns.append(F.when(F.col("doc_id").isNull(), 0).otherwise(links).alias("links"))
    return found.select(*columns)


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every group of near copies, the one with the smallest doc_id.

    All columns are kept.  Documents without doc_id stay.  Different texts
    under one doc_id are documents of their own, and give way to those whose
    doc_id is theirs alone.
    """
    ids = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL")
    ids = cut(ids.select(F.col("doc_id").alias("repeated_id")))
    if ids.isEmpty():
        groups = near_duplicate_groups(docs, width, percent)
        return without_ids(docs, groups.where("doc_id <> component_id").select("doc_id"))
    # Texts under a repeated doc_id get numbers of their own, from 2**62 on.
    own = F.shiftrightunsigned(F.xxhash64("row.doc_id", "row.text"), 2).bitwiseOR(F.lit(1 << 62))
    rows = docs.select(F.struct("*").alias("row")).join(broadcast_if_small(ids), F.expr("row.doc_id = repeated_id"), "left")
    rows = rows.select("row", F.when(F.col("repeated_id").isNull(), F.col("row.doc_id")).otherwise(own).alias("doc_id"))
    groups = near_duplicate_groups(rows.select("doc_id", "row.text"), width, percent)
    return without_ids(rows, groups.where("doc_id <> component_id").select("doc_id")).select("row.*")

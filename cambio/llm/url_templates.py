"""URL filtering by rules and, where none fits, by what is known of a host's other pages.

The paths of every host form a tree of segments.  Numbers and rare segments
become wildcards; sibling branches that look alike below and whose labelled
pages are judged alike become one.  A path's way through the tree is its
template.  Templates whose labelled pages are mostly unwanted are rejected,
and with them their pages that have no label.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.llm.storage import broadcast_if_small, stored


class Rule(NamedTuple):
    """A verdict on all urls of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Segments of a path that the tree tells apart; the last one holds the rest of the path.
LEVELS = 3
#: A segment is a branch of its own if so many pages, and such a share of its parent's, have it.
LEAST_PAGES, LEAST_SHARE = 3, 0.02
#: Labelled pages that a template is taken to have besides its own, half of them unwanted.
PRIOR = 10
#: Templates with a lower share of wanted pages are rejected.
LEAST_PURITY = 0.25
#: How much branches may differ below, besides what chance explains.
TOLERANCE = 0.1
_KINDS = 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a url; both are empty if it is missing or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; NULL if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.text), r.text))
    fits = [((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path) for r in ordered]

    def first(values: list[str]) -> Column:
        return F.coalesce(*[F.when(f, F.lit(v)) for f, v in zip(fits, values)], F.lit(None).cast("string"))

    return first([r.text for r in ordered]), first([r.verdict for r in ordered])


def _shape(path: Column) -> Column:
    """The path with a 0 for every run of digits."""
    return F.regexp_replace(path, "[0-9]+", "0")


def _kind_below(level: int) -> Column:
    """What follows a segment, as a number below 16: how many segments, and whether the last has digits or an ending."""
    last = F.element_at("segments", -1)
    depth = F.least(F.size("segments") - 1 - level, F.lit(3))
    return depth * 4 + last.contains("0").cast("int") * 2 + last.contains(".").cast("int")


def _named_branches(shapes: DataFrame, level: int) -> DataFrame:
    """The segments of one level that stay, by host and parent, each with the name of its branch."""
    place = ["host", "template"]
    kinds = [F.sum(F.when(_kind_below(level) == i, F.col("pages")).otherwise(0)) for i in range(_KINDS)]
    branches = (
        shapes.where(F.size("segments") > level)
        .groupBy(*place, F.get("segments", level).alias("segment"))
        .agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "unwanted")], F.array(*kinds).alias("below"))
    )
    parents = branches.groupBy(*place).agg(F.sum("pages").alias("all_pages"))
    enough = (F.col("pages") >= LEAST_PAGES) & (F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
    # At most one branch for each LEAST_SHARE is left under a parent, so the windows stay small.
    branches = branches.join(parents, place).where(enough)
    share = F.round(F.try_divide("unwanted", "labelled") * 2)  # wanted, mixed, unwanted, or NULL without labels
    # Branches are compared with the average of those that are judged alike and have mostly the same below.
    alike = Window.partitionBy(*place, "judged", "mostly")
    pooled = F.array(*[F.sum(F.get("below", i)).over(alike) for i in range(_KINDS)])
    branches = branches.withColumn("judged", share).withColumn("mostly", F.array_position("below", F.array_max("below")))
    branches = branches.withColumn("pooled", pooled).withColumn("pool", F.sum("pages").over(alike))
    common = F.aggregate(
        F.zip_with("below", "pooled", lambda own, all_: F.least(own / F.col("pages"), all_ / F.col("pool"))),
        F.lit(0.0), lambda total, x: total + x,
    )
    chance = F.sqrt(F.size(F.filter("pooled", lambda x: x > 0)) / (2 * F.col("pages")))
    branches = branches.withColumn("joins", 1 - common <= TOLERANCE + chance)
    together = F.array_join(F.sort_array(F.collect_set(F.when(F.col("joins"), F.col("segment"))).over(alike)), "|")
    return branches.select(*place, "segment", F.when(F.col("joins"), together).otherwise(F.col("segment")).alias("branch"))


def path_templates(pages: DataFrame) -> DataFrame:
    """The template of every shape of path: ``host``, ``shape``, ``template``, ``pages``, ``labelled`` and ``purity``.

    ``pages`` has ``host``, ``path`` and ``unwanted``, which is NULL for pages
    without a label.  A shape is a path with 0 for its numbers; ``pages`` and
    ``labelled`` count its own pages, and ``purity`` is the smoothed share of
    wanted ones among the labelled pages of its template.
    """
    shapes = pages.groupBy("host", _shape(F.col("path")).alias("shape")).agg(
        F.count(F.lit(1)).alias("pages"), F.count("unwanted").alias("labelled"), F.count_if("unwanted").alias("unwanted")
    )
    shapes = shapes.withColumn("segments", F.split("shape", "/", LEVELS + 1)).withColumn("template", F.lit(""))

    def descended(shapes: DataFrame, level: int) -> DataFrame:
        shapes = stored(shapes, f"url-shapes-{level}")
        names = _named_branches(shapes, level).withColumnsRenamed({"host": "h", "template": "t", "segment": "s"})
        own = (F.col("host") == F.col("h")) & (F.col("template") == F.col("t")) & (F.get("segments", level) == F.col("s"))
        segment = F.when(F.size("segments") > level, F.concat(F.lit("/"), F.coalesce("branch", F.lit("*"))))
        template = F.concat("template", F.coalesce(segment, F.lit("")))
        return shapes.join(names, own, "left").withColumn("template", template).drop("h", "t", "s", "branch")

    shapes = stored(reduce(descended, range(1, LEVELS + 1), shapes), "url-templates")
    wanted = F.sum(F.col("labelled") - F.col("unwanted"))
    purity = ((wanted + PRIOR / 2) / (F.sum("labelled") + PRIOR)).alias("purity")
    judged = shapes.groupBy("host", "template").agg(purity)
    return shapes.join(judged, ["host", "template"]).select("host", "shape", "template", "pages", "labelled", "purity")


def judged(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every page with its ``host``, ``path``, the ``rule`` that fits its url and the ``verdict``, allow or block.

    ``pages`` needs ``page_id`` and ``url``; others are ignored.  ``rules`` is a
    short list.  The longest rule that fits decides; the pages it decides are
    the labelled ones, from which templates are judged.  Pages without a rule
    are blocked if their template is rejected, and allowed otherwise.  Missing
    urls have an empty host and path and are judged like any other; repeated
    rows each get a verdict, and count for their template each time.
    """
    host, path = host_and_path(F.col("url"))
    found = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    found = found.withColumn("rule", rule).withColumn("ruled", verdict)
    templates = path_templates(found.select("host", "path", (F.col("ruled") == "block").alias("unwanted")))
    key = F.xxhash64("host", "shape").alias("rejected")  # narrow, however long the paths are
    rejected = templates.where((F.col("purity") < LEAST_PURITY) & (F.col("labelled") < F.col("pages"))).select(key)
    rejected = broadcast_if_small(stored(rejected.distinct(), "rejected-paths"))
    own = F.when(F.col("ruled").isNull(), F.xxhash64("host", _shape(F.col("path"))))
    verdict = F.coalesce("ruled", F.when(F.col("rejected").isNotNull(), "block").otherwise("allow"))
    return found.join(rejected, own == F.col("rejected"), "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))

"""Allowing and blocking URLs by rules and by the standing of their hosts, in built-in functions.

Rules judge the URLs that they fit, and make seeds of those URLs' hosts. Trust then flows from the
allowed seeds along links (Gyongyi et al. 2004) and distrust from the blocked seeds against them
(Krishnan and Raj 2006): a host answers for where it points, not for who points at it.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    startswith,
    substring_index,
    transform,
    when,
)

from driftwork.functions.nesting import struct_of
from driftwork.llm.frames import ascii_lower, with_group_aggregates
from driftwork.operators.relational import join_hot_keys
from driftwork.sources.folders import materialize

RULE_SCHEMA = "host string, path string, verdict string"

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
PARENT_DOMAIN_PATTERN = r"^[^.]+\.([^.]+\..*[a-z])$"

# The propagation writes its state after this many steps, which keeps its plans short.
CHECKPOINT_INTERVAL = 6


@dataclass(frozen=True)
class PropagationConfig:
    """How standing spreads, and when it blocks a host.

    `damping` is the share that a host passes on, and `tolerance` the share of all standing that
    may be left unspread. A host and its parent domain count as linked both ways, with weight
    `kinship`. A host is blocked when its distrust exceeds both its trust and `min_distrust`, in
    units of one wholly blocked seed.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    kinship: float = 0.25
    min_distrust: float = 0.05

    def __post_init__(self):
        if not (0 < self.damping < 1 and 0 < self.tolerance < 1):
            raise ValueError("damping and tolerance must lie between 0 and 1")

    @property
    def steps(self) -> int:
        """The steps after which the tolerance is met on any graph."""
        return math.ceil(math.log(self.tolerance) / math.log(self.damping))


def url_parts(url: str) -> dict[str, Column]:
    """A URL's lower-cased `host` and its `path`. Both are empty for null or without `://`."""
    text = coalesce(url, lit(""))
    host, path = (regexp_extract(text, URL_PARTS_PATTERN, group) for group in (1, 2))
    return {"host": ascii_lower(host), "path": path}


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """For each `host` and `path` that a rule fits, the longest such `rule` and its `verdict`.

    A rule fits its host and all subdomains where the path starts with its own. Between rules of
    equal length, blocking wins. Rules without a host or verdict are ignored; a null path is empty.
    """
    rules = rules.dropna(subset=["host", "verdict"]).select(
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    rules = materialize(rules.distinct())
    most_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    endings = (
        substring_index("host", ".", -labels) for labels in range(1, most_labels + 1)
    )
    domains = places.select("host", "path", explode(array(*endings)).alias("domain"))
    fitting = domains.join(rules, "domain").filter(startswith("path", "prefix"))
    rule = concat("domain", "prefix")
    ranked = struct_of(length=length(rule), verdict=col("verdict"), rule=rule)
    best = fitting.groupBy("host", "path").agg(F.max(ranked).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def extract_linked_hosts(html: str) -> Column:
    """The distinct hosts that a page's anchors name."""
    found = regexp_extract_all(coalesce(html, lit("")), lit(LINKED_HOST_PATTERN))
    return array_distinct(transform(found, ascii_lower))


def build_host_edges(pages: DataFrame, kinship: float) -> DataFrame:
    """Weighted edges (`source`, `target`) from each page's `host` and `links`.

    A link counts once however many pages repeat it, and a host's links to itself do not count.
    """
    host = col("host")
    parent = regexp_extract("host", PARENT_DOMAIN_PATTERN, 1)

    def edge(source: Column, target: Column, weight: float) -> Column:
        return struct_of(source=source, target=target, weight=lit(float(weight)))

    links = transform("links", lambda target: edge(host, target, 1))
    kin = array(edge(host, parent, kinship), edge(parent, host, kinship))
    return (
        pages.select(inline(concat(links, kin)))
        .filter("source != target AND source != '' AND target != '' AND weight > 0")
        .groupBy("source", "target")
        .agg(F.max("weight").alias("weight"))
    )


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    settings: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Personalised PageRank of `trust` along the edges and of `distrust` against them.

    `seeds` and the result have the columns `host`, `trust` and `distrust`; hosts that no seed
    reaches are left out. What arrives at a dead end returns to the seeds, so either total is kept.
    """
    kinds = ["trust", "distrust"]
    along = edges.select(lit("trust").alias("kind"), "source", "target", "weight")
    against = edges.select(lit("distrust"), "target", "source", "weight")
    both = materialize(along.union(against).withColumnRenamed("source", "host"))
    share = settings.damping * col("weight") / col("outflow")
    moves = with_group_aggregates(both, ["kind", "host"], outflow=F.sum("weight"))
    moves = materialize(moves.select("kind", "host", "target", share.alias("share")))

    start = materialize(
        seeds.unpivot("host", kinds, "kind", "mass").filter(col("mass") > 0)
    )
    state = start
    for steps_left in reversed(range(settings.steps)):
        passed = join_hot_keys(moves, state, ["kind", "host"])
        arrived = passed.select("target", "kind", col("mass") * col("share"))
        state = (
            start.union(arrived)
            .groupBy("host", "kind")
            .agg(F.sum("mass").alias("mass"))
        )
        if steps_left % CHECKPOINT_INTERVAL == 0:
            state = materialize(state)

    seeded, spread = (
        dict(rows.groupBy("kind").sum("mass").collect()) for rows in (start, state)
    )

    def standing(kind: str) -> Column:
        mass = F.sum(when(col("kind") == kind, col("mass")).otherwise(0.0))
        return (mass * (seeded.get(kind, 1) / spread.get(kind, 1))).alias(kind)

    return state.groupBy("host").agg(*map(standing, kinds))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    html: str = "html",
    *,
    settings: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `trust` and `distrust` to every page.

    `rules` has the columns of `RULE`, with the verdict `allow` or `block`. A page that no rule fits
    is judged by its host's standing, and allowed if the host has none. A host's seeds are the
    shares of its pages that rules allow and block. A null page has no links, repeated rows stay
    repeated, and columns with the added names are replaced.
    """
    parts = url_parts(url)
    named = (column.alias(name) for name, column in parts.items())
    located = materialize(
        pages.select(*named, extract_linked_hosts(html).alias("links"))
    )
    matches = materialize(match_rules(located, rules))

    def share(verdict: str) -> Column:
        return avg(col("verdict").eqNullSafe(verdict).cast("int"))

    ruled = join_hot_keys(located, matches, ["host", "path"], "left")
    shares = share("allow").alias("trust"), share("block").alias("distrust")
    seeds = ruled.groupBy("host").agg(*shares)
    standing = materialize(
        propagate_trust(build_host_edges(located, settings.kinship), seeds, settings)
    )

    judged = pages.withColumns(parts).drop("rule", "verdict", "trust", "distrust")
    judged = join_hot_keys(judged, matches, ["host", "path"], "left")
    judged = join_hot_keys(judged, standing, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    suspect = col("distrust") > greatest("trust", lit(settings.min_distrust))
    by_standing = when(suspect, "block").otherwise("allow")
    return judged.withColumn("verdict", coalesce("verdict", by_standing))

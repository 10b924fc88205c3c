"""URL filter: host rules, and a path-template tree judged by labelled purity.

Paths of a host form a tree.  Digits are wildcards from the start; a segment
that takes many values under one branch becomes a wildcard too.  Branches next
to each other whose share of blocked pages cannot be told apart are merged.  A
template is rejected when its smoothed share of blocked labelled pages is high;
where a host has few labels, the same template on other hosts decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.session import materialize
from hourcast.sources.tables import read_table

#: (host and path, verdict); a rule holds for its host and all subdomains.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host in lower case; empty for null and for text without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty for null and for text without `://`."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def template_purity(labelled: DataFrame, depth: int = 4, fan_out: int = 20, prior: float = 0.25,
                    prior_pages: float = 4.0) -> DataFrame:
    """Share of blocked pages of each path template of each host.

    `labelled` has host, path and blocked (true, false, or null where unknown).
    Returns host, shape (the path with digits as wildcards) and purity.  Templates
    have at most `depth` segments; deeper ones count with the last.  A segment
    with over `fan_out` values that hold few pages each becomes a wildcard.  Each
    share is smoothed by `prior_pages` pages that are blocked as often as the same
    template on all hosts.  That share is smoothed in turn by as many pages of which
    `prior` are blocked, so a template that no host has labels for has purity `prior`.
    """
    segments = F.split(F.col("shape"), "/")
    pages = labelled.select("host", path_shape(F.col("path")).alias("shape"), F.col("blocked").cast("int").alias("blocked"))
    tree = materialize(pages.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("blocked").alias("known"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")))

    tree = tree.withColumn("branch", F.lit("")).withColumn("parent", F.lit(""))
    for level in range(1, depth + 1):
        segment = F.coalesce(F.get(segments, F.lit(level)), F.lit(""))
        tree = tree.withColumn("segment", segment)
        spread = tree.groupBy("host", "branch").agg(F.countDistinct("segment").alias("values"), F.sum("pages").alias("all"))
        tree = tree.join(spread, ["host", "branch"])
        variable = (F.col("values") > fan_out) & (F.col("all") < F.col("values") * fan_out)
        deeper = F.size(segments) > level
        tree = tree.select(
            "host", "shape", "pages", "known", "bad",
            F.when(deeper, F.concat_ws("/", "branch", F.when(variable, F.lit("*")).otherwise(F.col("segment")))).otherwise(F.col("branch")).alias("branch"),
            F.when(deeper, F.col("branch")).otherwise(F.col("parent")).alias("parent"))

    branches = tree.groupBy("host", "parent", "branch").agg(F.sum("known").alias("known"), F.sum("bad").alias("bad"))
    around = branches.groupBy("host", "parent").agg(F.sum("known").alias("near"), F.sum("bad").alias("near_bad"))
    rate = F.col("near_bad") / F.greatest("near", F.lit(1))
    alike = (F.col("known") > 0) & (
        F.abs(F.col("bad") - F.col("known") * rate) <= 2 * F.sqrt(F.col("known") * rate * (1 - rate)))
    judged = branches.join(around, ["host", "parent"]).select(
        "host", "branch", "parent",
        F.when(alike, F.col("near")).otherwise(F.col("known")).alias("n"),
        F.when(alike, F.col("near_bad")).otherwise(F.col("bad")).alias("b"))
    everywhere = branches.groupBy("branch").agg(
        ((F.sum("bad") + prior_pages * prior) / (F.sum("known") + prior_pages)).alias("usual"))
    judged = judged.join(everywhere, "branch").withColumn(
        "purity", (F.col("b") + prior_pages * F.col("usual")) / (F.col("n") + prior_pages)).drop("usual")
    return tree.join(judged, ["host", "parent", "branch"]).select("host", "shape", "purity", F.col("branch").alias("template"))


def path_shape(path: Column) -> Column:
    """The path with each run of digits as a wildcard."""
    return F.regexp_replace(path, "[0-9]+", "*")


def filter_urls(pages: DataFrame, rules=RULES, reject: float = 0.5) -> DataFrame:
    """Judge every page (page_id, url; more columns are ignored): allow or block.

    The longest rule that fits a url decides.  Rule verdicts are also the labels of
    the template tree, which decides the rest: a template whose purity is over
    `reject` is blocked.  Null urls and urls without `://` have an empty host and
    path.  One row per input row; `rule` is null where the tree decided.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parsed = parsed.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    purity = template_purity(parsed.select("host", "path", (F.col("_rule.verdict") == "block").alias("blocked")))
    # Only the pages without a rule need the tree; its table has one row per host and path shape.
    judged = parsed.withColumn("shape", path_shape(F.col("path"))).join(purity, ["host", "shape"], "left")
    own = F.when(F.col("purity") > reject, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce(F.col("_rule.verdict"), own).alias("verdict"), "template", "purity")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url."""
    return filter_urls(read_table(spark, data_dir, "pages"))

"""URL filter: a tree of path templates for every host.

Paths of one site follow a few templates. Runs of digits are marked at once; then,
level by level, the branches below each node are compared. Rare segments are variable
and become one wildcard. Frequent ones whose labels do not differ statistically from
their siblings' are merged into it too; the others stay as they are. The labels of
all pages under a template give its smoothed purity, and a template that is mostly
blocked is rejected as a whole, pages never labelled included.

The labels come from rules on host and path, which also decide the pages they fit.
What lies below the path of a rule has a tree of its own, so the rule's verdicts are no
evidence for or against the sections beside it. A page that no rule fits is judged by one
more tree, of the ruled pages of all hosts: a template that is mostly blocked there is
blocked on every host.
Pages are reduced to counts per host and path shape first, so a host with a third of
all pages is no heavier than its shapes.

Defined cases: a NULL url, or one without ``://``, has an empty host and path; a branch
without labels is allowed; repeated rows each get the verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.common import written
from menuscope.sources.tables import read_table

# Host and path of each rule; it holds for all subdomains and everything below.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
MIN_SHARE = 0.02
MIN_PAGES = 3
MIN_LABELS = 5
SPREAD = 2.0
PRIOR_PAGES = 4.0
MAX_BLOCKED = 0.8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a url."""
    at = F.instr(F.coalesce(url, F.lit("")), "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, NULL if none does."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, below = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + below)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def ruled_part(path: Column, rule: Column, rules: list[tuple[str, str]]) -> Column:
    """The leading segments of a path that its rule names; empty without a rule."""
    named = F.lit(0)
    for r, _ in rules:
        named = F.when(rule == r, F.lit(r.rstrip("/").count("/"))).otherwise(named)
    return F.array_join(F.slice(F.split(path, "/"), F.lit(1), named + 1), "/")


def path_shape(path: Column) -> Column:
    """The segments of a path with digits marked."""
    parts = F.split(F.regexp_replace(path, r"[0-9]+", "#"), "/")
    return F.slice(parts, F.lit(2), F.size(parts))


def _blocked_share(blocked: Column, labelled: Column) -> Column:
    return (blocked + PRIOR_PAGES / 2) / (labelled + PRIOR_PAGES)


def path_templates(pages: DataFrame) -> DataFrame:
    """``host, shape, template, blocked_share`` for pages with ``host``, ``shape`` and a
    nullable ``blocked``.

    A shape alone below its node has nothing to be compared with, so all its levels are
    named at once: one very deep path costs no more steps than a short one."""
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    tree = written(
        pages.groupBy("host", "shape").agg(
            F.count(F.lit(1)).alias("pages"),
            F.count("blocked").alias("labelled"),
            F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("blocked"),
            F.lit("").alias("template"),
        ).withColumn("rest", F.col("shape")),
        "shapes",
    )
    while not tree.where(F.size("rest") > 0).isEmpty():
        at = tree.withColumn("segment", F.get("rest", F.lit(0)))
        branch = at.where("segment is not null").groupBy("host", "template", "segment").agg(*sums, F.count(F.lit(1)).alias("shapes"))
        node = branch.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "blocked", "shapes")])
        others = F.col("all_labelled") - F.col("labelled")
        share = _blocked_share(F.col("blocked"), F.col("labelled"))
        other_share = _blocked_share(F.col("all_blocked") - F.col("blocked"), others)
        error = F.sqrt(share * (1 - share) / (F.col("labelled") + PRIOR_PAGES) + other_share * (1 - other_share) / (others + PRIOR_PAGES))
        alike = (F.least("labelled", others) >= MIN_LABELS) & (F.abs(share - other_share) <= SPREAD * error)
        rare = (F.col("pages") < MIN_PAGES) | (F.col("pages") < MIN_SHARE * F.col("all_pages"))
        names = branch.join(node, ["host", "template"]).select(
            "host", "template", "segment", F.when(rare | alike, F.lit("*")).otherwise(F.col("segment")).alias("name"), (F.col("all_shapes") == 1).alias("alone")
        )
        all_names = F.transform("rest", lambda s: F.concat(F.lit("/"), F.when(F.col("pages") < MIN_PAGES, "*").otherwise(s)))
        step = F.when(F.col("alone"), F.array_join(all_names, "")).otherwise(F.coalesce(F.concat(F.lit("/"), "name"), F.lit("")))
        rest = F.slice("rest", F.lit(2), F.when(F.col("alone"), 0).otherwise(F.size("rest")))
        tree = written(
            at.join(names, ["host", "template", "segment"], "left").select(
                "host", "shape", "pages", "labelled", "blocked", F.concat("template", step).alias("template"), rest.alias("rest")
            ),
            "templates",
        )
    purity = tree.groupBy("host", "template").agg(_blocked_share(F.sum("blocked"), F.sum("labelled")).alias("blocked_share"))
    return tree.select("host", "shape", "template").join(purity, ["host", "template"])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, template`` for every page."""
    host, path = split_url(F.col("url"))
    ruled = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
        .withColumn("top", ruled_part(F.col("path"), F.col("rule"), rules))
        .withColumn("site", F.concat("host", "top"))
        .withColumn("shape", path_shape(F.substring(F.col("path"), F.length("top") + 1, F.length("path"))))
    )
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules:
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    templates = path_templates(ruled.select(F.col("site").alias("host"), "shape", (by_rule == "block").alias("blocked")))
    labelled = ruled.where(by_rule.isNotNull()).select(F.lit("").alias("host"), path_shape(F.col("path")).alias("shape"), (by_rule == "block").alias("blocked"))
    elsewhere = path_templates(labelled).select(F.col("shape").alias("whole"), F.col("blocked_share").alias("shared"))
    top = F.regexp_extract("host", r"^[^/]*(.*)$", 1)
    templates = templates.withColumn("whole", F.concat(path_shape(top), "shape")).join(elsewhere, "whole", "left").drop("whole")
    by_template = F.when(F.coalesce("shared", "blocked_share") >= MAX_BLOCKED, "block").otherwise("allow")
    return ruled.join(templates.withColumnRenamed("host", "site"), ["site", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_template).alias("verdict"), F.concat("top", "template").alias("template")
    )


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))

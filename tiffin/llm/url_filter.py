"""Allow and block rules for web addresses, matched by a sorted sweep.

A rule names a host and the start of a path. It fits the host, all its
subdomains, and every path with that start. The host part is stored with its
labels reversed (``org.example``), so every ancestor of an address's host is a
site key; within one site the rules are intervals of the sorted paths, and
intervals of prefixes can only nest. Rules and addresses are sorted together,
and each address takes over the stack of rules that were open at the last
rule before it. The innermost one that still covers the address is its match
on that site.

Only rule hosts are looked at, addresses are reduced to distinct host and
path pairs first, and each site is swept in slices that all see its rules, so
a site with a third of all addresses is no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.common import lower_ascii, read

# (verdict, host, path): registered domains and sections with a fixed verdict.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
SLICES = 64


def url_host(url: Column) -> Column:
    """Lower-cased host; empty for NULL or an address without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path without query and fragment; empty for NULL or an address without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rules_table(spark: SparkSession, rules) -> DataFrame:
    """Rules given as (verdict, host, path) tuples as a DataFrame."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules]
    if not rows:
        return spark.createDataFrame([], "verdict string, host string, path string")
    return spark.range(1).select(F.inline(F.array(*rows)))


def _site_keys(host: Column, depth: int) -> Column:
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth))),
        lambda n: F.array_join(F.slice(labels, F.lit(1), n), "."),
    )


def _open_rules(rules: DataFrame) -> DataFrame:
    """Per rule, the stack of rules open once the sweep has reached it, outermost first.

    These are the rules of the site whose path starts the rule's own. Each is
    found by that start, so a site's rules need not be together in one place.
    """
    # Of rules with the same host and path, "block" wins.
    single = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        F.array_join(F.reverse(F.split("host", r"\.")), ".").alias("site"), "path",
        F.struct("path", F.concat("host", "path").alias("rule"), "verdict").alias("open"))
    starts = F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substr("path", F.lit(1), n))
    reached = single.select("site", F.col("path").alias("at"), F.explode(starts).alias("path"))
    return reached.join(single, ["site", "path"]).groupBy("site", "at").agg(F.sort_array(F.collect_list("open")).alias("stack"))


def match_rules(addresses: DataFrame, rules: DataFrame, slices: int = SLICES) -> DataFrame:
    """The longest fitting rule of each distinct (``host``, ``path``) in ``addresses``.

    ``rules`` has ``verdict``, ``host`` and ``path``; rows with a NULL in any
    of them are ignored. Length is that of host and path together; equally
    long rules are settled in favour of the longer host. Returns ``host``,
    ``path``, ``rule`` and ``verdict`` for addresses with a match only.
    """
    rules = rules.select("verdict", "host", "path").dropna().withColumn("host", lower_ascii(F.col("host")))
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    stacks = _open_rules(rules)
    probes = (
        addresses.select("host", "path").distinct().where(F.lit(depth > 0))
        .select("host", "path", F.explode(_site_keys(F.col("host"), max(depth, 1))).alias("site"))
        .join(stacks.select("site").distinct(), "site", "left_semi")
    )
    no_stack = F.lit(None).cast(stacks.schema["stack"].dataType)
    events = probes.select(
        "site", F.pmod(F.xxhash64("host", "path"), F.lit(slices)).cast("int").alias("slice"),
        F.col("path").alias("at"), F.lit(1).alias("kind"), no_stack.alias("stack"), "host",
    ).unionByName(stacks.select(
        "site", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
        "at", F.lit(0).alias("kind"), "stack", F.lit(None).cast("string").alias("host"),
    ))
    sweep = Window.partitionBy("site", "slice").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    reached = events.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("kind = 1")
    covering = F.filter("stack", lambda r: F.startswith(F.col("at"), r["path"]))
    fits = reached.select("host", F.col("at").alias("path"), "site", F.get(F.reverse(covering), F.lit(0)).alias("r"))
    best = F.max(F.struct(F.length("r.rule").alias("n"), F.length("site").alias("h"), F.col("r")))
    found = fits.where("r is not null").groupBy("host", "path").agg(best.alias("best"))
    return found.select("host", "path", F.col("best.r.rule").alias("rule"), F.col("best.r.verdict").alias("verdict"))


def filter_urls(pages: DataFrame, rules: DataFrame, *, id_col: str = "page_id", url_col: str = "url",
                default: str = "allow", slices: int = SLICES) -> DataFrame:
    """Judge every row of ``pages``: id, ``host``, ``path``, ``rule`` and ``verdict``.

    NULL addresses and those without ``://`` have an empty host and path and
    match no rule. Without a match ``rule`` is NULL and the verdict is
    ``default``. Repeated rows and NULL ids each keep their own row; columns
    of ``pages`` other than the two named are not looked at.
    """
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = parts.join(match_rules(parts, rules, slices), ["host", "path"], "left")
    return judged.select(id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def run_url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the standing rules on every crawled page."""
    return filter_urls(read(spark, root, "pages"), rules_table(spark, RULES))

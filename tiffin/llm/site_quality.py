"""Document quality from the text and from the site it comes from.

A text classifier gives every document its own evidence. Documents of one
site tend to be alike, so the site adds evidence too, on two levels: the host
and the section (path) within it. Each level's quality rate is a posterior
mean that shrinks towards the level above, a section towards its host and a
host towards the corpus. How hard it shrinks is estimated from the data: the
less the sites differ beyond chance, the more they are pulled together, and a
site with few documents stays near its prior.

Labelled documents count with their label, all others with the classifier's
probability, so every document of the corpus informs its site.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.common import bound, read, stored, words

MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6


def text_features(text: Column) -> Column:
    """Shape of a text: length, word lengths, variety, and shares of character classes, each about 0 to 1."""
    text = F.coalesce(text, F.lit(""))

    def shape(w: Column) -> Column:
        n = F.greatest(F.size(w), F.lit(1))
        chars = F.greatest(F.length(text), F.lit(1))
        share = lambda pattern: F.length(F.regexp_replace(text, f"[^{pattern}]+", "")) / chars
        return F.array(
            F.log1p(F.size(w).cast("double")) / 10,
            F.least(chars / n / 20, F.lit(1.0)),
            F.size(F.array_distinct(w)) / n,
            F.size(F.filter(w, lambda x: F.length(x) <= 3)) / n,
            share(r"\p{Lu}"), share(r"\p{Nd}"), share(r"!?#*$%&|<>=_~^"), share(r".,;:"), share(r"\n"),
        )

    return bound(words(text), shape)


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log(p / (1 - p))


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def classify(features: DataFrame, labels: DataFrame) -> Column:
    """Log odds of good quality as an expression over ``x``, fitted on all labelled rows.

    ``features`` has ``id`` and ``x``, ``labels`` ``id`` and ``label`` (0 or 1).
    With labels of one kind only, the odds are even.
    """
    rows = stored(features.join(labels, "id").select("x", "label"), "labelled")
    if len(rows.select("label").distinct().take(2)) < 2:
        return F.lit(0.0)
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(rows.select(array_to_vector("x").alias("features"), "label"))
    terms = [F.get("x", F.lit(i)) * float(c) for i, c in enumerate(model.coefficients)]
    return sum(terms, F.lit(float(model.intercept)))


def _strength(groups: DataFrame, prior: Column) -> float:
    """Documents that the prior of a level counts for, by the method of moments.

    ``groups`` has ``n`` documents and their mean ``rate``. The spread of the
    rates around ``prior`` is chance plus true differences between groups.
    """
    row = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("rate") - prior, 2)).alias("spread"), F.sum(F.col("n") * prior * (1 - prior)).alias("chance"),
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"),
    ).first()
    if not row["n"] or not row["chance"]:
        return MIN_STRENGTH
    unit = row["chance"] / row["n"]
    true = (row["spread"] - unit * row["groups"]) / row["n"]
    return MAX_STRENGTH if true <= 0 else min(max(unit / true - 1, MIN_STRENGTH), MAX_STRENGTH)


def site_posteriors(evidence: DataFrame) -> tuple[DataFrame, float]:
    """Posterior mean quality ``site_quality`` per ``host`` and ``path``, and the corpus's mean.

    ``evidence`` has ``host``, ``path`` and ``good``, the probability or label
    of each document. NULL hosts and paths are groups of their own.
    """
    paths = stored(evidence.groupBy("host", "path").agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("n")), "paths")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    mean = 0.5 if total is None else float(total)
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).withColumn("rate", F.col("good") / F.col("n"))
    k = _strength(hosts, F.lit(mean))
    hosts = hosts.select(F.col("host").alias("of"), ((F.col("good") + k * mean) / (F.col("n") + k)).alias("host_quality"))
    nested = paths.join(hosts, paths["host"].eqNullSafe(hosts["of"])).drop("of").withColumn("rate", F.col("good") / F.col("n"))
    k = _strength(nested, F.col("host_quality"))
    return nested.select(
        "host", "path", "host_quality", ((F.col("good") + k * F.col("host_quality")) / (F.col("n") + k)).alias("site_quality")), mean


def score_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  host_col: str = "source", path_col: str = "lang", label_col: str = "quality",
                  min_score: float = 0.5) -> DataFrame:
    """Quality of every row of ``docs``: id, ``text_score`` (the text alone),
    ``host_quality``, ``site_quality``, ``score`` (both combined) and ``kept``.

    NULL texts count as empty. NULL labels and labels of unknown documents are
    ignored, and of repeated labels the lowest counts. Repeated rows are scored
    alike. Without labels every text scores 0.5. Other columns are not looked at.
    """
    features = stored(docs.select(
        F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(path_col).alias("path"),
        text_features(F.col(text_col)).alias("x"),
    ), "text-features")
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.min(label_col).cast("double").alias("label"))
    odds = classify(features, known)
    evidence = stored(features.withColumn("odds", odds).drop("x").join(known, "id", "left").select(
        "id", "host", "path", "odds", F.coalesce("label", _sigmoid(F.col("odds"))).alias("good")), "evidence")
    sites, mean = site_posteriors(evidence)
    sites = sites.withColumnsRenamed({"host": "of_host", "path": "of_path"})
    joined = evidence.join(sites, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
    # The classifier already holds the corpus's odds, so a site adds only what sets it apart.
    score = _sigmoid(F.col("odds") + _logit(F.col("site_quality")) - _logit(F.lit(mean)))
    return joined.select(
        F.col("id").alias(id_col), _sigmoid(F.col("odds")).alias("text_score"), "host_quality", "site_quality",
        score.alias("score"), (score >= min_score).alias("kept"))


def run_site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; sources are the hosts, and their languages the sections."""
    return score_quality(read(spark, root, "documents"), read(spark, root, "labels"))

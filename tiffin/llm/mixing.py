"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Every source gets a share of the mix in words. A source whose share is r times
its own size contributes each document floor(r) times for certain. The rest is
a sample in which documents have inclusion odds of their own: those of a longer
text are higher, with the root of its length, since long coherent texts are
scarce. The odds of a source are scaled so that its expected words equal what is
left of its share. Every document then draws a uniform number u, documents are
ranked by the odds of u divided by their inclusion odds, and the first ones are
taken until those words are used up. The mix of a source thus has a fixed size
in words, not just an expected one.

Draws come from a hash of the document, so reruns agree. No source is ordered
in one task: the ranking variable is cut into slices whose totals find the one
slice in which the budget runs out, and only that slice is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.common import n_words, read, stored

MAX_COPIES = 3
RANK_SLICES = 1024
STRANDS = 64
# Halvings of the range in which the scale of a source's odds is sought, as a power of two.
SCALE_RANGE = 64.0
SCALE_STEPS = 50


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    All sizes together are shared by weight. A source takes ``max_copies``
    times its size at most; the excess is shared again by weight among the
    others until nobody is above. The common level is found in one pass over
    the sources ordered by how soon they are full.
    """
    full = F.col("source_size") * max_copies
    by_level = Window.orderBy(full / F.col("weight"), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum(full).over(before), F.lit(0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return (
        sizes.withColumn("level", level)
        .withColumn("level", F.max("level").over(whole))
        .withColumn("target", F.least(full.cast("double"), F.col("level") * F.col("weight")))
        .drop("level")
    )


def cyclic_weights(sizes: DataFrame, cycle=(1, 2, 3)) -> DataFrame:
    """Add ``weight``: the values of ``cycle`` in turn over sources in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def draw(*cols: Column | str, seed: int = 0) -> Column:
    """A uniform number in (0, 1) that depends on the values alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12) + 0.5) / float(1 << 52)


def length_class(size: Column) -> Column:
    """Documents of one class have equal inclusion odds; each class holds texts up to twice as long as the one before."""
    return F.floor(F.log2(F.greatest(size, F.lit(1)).cast("double"))).cast("int")


def favour(length: Column) -> Column:
    """Inclusion odds of a length class before scaling: the root of its length."""
    return F.pow(F.lit(2.0), length / 2)


def _scale(classes: Column, budget: Column) -> Column:
    """Power of two that scales a source's odds so that its expected words are ``budget``.

    ``classes`` lists (length, words) of a source. Expected words rise with the scale, so halving its range finds it.
    """
    def expected(power: Column) -> Column:
        odds = lambda c: F.pow(F.lit(2.0), power) * favour(c["length"])
        return F.aggregate(classes, F.lit(0.0), lambda total, c: total + c["words"] * odds(c) / (1 + odds(c)))

    def halve(low: Column, step: Column) -> Column:
        width = F.lit(2 * SCALE_RANGE) / F.pow(F.lit(2.0), step)
        return F.when(expected(low + width) <= budget, low + width).otherwise(low)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SCALE_STEPS)), F.lit(-SCALE_RANGE), halve)


def _rank(u: Column, length: Column, scale: Column) -> Column:
    """Place in the order of odds(u) / inclusion odds, mapped into (0, 1)."""
    odds = u / (1 - u) / (F.pow(F.lit(2.0), scale) * favour(length))
    return odds / (1 + odds)


def _with_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with ``source`` and ``u``) beside the other columns of their source's one row in ``plan``.

    The few plan rows are repeated per strand, so a source's documents are joined in many tasks.
    """
    strands = plan.withColumnRenamed("source", "of").withColumn("strand", F.explode(F.sequence(F.lit(0), F.lit(STRANDS - 1))))
    own = F.floor(rows["u"] * STRANDS).cast("int")
    return rows.join(strands, rows["source"].eqNullSafe(F.col("of")) & (own == F.col("strand"))).drop("of", "strand")


def mixing_plan(rows: DataFrame, weigh=cyclic_weights, max_copies: int = MAX_COPIES,
                slices: int = RANK_SLICES) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``whole`` (copies every
    document gets), ``scale`` of the odds of one more, NULL if nobody gets one,
    and ``cut``, the last rank that does.

    ``rows`` has ``source``, ``size`` and the uniform number ``u`` per document.
    """
    classes = rows.groupBy("source", length_class(F.col("size")).alias("length")).agg(F.sum("size").alias("words"))
    sizes = classes.groupBy("source").agg(F.sum("words").alias("source_size"), F.collect_list(F.struct("length", "words")).alias("classes"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = (
        source_targets(weigh(sizes), max_copies)
        .withColumn("whole", F.floor(ratio + 1e-9))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("scale", F.when(ratio > F.col("whole"), _scale(F.col("classes"), F.col("budget"))))
        .drop("classes")
    )
    plan = stored(plan, "mixing-plan")
    ranked = (
        _with_source(rows, plan.where("scale is not null").select("source", "scale", "budget"))
        .select("source", "size", "budget", _rank(F.col("u"), length_class(F.col("size")), F.col("scale")).alias("rank"))
        .withColumn("slice", F.floor(F.col("rank") * slices))
    )
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ranked.groupBy("source", "slice").agg(F.sum("size").alias("n"), F.first("budget").alias("budget"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    last = (
        totals.where("before < budget").groupBy("source")
        .agg(F.max_by(F.struct("slice", "before"), "slice").alias("last"))
        .select(F.col("source").alias("of"), "last.slice", "last.before")
    )
    inside = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        ranked.join(last, ranked["source"].eqNullSafe(last["of"]) & (ranked["slice"] == last["slice"]))
        .select("source", "size", "budget", "rank", "before", ranked["slice"])
        .withColumn("used", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .groupBy("source")
        .agg(F.max(F.when(F.col("used") + F.col("size") / 2 <= F.col("budget"), F.col("rank"))).alias("edge"),
             (F.first("slice") / slices).alias("start"))
        .select(F.col("source").alias("of"), F.coalesce("edge", "start").alias("cut"))
    )
    return plan.join(cuts, plan["source"].eqNullSafe(cuts["of"]), "left").drop("of", "budget", "weight")


def copies() -> Column:
    """Copies of a row that has ``u`` and ``size`` beside its source's plan."""
    extra = _rank(F.col("u"), length_class(F.col("size")), F.col("scale")) <= F.col("cut")
    return (F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")).cast("int")


def _measured(id_col: str, text_col: str, source_col: str) -> list[Column]:
    return [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"),
            F.monotonically_increasing_id().alias("place")]


def _draws(rows: DataFrame, seed: int) -> Column:
    """One draw per row, from its id and text. Rows that share both must not share the draw, so if there are any, places count too."""
    repeated = rows.groupBy("id", "mark").count().where("count > 1")
    return draw("id", "mark", *([] if repeated.isEmpty() else ["place"]), seed=seed).alias("u")


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weigh=cyclic_weights, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs`` with
    the id, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    NULL is a source of its own, ordered last. NULL and empty texts have size 0
    and change no total. Rows alike in id and text draw one by one, by their
    place in the table. An empty table gives an empty result. Other columns are
    not looked at.
    """
    rows = stored(docs.select(*_measured(id_col, text_col, source_col)), "mixing-rows")
    rows = rows.select("id", "source", "size", _draws(rows, seed))
    taken = _with_source(rows, mixing_plan(rows, weigh, max_copies))
    return taken.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", copies().alias("copies"))


def mixed_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weigh=cyclic_weights, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, repeated as often as taken.

    NULLs, ties, repeated rows and an empty table count as in ``mix_sources``.
    """
    measured = _measured(id_col, text_col, source_col)
    rows = stored(docs.select(*measured), "mixing-rows")
    u = _draws(rows, seed)
    plan = mixing_plan(rows.select("source", "size", u), weigh, max_copies)
    drawn = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *measured).select("row", "source", "size", u)
    taken = _with_source(drawn, plan).withColumn("copies", copies())
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    mix = mix_sources(read(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

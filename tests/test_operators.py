"""Distributed ranking, neighbours, prefix sums and quantiles against plain
windows and numpy, with tiny buckets so every multi-bucket path runs."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tiffin.operators.components import connected_components
from tiffin.operators.keys import first_rows
from tiffin.operators.quantiles import histogram_quantiles, positional_quantiles
from tiffin.operators.ranking import Key, bucketed, neighbours, preceding_sums, ranked
from tiffin.session import Scratch
from tiffin.sources.storage import exists


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        g = None if i % 37 == 0 else int(rng.integers(0, 4))
        v = None if i % 23 == 0 else int(rng.integers(0, 30))
        rows.append((i, g, v, float(rng.random())))
    return spark.createDataFrame(rows, "id bigint, g int, v int, x double")


@pytest.mark.parametrize("bucket_rows", [1, 3, 1000])
def test_ranked_equals_window(spark, data, bucket_rows):
    order = [Key("v", desc=True, nulls_first=True), Key("id")]
    got = ranked(data, ["g"], order, row_number="rn", rank="rk", dense_rank="dr", rows_per_bucket=bucket_rows,
                 rank_by=1)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first(), "id")
    wr = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())
    exp = data.select("id", F.row_number().over(w).alias("rn"), F.rank().over(wr).alias("rk"), F.dense_rank().over(wr).alias("dr"))
    a = sorted((r.id, r.rn, r.rk, r.dr) for r in got.collect())
    b = sorted((r.id, r.rn, r.rk, r.dr) for r in exp.collect())
    assert a == b


def test_ranked_global_and_explicit_bucket(spark, data):
    got = ranked(data, [], [Key("v", nulls_first=False), Key("id")], row_number="rn", rows_per_bucket=7)
    exp = data.select("id", F.row_number().over(Window.orderBy(F.col("v").asc_nulls_last(), "id")).alias("rn"))
    assert sorted(map(tuple, got.select("id", "rn").collect())) == sorted(map(tuple, exp.collect()))
    by_v = ranked(data, ["g"], [Key("v", nulls_first=False), Key("id")], row_number="rn",
                  bucket=F.coalesce(F.col("v"), F.lit(10 ** 6)))
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last(), "id")
    exp2 = data.select("id", F.row_number().over(w).alias("rn"))
    assert sorted(map(tuple, by_v.select("id", "rn").collect())) == sorted(map(tuple, exp2.collect()))


def test_neighbours_equal_lag_lead(spark, data):
    got = neighbours(data, ["g"], [Key("id")], "x", previous="p", following="n", rows_per_bucket=5)
    w = Window.partitionBy("g").orderBy("id")
    exp = data.select("id", F.lag("x").over(w).alias("p"), F.lead("x").over(w).alias("n"))
    assert sorted(map(tuple, got.select("id", "p", "n").collect())) == sorted(map(tuple, exp.collect()))


def test_preceding_sums(spark, data):
    h = data.where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    got = {r.v: r.c_before for r in preceding_sums(h, "v", ["c"], rows_per_bucket=3).collect()}
    counts = {r.v: r.c for r in h.collect()}
    for v in counts:
        assert got[v] == sum(c for k, c in counts.items() if k < v)


def test_quantiles_match_numpy(spark, data):
    qs = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.9, "e": 1.0}
    for fn in (histogram_quantiles, lambda df, g, v, q: positional_quantiles(df, g, v, q, rows_per_bucket=4)):
        got = {r.g: r for r in fn(data, ["g"], "v", qs).collect()}
        pdf = data.toPandas()
        for g, grp in pdf.groupby(pdf["g"].fillna(-1)):
            vals = grp["v"].dropna().to_numpy(dtype=float)
            row = got[None if g == -1 else int(g)]
            assert row.n == len(vals)
            for name, q in qs.items():
                assert row[name] == pytest.approx(np.quantile(vals, q))


def test_first_rows_keeps_stored_first(spark):
    df = spark.createDataFrame([(1, "b", 5), (1, "a", 2), (None, "x", 9), (None, "y", 1), (2, "c", 0)],
                               "k bigint, s string, _pos bigint")
    got = sorted(((r.k if r.k is not None else -1), r.s) for r in first_rows(df, ["k"]).collect())
    assert got == [(-1, "y"), (1, "a"), (2, "c")]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(120, 119), (7, 7)]
    with Scratch(spark, "components") as scratch:
        out = connected_components(spark.createDataFrame(edges, "a long, b long"), scratch).collect()
    assert {r.node: r.component for r in out} == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 121)}}
    assert not exists(spark, scratch.folder)


def test_extreme_and_frequent_values_leave_no_full_bucket(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") == 0, 1e12).when(F.col("id") % 3 == 0, 7.0).otherwise(F.col("id") / 7).alias("v"))
    distinct = bucketed(rows.groupBy("v").count(), [], Key("v"), 100)
    assert distinct.groupBy("__b").count().agg(F.max("count")).first()[0] < 1500
    got = positional_quantiles(rows, [], "v", {"q": 0.5, "top": 1.0}, rows_per_bucket=100).first()
    values = np.array([r.v for r in rows.collect()])
    assert (got.n, got.q, got.top) == (len(values), pytest.approx(np.quantile(values, 0.5)), 1e12)


def test_ranked_shuffles_whole_rows_once(spark, data):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ranked(data, ["g"], ["id"], row_number="rn", bucket=F.lit(0))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(__at" in plan and "hashpartitioning(coalesce" not in plan

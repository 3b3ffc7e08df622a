"""Exploratory statistics against reference SQL and pandas brute force."""

import numpy as np
import pytest

from tests import brute
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tiffin.plans import explore

WITH_SQL = [
    "revenue_by_cuisine", "monthly_revenue", "city_revenue_share", "describe_numeric", "delivery_box_stats",
    "orders_by_hour", "order_frequency", "lifetime_value_stats", "value_time_trend", "payment_method_mix",
    "rating_distribution", "executive_summary",
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_correlation_matrix(spark, dataset):
    root = data_dir(dataset)
    df = brute.load(root, "food_orders")[list(explore.NUMERIC_ORDER_COLUMNS)].astype(float)
    got = {(r.column_a, r.column_b): r for r in explore.run_correlation_matrix(spark, root).collect()}
    assert len(got) == 100
    for a in df.columns:
        for b in df.columns:
            mask = df[a].notna() & df[b].notna()
            x, y = df[a][mask], df[b][mask]
            r = got[(a, b)]
            assert r.n_pairs == int(mask.sum())
            expected = np.corrcoef(x, y)[0, 1] if len(x) > 1 and x.std() > 0 and y.std() > 0 else None
            if expected is None:
                assert r.correlation is None
            else:
                assert r.correlation == pytest.approx(expected, abs=1e-9)
            assert got[(b, a)].correlation == r.correlation


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_value_histograms(spark, dataset):
    root = data_dir(dataset)
    o = brute.load(root, "food_orders")
    r = brute.load(root, "restaurants")
    series = {
        "delivery_time": (o["deliverytimeminutes"].dropna().astype(float), 50),
        "order_value": (o["finalamount"].dropna().astype(float), 50),
        "lifetime_value": (o.groupby("customerid")["finalamount"].sum(min_count=1).dropna().astype(float), 50),
        "restaurant_rating": (r["rating"].dropna().astype(float), 20),
    }
    rows = explore.run_value_histograms(spark, root).collect()
    for name, (vals, bins) in series.items():
        got = sorted((x["bin"], x["count"], x["bin_start"]) for x in rows if x["series"] == name)
        lo, hi = vals.min(), vals.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        counts, edges = np.histogram(vals, bins=bins, range=(lo, hi))
        assert [c for _, c, _ in got] == list(counts), name
        assert [s for _, _, s in got] == pytest.approx(list(edges[:-1]))


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    assert [r["count"] for r in explore.histogram(df, "v", 2, "s").orderBy("bin").collect()] == [1, 2]


def test_approx_quantiles_rank_within_one_percent(spark):
    root = data_dir("sf0.01")
    o = brute.load(root, "food_orders")
    r = brute.load(root, "restaurants")
    j = o.dropna(subset=["deliverytimeminutes"]).merge(r.dropna(subset=["city"]), on="restaurantid")
    exact = {r.city: r for r in explore.run_delivery_box_stats(spark, root).collect()}
    for row in explore.run_approx_delivery_quantiles(spark, root).collect():
        vals = np.sort(j[j["city"] == row.city]["deliverytimeminutes"].astype(float).to_numpy())
        assert row.n == len(vals) == exact[row.city].n
        for q, est in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert est in set(vals)
            lo_rank = np.searchsorted(vals, est, side="left")
            hi_rank = np.searchsorted(vals, est, side="right")
            target = q * len(vals)
            assert lo_rank - 0.01 * len(vals) <= target <= hi_rank + 0.01 * len(vals)


def test_top_restaurants_and_top_rated(spark):
    root = data_dir("odd")
    o = brute.load(root, "food_orders")
    r = brute.load(root, "restaurants")
    rev = o.dropna(subset=["restaurantid"]).groupby("restaurantid")["finalamount"].sum(min_count=1).dropna()
    top = sorted(rev.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    names = r.drop_duplicates("restaurantid", keep="first").set_index("restaurantid")["restaurantname"]
    got = [(x.restaurantid, x.restaurantname, float(x.total_revenue)) for x in explore.run_top_restaurants_all_time(spark, root).collect()]
    assert sorted(got) == sorted((k, names.get(k), float(v)) for k, v in top)
    rated = r.dropna(subset=["rating"]).reset_index()
    best = rated.sort_values(["rating", "restaurantid", "index"], ascending=[False, True, True]).iloc[0]
    t = explore.run_top_rated_restaurant(spark, root).first()
    assert (t.top_restaurantid, t.top_restaurantname) == (best.restaurantid, best.restaurantname)
    assert t.avg_rating == pytest.approx(rated["rating"].astype(float).mean())

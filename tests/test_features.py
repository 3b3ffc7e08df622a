"""Feature functions against pandas brute force written from their definitions."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tiffin.plans import features as fe
from tiffin.session import cut_lineage

DATASETS = ["sf0.01", "odd"]
HMS = re.compile(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$")


def _nn(v):
    return None if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NA or v is pd.NaT else v


def _orders(root):
    o = brute.load(root, "food_orders").astype(object)
    o = o.where(pd.notna(o), None)
    o["order_day"] = o["orderdate"].map(brute.day)
    return o


def _first(root, name, key):
    df = brute.load(root, name).astype(object)
    return df.where(pd.notna(df), None).drop_duplicates(key, keep="first").set_index(key)


def _context(root):
    o = _orders(root)
    c = _first(root, "customers", "customerid")
    r = _first(root, "restaurants", "restaurantid")
    p = _first(root, "delivery_partners", "deliverypartnerid")
    o["registrationdate"] = o["customerid"].map(c["registrationdate"])
    o["restaurant_city"] = o["restaurantid"].map(r["city"])
    o["restaurant_rating"] = o["restaurantid"].map(r["rating"])
    o["partner_rating"] = o["deliverypartnerid"].map(p["rating"])
    w = brute.load(root, "weather").sort_values("weatherid").drop_duplicates(["city", "date"], keep="last").set_index(["city", "date"])
    t = brute.load(root, "traffic").astype(object)
    t = t.where(pd.notna(t), None)
    t["_t0"] = t["time"].notna()
    t["_t"] = t["time"].fillna("")
    t = t.sort_values(["_t0", "_t", "trafficid"]).drop_duplicates(["city", "date"], keep="last").set_index(["city", "date"])
    wk = list(zip(o["restaurant_city"], o["order_day"]))
    o["rainfall"] = [w["rainfall"].get(k) if k in w.index else None for k in wk]
    o["weathercondition"] = [w["weathercondition"].get(k) if k in w.index else None for k in wk]
    o["trafficlevel"] = [t["trafficlevel"].get(k) if k in t.index else None for k in wk]
    return o.astype(object).where(pd.notna(o), None)


def _check(actual_df, expected_rows):
    assert_same_rows([tuple(r) for r in actual_df.collect()], [tuple(_nn(v) for v in r) for r in expected_rows], rel=1e-9)


@pytest.mark.parametrize("dataset", DATASETS)
def test_enrich_orders(spark, dataset):
    root = data_dir(dataset)
    o = _context(root)
    cols = ["orderid", "order_day", "registrationdate", "restaurant_city", "restaurant_rating", "partner_rating",
            "rainfall", "weathercondition", "trafficlevel"]
    _check(fe.run_enrich_orders(spark, root), o[cols].itertuples(index=False))


@pytest.mark.parametrize("dataset", DATASETS)
def test_temporal_features(spark, dataset):
    root = data_dir(dataset)
    rows = []
    for r in _orders(root).itertuples(index=False):
        h = int(r.ordertime[:2]) if r.ordertime is not None and HMS.match(r.ordertime) else None
        peak = int(h is not None and (12 <= h <= 14 or 19 <= h <= 22))
        d = r.order_day
        dow = d.weekday() if d else None
        wk = int(dow is not None and dow >= 5)
        rows.append((r.orderid, h, peak, dow, wk, wk, d.month if d else None, d.day if d else None,
                     (d.month - 1) // 3 + 1 if d else None))
    _check(fe.run_temporal_features(spark, root), rows)


def _running(df, key):
    df = df.copy()
    df["_d0"] = df["order_day"].isna()
    df["_d"] = df["order_day"].map(lambda d: d.toordinal() if d else 0)
    df["_t0"] = df["ordertime"].isna()
    df["_t"] = df["ordertime"].fillna("")
    df["_k"] = df[key].map(lambda v: -1 if v is None else v)
    df = df.sort_values(["_k", "_d0", "_d", "_t0", "_t", "orderid"], kind="mergesort")
    df["runv"] = df.groupby("_k").cumcount() + 1
    return df


@pytest.mark.parametrize("dataset", DATASETS)
def test_customer_features(spark, dataset):
    root = data_dir(dataset)
    o = _running(_context(root), "customerid")
    amounts = o["finalamount"].map(lambda v: None if v is None else float(v))
    grp = o.assign(_a=amounts).groupby("_k")["_a"]
    o["avgv"] = grp.transform("mean")
    o["sumv"] = grp.transform(lambda s: s.sum(min_count=1))
    rows = []
    for r in o.itertuples(index=False):
        ten = None if r.order_day is None or r.registrationdate is None else max((r.order_day - r.registrationdate).days, 0)
        rows.append((r.orderid, r.customerid, ten, r.avgv, r.sumv, r.runv))
    _check(fe.run_customer_features(spark, root), rows)


@pytest.mark.parametrize("dataset", DATASETS)
def test_restaurant_features(spark, dataset):
    root = data_dir(dataset)
    o = _running(_context(root), "restaurantid")
    counts = o.groupby("restaurantid").size()
    city = o.groupby("restaurantid")["restaurant_city"].first()
    per = pd.DataFrame({"n": counts, "city": city.map(lambda c: "\0" if c is None else c)})
    per["pop"] = per.groupby("city")["n"].rank(method="min", ascending=False).astype(int)
    rows = [(r.orderid, r.restaurantid, r.runv, None if r.restaurant_rating is None else float(r.restaurant_rating),
             int(per["pop"][r.restaurantid])) for r in o.itertuples(index=False)]
    _check(fe.run_restaurant_features(spark, root), rows)


@pytest.mark.parametrize("dataset", DATASETS)
def test_delivery_weather_traffic_promo(spark, dataset):
    root = data_dir(dataset)
    o = _context(root)
    m = o["deliverytimeminutes"].map(lambda v: np.nan if v is None else float(v)).astype(float)
    pmean = m.groupby(o["deliverypartnerid"]).transform("mean")
    cmean = m.groupby(o["restaurant_city"]).transform("mean")
    rows = []
    for i, r in enumerate(o.itertuples(index=False)):
        pm, cm = pmean.iloc[i], cmean.iloc[i]
        eff = pm / cm if not np.isnan(pm) and not np.isnan(cm) and cm != 0 else 1.0
        rows.append((r.orderid, r.deliverypartnerid, None if np.isnan(pm) else pm, eff,
                     None if r.partner_rating is None else float(r.partner_rating)))
    _check(fe.run_delivery_features(spark, root), rows)

    sev = {"Clear": 0, "Sunny": 0, "Cloudy": 1, "Foggy": 3, "Rainy": 5, "Heavy Rain": 8, "Thunderstorm": 10}
    rows = []
    for r in o.itertuples(index=False):
        rain = 0.0 if r.rainfall is None else float(r.rainfall)
        impact = 0 if rain < 2 else 3 if rain < 5 else 6 if rain < 10 else 10
        rows.append((r.orderid, rain, impact, sev.get(r.weathercondition, 2)))
    _check(fe.run_weather_features(spark, root), rows)

    score = {"Low": 1, "Medium": 5, "Moderate": 5, "High": 8, "Heavy": 8, "Very High": 10}
    _check(fe.run_traffic_features(spark, root),
           [(r.orderid, score.get(r.trafficlevel, 5), score.get(r.trafficlevel, 5) * 0.8) for r in o.itertuples(index=False)])

    rows = []
    for r in o.itertuples(index=False):
        d = 0.0 if r.discount is None else float(r.discount)
        c = None if r.foodcost is None else float(r.foodcost)
        pct = 0.0 if c is None else ((100.0 if d > 0 else 0.0) if c == 0 else min(max(d / c * 100, 0.0), 100.0))
        rows.append((r.orderid, pct, int(r.couponcode is not None)))
    _check(fe.run_promotional_features(spark, root), rows)


def test_promotional_cases(spark):
    df = spark.createDataFrame([(1, 10.0, 200.0, "X"), (2, 300.0, 200.0, None), (3, 5.0, 0.0, None), (4, 0.0, 0.0, None)],
                               "orderid bigint, discount double, foodcost double, couponcode string")
    got = {r.orderid: (r.discount_percentage, r.promotion_used) for r in fe.promotional_features(df).collect()}
    assert got == {1: (5.0, 1), 2: (100.0, 0), 3: (100.0, 0), 4: (0.0, 0)}


def test_peak_hour_cases(spark):
    df = spark.createDataFrame([(1, "14:59:00"), (2, "15:00:00"), (3, "22:30:00"), (4, "12:00")],
                               "orderid bigint, ordertime string").withColumn("orderdate", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("string"))
    got = {r.orderid: (r.peak_hour, r.hour_of_day) for r in fe.temporal_features(df).collect()}
    assert got == {1: (1, 14), 2: (0, 15), 3: (1, 22), 4: (0, None)}


def test_engineer_all_features_keeps_rows(spark, tmp_path):
    root = data_dir("sf0.001")
    out = fe.run_engineer_all_features(spark, root, str(tmp_path / "f"))
    assert out.count() == len(brute.load(root, "food_orders"))
    assert set(fe.FEATURE_COLUMNS) <= set(out.columns)


def test_whole_orders_are_shuffled_once_for_all_features(spark, monkeypatch):
    root, plans = data_dir("sf0.001"), []
    enriched = cut_lineage(fe._context(spark, root))

    def cut(df):
        plans.append(spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted"))
        return cut_lineage(df)

    monkeypatch.setattr(fe, "cut_lineage", cut)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.debug.maxToStringFields": "1000"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        out = fe.engineer_all_features(enriched)
        shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", "\n".join(plans))
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert len([columns for columns in shuffled if "paymentmethod#" in columns]) == 1
    # Features stay with their own order.
    spent = out.groupBy("customerid").agg(F.sum("finalamount").alias("spent"), F.min("customer_lifetime_value").alias("low"),
                                          F.max("customer_lifetime_value").alias("high"))
    assert spent.where("spent <> low or spent <> high").count() == 0


def test_a_step_between_jobs_is_a_compressed_table(spark):
    rows = spark.range(1000).withColumn("city", F.lit("the same long text in every row"))
    step = cut_lineage(rows)
    assert step.inputFiles() and all(f.endswith(".parquet") for f in step.inputFiles())
    assert step.exceptAll(rows).count() == 0 and step.count() == 1000

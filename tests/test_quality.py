"""Profiling and validation reports against pandas brute force on small tables."""

import re

import pandas as pd
import pytest

from tests import brute
from tests.conftest import data_dir
from tiffin.plans import quality
from tiffin.sources import storage
from tiffin.sources.storage import read_current
from tiffin.sources.tables import ORDERS, RAW_TABLES, read_table

DATASETS = ["sf0.01", "odd"]


def _frames(root):
    return {n: brute.load(root, n) for n in RAW_TABLES}


@pytest.mark.parametrize("dataset", DATASETS)
def test_quality_report(spark, dataset):
    root = data_dir(dataset)
    got = {(r.table_name, r.column_name): r for r in quality.run_quality_report(spark, root).collect()}
    for name, df in _frames(root).items():
        dup = int(df.astype(str).where(df.notna(), "<NULL>").duplicated().sum())
        for c in df.columns:
            r = got[(name, c)]
            assert (r.row_count, r.column_count, r.null_count, r.duplicate_rows) == (len(df), df.shape[1], int(df[c].isna().sum()), dup)


@pytest.mark.parametrize("dataset", DATASETS)
def test_dataset_summary(spark, dataset):
    root = data_dir(dataset)
    got = {r.table_name: r for r in quality.run_dataset_summary(spark, root).collect()}
    for name, df in _frames(root).items():
        r = got[name]
        assert (r.rows, r.columns) == df.shape
        assert r.missing_pct == pytest.approx(df.isna().sum().sum() * 100 / (df.shape[0] * df.shape[1]))


@pytest.mark.parametrize("dataset", DATASETS)
def test_column_profiles(spark, dataset):
    root = data_dir(dataset)
    df = brute.load(root, "food_orders")
    rows = quality.run_column_profile(spark, root).collect()
    assert [r.column_name for r in rows] == list(df.columns)
    for r in rows:
        assert r.non_null_count == df[r.column_name].notna().sum()
        assert r.distinct_count == df[r.column_name].dropna().nunique()
        assert r.null_pct == pytest.approx(df[r.column_name].isna().mean() * 100)
    assert {r.column_name: r.data_type for r in rows}["foodcost"] == "decimal(10,2)"
    items = brute.load(root, "order_items")
    for r in quality.run_approx_column_profile(spark, root).collect():
        exact = items[r.column_name].dropna().nunique()
        assert abs(r.approx_distinct - exact) <= (2 if exact < 100 else 0.05 * exact)
        assert r.non_null_count == items[r.column_name].notna().sum()


@pytest.mark.parametrize("dataset", DATASETS)
def test_integrity_checks(spark, dataset):
    root = data_dir(dataset)
    f = _frames(root)
    c, o, r, p = f["customers"], f["food_orders"], f["restaurants"], f["payments"]

    def surplus(s):
        return len(s) - s.nunique(dropna=False)

    expected = {
        "customers_null_age": c["age"].isna().sum(), "customers_null_email": c["email"].isna().sum(),
        "customers_null_phone": c["phone"].isna().sum(), "customers_duplicate_ids": surplus(c["customerid"]),
        "orders_null_delivery_time": o["deliverytimeminutes"].isna().sum(),
        "orders_negative_foodcost": (o["foodcost"].dropna() < 0).sum(), "orders_duplicate_ids": surplus(o["orderid"]),
        "restaurants_null_rating": r["rating"].isna().sum(), "restaurants_duplicate_ids": surplus(r["restaurantid"]),
        "payments_failed": (p["paymentstatus"] == "Failed").sum(), "payments_duplicate_ids": surplus(p["paymentid"]),
    }
    got = {row.check_name: row.violations for row in quality.run_integrity_checks(spark, root).collect()}
    assert got == {k: int(v) for k, v in expected.items()}


@pytest.mark.parametrize("dataset", DATASETS)
def test_orphan_counts(spark, dataset):
    root = data_dir(dataset)
    f = _frames(root)
    got = {r.link: (r.child_rows, r.orphan_rows) for r in quality.run_orphan_counts(spark, root).collect()}
    assert len(got) == 14
    for child, ccol, parent, pcol in quality.LINKS:
        keys = f[child][ccol].dropna()
        orphans = int((~keys.isin(set(f[parent][pcol].dropna()))).sum())
        assert got[f"{child}.{ccol}->{parent}.{pcol}"] == (len(f[child]), orphans)


def _int_like(v):
    if v is None:
        return True
    t = v.strip()
    if not brute.NUM.match(t):
        return False
    x = float(t)
    return x == int(x) and -32768 <= x <= 32767


def _hms(v):
    return v is None or re.match(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$", v) is not None


def _iso(v):
    return v is None or brute.day(v) is not None and re.match(r"^\d{4}-\d{2}-\d{2}$", v) is not None


@pytest.mark.parametrize("dataset", DATASETS)
def test_type_mismatches(spark, dataset):
    root = data_dir(dataset)
    f = _frames(root)
    checks = {("customers", "age"): _int_like, ("food_orders", "orderdate"): _iso, ("payments", "paymentdate"): _iso,
              ("food_orders", "ordertime"): _hms, ("restaurants", "openingtime"): _hms, ("restaurants", "closingtime"): _hms}
    got = {(r.table_name, r.column_name): r.failed_values for r in quality.run_type_mismatches(spark, root).collect()}
    for (t, c), ok in checks.items():
        vals = f[t][c].astype(object).where(f[t][c].notna(), None)
        assert got[(t, c)] == sum(1 for v in vals if not ok(v)), (t, c)


@pytest.mark.parametrize("dataset", DATASETS)
def test_constraint_violations(spark, dataset):
    root = data_dir(dataset)
    f = _frames(root)
    got = {r.rule: r.violations for r in quality.run_constraint_violations(spark, root).collect()}
    o = f["food_orders"]
    assert got["food_orders.orderid:pk"] == len(o) - o["orderid"].nunique()
    assert got["food_orders.foodcost:check"] == int((o["foodcost"].dropna() < 0).sum())
    assert got["food_orders.orderdate:not_null"] == int(o["orderdate"].isna().sum())
    ages = f["customers"]["age"].map(brute.to_num)
    assert got["customers.age:check"] == int(((ages < 0) | (ages > 100)).sum())
    p = f["promotions"]
    assert got["promotions.enddate:check"] == int((p["enddate"] < p["startdate"]).sum())
    assert got["cities.city:unique"] == len(f["cities"]) - f["cities"]["city"].nunique()
    fb = f["customer_feedback"]["customerrating"].dropna()
    assert got["customer_feedback.customerrating:check"] == int(((fb < 1) | (fb > 5)).sum())
    assert all(re.match(r"^[a-z_]+\.[a-z]+:(pk|unique|not_null|check)$", k) for k in got)


def test_load_reports_missing_table(spark, tmp_path):
    src = data_dir("sf0.001")
    for name in RAW_TABLES[:3]:
        pd.read_parquet(f"{src}/{name}.parquet").to_parquet(tmp_path / f"{name}.parquet")
    status = {r.table_name: r for r in quality.run_load_raw_tables(spark, str(tmp_path)).collect()}
    assert len(status) == 12
    assert status["cities"].status == "loaded" and status["cities"].row_count == 25
    assert status["traffic"].status == "skipped" and status["traffic"].row_count is None
    reports = quality.load_and_profile(spark, str(tmp_path))
    assert reports["dataset_summary"].count() == 3


def test_quarantine_accepts_plus_rejects_equal_input(spark, tmp_path):
    root = data_dir("odd")
    summary = quality.run_quarantine_split(spark, root, str(tmp_path)).collect()
    for name in RAW_TABLES:
        marked = read_current(spark, str(tmp_path / name))
        accepted = quality.accepted_rows(marked)
        assert marked.count() == len(brute.load(root, name))
        assert marked.where("status = 'rejected' and size(reasons) = 0").count() == 0
        key = quality.PRIMARY_KEYS[name]
        assert accepted.groupBy(key).count().where("count > 1").count() == 0
    orders_ok = quality.accepted_rows(read_current(spark, str(tmp_path / "food_orders")))
    customers_ok = quality.accepted_rows(read_current(spark, str(tmp_path / "customers")))
    assert orders_ok.join(customers_ok, "customerid", "left_anti").count() == 0
    assert any(r.status == "rejected" and r.reason == "customerid:fk" for r in summary)


def test_typed_load_rounds_and_defaults(spark):
    raw = spark.createDataFrame([(1, "29.0"), (2, " 41"), (3, "NA")], "customerid bigint, age string")
    typed = quality.load_typed({"customers": raw})["customers"]
    assert [(r.age, r.totalorders) for r in typed.orderBy("customerid").collect()] == [(29, 0), (41, 0), (None, 0)]


def test_a_refused_row_takes_none_of_its_keys(spark, tmp_path):
    names = [(1, "A"), (2, "A"), (2, "B"), (3, "B"), (3, "C"), (4, None), (1, "D"), (5, "D")]
    rows = [(i, c, 10, "r", 1.0, "s", ("f", n)) for n, (i, c) in enumerate(names)]
    cities = spark.createDataFrame(rows, "cityid long, city string, population long, region string, averageincome double, state string, "
                                         "_pos struct<file: string, row: int>")
    marked = quality.split_valid({"cities": cities}, str(tmp_path))["cities"]
    assert {(r.cityid, r.city) for r in quality.accepted_rows(marked).collect()} == {(1, "A"), (2, "B"), (3, "C"), (5, "D")}


def test_rows_are_not_shuffled_to_check_their_keys(spark, tmp_path, monkeypatch):
    plans = {}

    def publish(df, folder, **options):
        plans[folder.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        return storage.publish(df, folder, **options)

    monkeypatch.setattr(quality, "publish", publish)
    tables = {n: read_table(spark, data_dir("odd"), n, position=True) for n in ("cities", "customers", "restaurants", "delivery_partners", ORDERS)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # parents are too large to be sent to every task
    try:
        marked = quality.split_valid(tables, str(tmp_path))[ORDERS]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning" not in plans[ORDERS]
    reasons = {r.reason for r in marked.selectExpr("explode(reasons) as reason").distinct().collect()}
    assert {"customerid:fk", "orderid:duplicate"} <= reasons


def test_only_rows_with_a_repeated_key_compete_for_it(spark, tmp_path, monkeypatch):
    plans = []

    def written(df, name):
        if name == "key-holders":
            plans.append(spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted"))
        return write(df, name)

    write = quality.written
    monkeypatch.setattr(quality, "written", written)
    restaurants = spark.range(1).selectExpr("id as restaurantid", "'r' as restaurantname", "'c' as city", "1.0 as rating", "1.0 as averagecost",
                                            "named_struct('file', 'f', 'row', id) as _pos")
    # Most items lack their restaurant: too many missing ones to send them to every task. One id comes three times.
    menu = spark.range(50_000).selectExpr("greatest(id, 2) as fooditemid", "if(id in (1, 2), 0, id + 1) as restaurantid", "'food' as foodname",
                                          "1.0 as price", "1 as preparationtime", "named_struct('file', 'f', 'row', id) as _pos")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        marked = quality.split_valid({"restaurants": restaurants, "menu": menu}, str(tmp_path))["menu"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Steps are listed from the scan on: rows are looked up in the repeated keys before any are shuffled.
    assert re.search(r"^\(\d+\) (\w*Join|Exchange)", plans[-1], re.M)[1] == "BroadcastHashJoin"
    assert sorted(tuple(r.reasons) for r in marked.where("fooditemid = 2").collect()) == [
        (), ("fooditemid:duplicate",), ("restaurantid:fk",)]

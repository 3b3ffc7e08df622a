"""Cleaners against pandas brute force, hand-computed cases and invariants."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tiffin.operators import cleaning as ops
from tiffin.plans import cleaning
from tiffin.sources.csv_files import read_csv
from tiffin.sources.storage import current_path, read_current

TABLES = {
    "customers": "run_clean_customers",
    "restaurants": "run_clean_restaurants",
    "orders": "run_clean_orders",
    "menu": "run_clean_menu",
    "delivery_partners": "run_clean_delivery_partners",
    "customer_feedback": "run_clean_customer_feedback",
    "payments": "run_clean_payments",
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", list(TABLES))
def test_cleaner_matches_brute_force(spark, table, dataset):
    root = data_dir(dataset)
    actual = getattr(cleaning, TABLES[table])(spark, root)
    expected = getattr(brute, table)(root)
    assert list(expected.columns) == actual.columns
    assert_same_rows([tuple(r) for r in actual.collect()], [tuple(r) for r in expected.itertuples(index=False)])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cleaned_keys_unique(spark, dataset):
    root = data_dir(dataset)
    for table, fn in TABLES.items():
        df = getattr(cleaning, fn)(spark, root)
        key = df.columns[0]
        assert df.groupBy(key).count().where("count > 1").count() == 0, table


def test_group_median_then_overall_median(spark):
    df = spark.createDataFrame(
        [("A", 20.0), ("A", 30.0), ("A", None), ("B", 60.0), ("C", None)], "city string, age double"
    )
    out = {r.city: r.age for r in ops.impute_group_median(df, "age", "city").collect() if r.age not in (20.0, 30.0, 60.0)}
    assert out == {"A": 25.0, "C": 27.5}


def test_phone_rule(spark):
    df = spark.createDataFrame([("+91 90000-00001",), ("12345",), (None,)], "phone string")
    assert [r.phone for r in ops.normalize_phone(df, "phone").collect()] == ["919000000001"]


def test_city_and_cuisine_canonical(spark):
    df = spark.createDataFrame([("  bangalore ", "indo-CHINESE")], "city string, cuisine string")
    out = ops.canonicalize_text(ops.canonicalize_text(df, "city", {"Bangalore": "Bengaluru"}), "cuisine").first()
    assert (out.city, out.cuisine) == ("Bengaluru", "Indo-Chinese")


def _customers(spark, rows):
    schema = ("customerid bigint, name string, age string, gender string, phone string, email string, city string, "
              "state string, pincode string, registrationdate date, membership string, totalorders int, "
              "preferredcuisine string, _pos bigint")
    return spark.createDataFrame(rows, schema)


def test_first_row_dropped_by_phone_lets_second_survive(spark):
    d = dt.date(2024, 1, 1)
    rows = [(1, "a", "30", None, "123", None, "Pune", None, None, d, None, 1, None, 0),
            (1, "b", "31", None, "9999999999", None, "Pune", None, None, d, None, 1, None, 1)]
    out = cleaning.clean_customers(_customers(spark, rows)).collect()
    assert [(r.name, r.phone) for r in out] == [("b", "9999999999")]


def _orders(spark, rows):
    schema = ("orderid bigint, customerid bigint, restaurantid bigint, deliverypartnerid bigint, orderdate string, "
              "ordertime string, deliverytimeminutes smallint, foodcost decimal(10,2), deliveryfee decimal(8,2), "
              "discount decimal(8,2), couponcode string, gst decimal(8,2), finalamount decimal(10,2), "
              "orderstatus string, paymentmethod string, _pos bigint")
    return spark.createDataFrame(rows, schema)


def test_orders_dropped_first_row_is_not_replaced(spark):
    one = Decimal("1.00")
    rows = [(1, 1, 1, 1, "2024-01-01", "10:00:00", 30, Decimal("-5.00"), one, one, None, one, one, "Delivered", None, 0),
            (1, 1, 1, 1, "2024-01-01", "10:00:00", 30, Decimal("5.00"), one, one, None, one, one, "Delivered", None, 1)]
    assert cleaning.clean_orders(_orders(spark, rows)).count() == 0


def test_orders_minutes_bounds(spark):
    one = Decimal("1.00")
    rows = [(i, 1, 1, 1, "31-12-2024", None, m, one, one, one, None, one, one, "Delivered", None, i)
            for i, m in enumerate([0, 1, 180, 181, None])]
    out = cleaning.clean_orders(_orders(spark, rows)).collect()
    assert sorted(r.deliverytimeminutes for r in out) == [1, 180]
    assert {r.orderdate for r in out} == {dt.date(2024, 12, 31)}


def test_feedback_ratings_and_payment_status(spark):
    fb = spark.createDataFrame(
        [(1, 1, 0, 9, None, None, " positive ", 0), (2, 1, 3, 3, 3, None, "Mixed", 1)],
        "feedbackid bigint, orderid bigint, customerrating smallint, deliveryrating smallint, foodrating smallint, "
        "review string, sentiment string, _pos bigint",
    )
    out = {r.feedbackid: r for r in cleaning.clean_customer_feedback(fb).collect()}
    assert (out[1].customerrating, out[1].deliveryrating, out[1].foodrating, out[1].sentiment) == (1, 5, 3, "Positive")
    assert out[2].sentiment == "Neutral"
    pay = spark.createDataFrame(
        [(1, 1, None, "FAILED", None, "2024-02-30", 0), (2, 1, None, "refunded", None, None, 1),
         (3, 1, None, None, None, "01/02/2024", 2)],
        "paymentid bigint, orderid bigint, paymentmethod string, paymentstatus string, transactionid string, "
        "paymentdate string, _pos bigint",
    )
    got = {r.paymentid: (r.paymentstatus, r.paymentdate) for r in cleaning.clean_payments(pay).collect()}
    assert got == {1: ("Failed", None), 2: ("Success", None), 3: ("Success", dt.date(2024, 2, 1))}


def test_cleaning_summary_counts(spark):
    root = data_dir("odd")
    summary = {r.table_name: r for r in cleaning.run_cleaning_summary(spark, root).collect()}
    for name, fn in TABLES.items():
        key = "food_orders" if name == "orders" else name
        after = getattr(cleaning, fn)(spark, root).count()
        assert summary[key].rows_after == after
        assert summary[key].rows_removed == summary[key].rows_before - after
    assert summary["customers"].missing_emails_filled == brute.customers_emails_filled(root)
    assert summary["menu"].duplicates_removed is None


def test_clean_all_tables_writes_twelve(spark, tmp_path):
    root = data_dir("sf0.001")
    out = {r.table_name: r.rows_written for r in cleaning.run_clean_all_tables(spark, root, str(tmp_path)).collect()}
    assert len(out) == 12
    assert out["customers"] == cleaning.run_clean_customers(spark, root).count()
    again = {r.table_name: r.rows_written for r in cleaning.run_clean_all_tables(spark, root, str(tmp_path)).collect()}
    assert again == out
    assert read_csv(spark, current_path(spark, str(tmp_path / "csv" / "menu"))).count() == out["menu"]
    log = sorted(tuple(r) for r in read_current(spark, str(tmp_path / "cleaning_log")).collect())
    assert log == sorted(tuple(r) for r in cleaning.run_cleaning_summary(spark, root).collect())

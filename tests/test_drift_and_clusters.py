"""Monthly profiles against exact figures, and customer segments against planted groups and other starts."""

import collections

import numpy as np
import pytest

from tests import brute
from tests.conftest import data_dir
from tiffin.plans import drift
from tiffin.sources.tables import ORDERS, read_table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_profiles_are_close_to_exact_figures(spark, dataset, tmp_path):
    root = data_dir(dataset)
    orders = brute._none(brute.load(root, "food_orders"))
    months = orders["orderdate"].map(lambda d: brute.day(d) and brute.day(d).replace(day=1))
    out = {(r.order_month, r.column_name): r for r in drift.run_orders_profile_history(spark, root, str(tmp_path / "profiles")).collect()}
    assert set(out) == {(m, c) for m in set(months.dropna()) for c in orders.columns}
    close = lambda got, exact: abs(got - exact) <= max(2, 0.1 * exact)
    for (month, column), r in out.items():
        own, past = (orders.loc[rows, column] for rows in (months == month, months.map(lambda m: m is not None and m <= month)))
        assert r.row_count == len(own) and r.null_share == pytest.approx(own.isna().mean())
        for values, distinct, median in ((own, r.distinct_values, r.median_value), (past, r.distinct_to_date, r.median_to_date)):
            values = values.dropna()
            assert close(distinct, values.nunique())
            if column in drift.AMOUNTS and len(values):
                numbers = values.astype(float)
                assert (numbers < median).mean() <= 0.52 and (numbers > median).mean() <= 0.52
            else:
                assert median is None


def test_a_month_loaded_again_is_replaced(spark, tmp_path):
    orders = read_table(spark, data_dir("odd"), ORDERS)
    january = orders.where("orderdate like '2024-01-%'")
    folder = str(tmp_path / "profiles")
    drift.store_profiles(drift.month_profiles(orders.where("orderdate like '2023-1%'")), folder)
    drift.store_profiles(drift.month_profiles(january.union(january)), folder)
    drift.store_profiles(drift.month_profiles(january), folder)
    rows = drift.profile_history(spark, folder).where("order_month = '2024-01-01'")
    assert {r.row_count for r in rows.collect()} == {january.count()} and rows.count() == len(orders.columns)

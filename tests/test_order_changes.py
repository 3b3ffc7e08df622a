"""City figures that are kept current: from a stream of changes, and from increments."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tiffin.plans.maintenance import add_city_increment, city_figures, city_sums
from tiffin.sources.tables import ORDERS, read_table
from tiffin.streaming import order_changes

FIELDS = [f.split()[0] for f in order_changes.ORDER.split(", ")]


def final_orders(stored, changes):
    """Orders by id after all changes, newest last."""
    now = {}
    for o in stored:
        now.setdefault(o[0], o[1:])
    for change in sorted(changes, key=lambda c: c[0]):
        now.pop(change[2], None)
        if change[1] != "delete":
            now[change[2]] = change[3:]
    return now


def figures(orders, city):
    rows = {}
    for _, restaurant, _, minutes, amount in orders:
        if city.get(restaurant) is not None:
            rows.setdefault(city[restaurant], []).append((minutes, amount))
    mean = lambda x: sum(x) / len(x) if x else None
    return [(c, len(r), sum(a for _, a in r if a is not None) if any(a is not None for _, a in r) else None,
             mean([m for m, _ in r if m is not None])) for c, r in rows.items()]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_all_changes_of_the_log(spark, dataset):
    root = data_dir(dataset)
    plain = lambda name, columns: [tuple(r) for r in brute._none(brute.load(root, name)[columns]).itertuples(index=False)]
    now = final_orders(plain("food_orders", ["orderid", *FIELDS]), plain("order_changes", ["changeid", "operation", "orderid", *FIELDS]))
    city = brute.restaurants(root).set_index("restaurantid")["city"].to_dict()
    assert_same_rows([tuple(r) for r in order_changes.run_apply_order_changes(spark, root).collect()], figures(now.values(), city))


def test_any_order_of_arrival_and_a_restart_end_alike(spark, tmp_path):
    # Made-up changes to six orders, in batches that arrive out of order, one of them twice.
    rng = random.Random(3)
    changes = [(i, rng.choice(["insert", "update", "update", "delete"]), rng.randrange(6), 1, rng.choice([1, 2, 9]), "Delivered",
                rng.choice([None, 10, 30]), rng.choice([None, 5, 7])) for i in range(60)]
    changes = [(*c[:3], *[None] * 5) if c[1] == "delete" else c for c in changes]
    cities = spark.createDataFrame([(1, "A"), (2, "B")], "restaurantid long, city string").cache()
    expected = final_orders([], changes)
    rng.shuffle(changes)
    incoming, folder = str(tmp_path / "incoming"), str(tmp_path / "tables")
    for part in (changes[:25], changes[25:40], changes[:25], changes[40:]):
        rows = spark.createDataFrame(part, order_changes.CHANGE.replace("decimal(10,2)", "int").replace("smallint", "int"))
        rows.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in order_changes.CHANGE.split(", ")]).coalesce(1).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(order_changes.CHANGE).parquet(incoming)
        order_changes.start_order_changes(stream, cities, folder).awaitTermination()
    assert_same_rows([tuple(r) for r in city_figures(spark, f"{folder}/city-sums").collect()], figures(expected.values(), {1: "A", 2: "B"}))
    left = order_changes.current_orders(spark, folder).select("orderid", *FIELDS).collect()
    assert_same_rows([tuple(r) for r in left], [(i, *o) for i, o in expected.items()])


class Kept:
    """State of one group between two batches."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_orders_of_a_group_are_brought_up_to_date_in_one_call():
    # Made-up changes. 2**62 + 1 is no exact floating-point number.
    big, state = 2**62 + 1, Kept()
    frame = lambda *rows: pd.DataFrame(rows, columns=["group", "orderid", "changeid", "content"])
    call = lambda *frames: {tuple(r) for out in order_changes._newest((0,), iter(frames), state) for r in out.itertuples(index=False)}
    assert call(frame((0, 1, 5, "a"), (0, big, big, "b")), frame((0, 1, 4, "late"), (0, 3, 1, "c"))) == {
        (1, 5, None, "a"), (big, big, None, "b"), (3, 1, None, "c")}
    assert call(frame((0, big, big - 1, "late"), (0, 3, 2, None), (0, 4, 1, "d"))) == {(3, 2, "c", None), (4, 1, None, "d")}
    assert call(frame((0, big, big + 1, "e"), (0, 3, 3, "back"))) == {(big, big + 1, "b", "e"), (3, 3, None, "back")}
    assert call(frame((0, 1, 5, "a"))) == set()


def test_ten_increments_equal_one_full_run(spark, tmp_path):
    orders = read_table(spark, data_dir("odd"), ORDERS)
    cities = orders.select("restaurantid").distinct().withColumn("city", (F.col("restaurantid") % 3).cast("string")).cache()
    add_city_increment(city_sums(orders, cities), str(tmp_path / "once"), 0)
    for number in [*range(10), 4]:  # the fifth is added again
        part = orders.where(F.pmod(F.xxhash64("orderid"), F.lit(10)) == number)
        add_city_increment(city_sums(part, cities), str(tmp_path / "parts"), number)
    full, parts = ([tuple(r) for r in city_figures(spark, str(tmp_path / n)).collect()] for n in ("once", "parts"))
    assert len(full) == 3
    assert_same_rows(parts, full)

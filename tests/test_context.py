"""What surrounds an order: traffic, coupons, subtotals, restaurants in reach and complaints, against plainer versions."""

import collections
import itertools
import math
import re
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same_rows, duck, reference_sql
from tests.conftest import data_dir
from tiffin.operators.asof import with_last_event
from tiffin.operators.places import Grid
from tiffin.plans import features, operations

DATASETS = ["sf0.01", "odd"]
CLOCK = re.compile(r"(\d{1,2}):([0-5]\d)(?::([0-5]\d))?")


def moment(day, clock):
    found = CLOCK.fullmatch(clock or "")
    if day is None or pd.isna(day) or not found or int(found[1]) > 23:
        return None
    return pd.Timestamp(day) + pd.Timedelta(hours=int(found[1]), minutes=int(found[2]), seconds=int(found[3] or 0))


@pytest.mark.parametrize("dataset", DATASETS)
def test_traffic_at_order_time(spark, dataset):
    root = data_dir(dataset)
    city = brute.restaurants(root).set_index("restaurantid")["city"].to_dict()
    readings = collections.defaultdict(list)
    for r in brute.load(root, "traffic").itertuples():
        at = moment(r.date, r.time)
        if at is not None:
            readings[r.city].append((at, r.trafficid, r.trafficlevel))
    expected = []
    for o in brute.load(root, "food_orders").itertuples():
        at = moment(brute.day(o.orderdate), o.ordertime)
        last = max((r for r in readings[city.get(o.restaurantid)] if r[0] <= at), default=None, key=lambda r: r[:2]) if at is not None else None
        level = last and last[2]
        expected.append((o.orderid, level, features.TRAFFIC_SCORE.get(level, 5), last and int((at - last[0]).total_seconds())))
    assert_same_rows([tuple(r) for r in features.run_traffic_at_order_time(spark, root).collect()], expected)


def test_last_event_of_a_key_with_most_rows(spark):
    # Made-up moments: ties, gaps of many slots, a missing key and a missing moment.
    events = [("a", t, i, f"v{i}" if i % 7 else None) for i, t in enumerate([5, 5, 899, 900, 901, 90_000, 90_000, 5_000_000])] + [("b", 10, 9, "b"), (None, 1, 1, "n")]
    rows = [("a", t) for t in [*range(0, 2000, 7), 89_999, 90_000, 4_999_999, 9_000_000, None]] * 3 + [("b", 9), ("b", 10), ("c", 50), (None, 50)]
    expected = []
    for key, at in rows:
        known = [e for e in events if key is not None and at is not None and e[0] == key and e[1] <= at]
        last = max(known, key=lambda e: (e[1], e[2]), default=(None,) * 4)
        expected.append((key, at, last[3], last[1]))
    out = with_last_event(spark.createDataFrame(rows, "k string, at long"), spark.createDataFrame(events, "k string, at long, id long, v string"), "k", "at", "id", ["v"])
    assert_same_rows([tuple(r) for r in out.collect()], expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_coupon_validity(spark, dataset):
    root = data_dir(dataset)
    assert_same_rows([tuple(r) for r in operations.run_coupon_validity(spark, root).collect()], duck(root, reference_sql("coupon_validity")))


@pytest.mark.parametrize("dataset", DATASETS)
def test_every_subtotal_equals_its_own_query(spark, dataset):
    root = data_dir(dataset)
    orders = brute.load(root, "food_orders").merge(brute.restaurants(root)[["restaurantid", "city", "cuisine"]], on="restaurantid", how="left")
    days = pd.to_datetime(pd.Series(orders["orderdate"].map(brute.day)))
    orders["quarter"] = days.dt.to_period("Q").dt.start_time.dt.date
    orders = orders.astype(object).where(orders.notna(), None)
    expected = []
    for size in range(4):
        for subset in itertools.combinations(["city", "cuisine", "quarter"], size):
            groups = collections.defaultdict(list)
            for o in orders.itertuples():
                groups[tuple(getattr(o, c) for c in subset)].append(o)
            for values, rows in groups.items():
                own = dict(zip(subset, values))
                revenue = sum(float(o.finalamount) for o in rows if o.orderstatus == "Delivered" and o.finalamount is not None)
                expected.append((",".join(subset), own.get("city"), own.get("cuisine"), own.get("quarter"), len(rows),
                                 sum(o.orderstatus == "Cancelled" for o in rows), round(revenue, 2)))
    assert_same_rows([tuple(r) for r in operations.run_revenue_subtotals(spark, root).collect()], expected)


def brute_reach(trips, restaurants, km):
    radians = lambda rows, i: np.radians(np.array([float(r[i]) for r in rows]))
    known = lambda a, b: a is not None and b is not None and -90 <= a <= 90 and -180 <= b <= 180
    places = [r for r in restaurants if known(r[1], r[2])]
    lat, lon = radians(places, 1), radians(places, 2)
    for trip, order, a, b in trips:
        if not known(a, b):
            yield trip, order, None, None, None
            continue
        a, b = math.radians(a), math.radians(b)
        half = np.sin((lat - a) / 2) ** 2 + math.cos(a) * np.cos(lat) * np.sin((lon - b) / 2) ** 2
        far = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(half, 1)))
        near = sorted((far[i], places[i][0]) for i in np.flatnonzero(far <= km))
        yield (trip, order, len(near), near[0][1], near[0][0]) if near else (trip, order, 0, None, None)


@pytest.mark.parametrize("dataset", DATASETS)
def test_restaurants_in_reach(spark, dataset):
    root = data_dir(dataset)
    number = lambda x: None if pd.isna(x) else float(x)
    restaurants = [(r.restaurantid, number(r.latitude), number(r.longitude)) for r in brute.load(root, "restaurants").drop_duplicates("restaurantid").itertuples()]
    trips = [(t.tripid, t.orderid, number(t.droplatitude), number(t.droplongitude)) for t in brute.load(root, "delivery_trips").itertuples()]
    assert_same_rows([tuple(r) for r in operations.run_restaurants_in_reach(spark, root).collect()], list(brute_reach(trips, restaurants, 5)), rel=1e-6)


@pytest.mark.parametrize("km", [5, 700])
def test_reach_across_borders_poles_and_the_last_meridian(spark, km):
    rng = np.random.default_rng(2)
    spots = [(0, 0), (0, 179.99), (60, -179.99), (89.98, 10), (-90, 0), (45, 7.6)]
    near = lambda n: [(i, float(np.clip(a + rng.normal(0, km / 150), -90, 90)), float((b + rng.normal(0, km / 60) + 180) % 360 - 180))
                      for i, (a, b) in enumerate(spots * n)]
    restaurants, trips = near(60) + [(999, None, 1.0), (998, 95.0, 1.0)], [(i, i, a, b) for i, a, b in near(60)] + [(998, 1, None, 2.0), (999, 1, 0.0, 200.0)]
    out = operations.restaurants_in_reach(spark.createDataFrame(trips, "tripid long, orderid long, droplatitude double, droplongitude double"),
                                          spark.createDataFrame(restaurants, "restaurantid long, latitude double, longitude double"), km)
    expected = list(brute_reach(trips, restaurants, km))
    assert sum((r[2] or 0) > 1 for r in expected) > 100
    assert_same_rows([tuple(r) for r in out.collect()], expected, rel=1e-6)


def test_a_place_is_entered_in_at_most_nine_cells(spark):
    places = spark.range(2000).select(F.col("id"), (F.rand(1) * 180 - 90).alias("lat"), (F.rand(2) * 360 - 180).alias("lon"))
    assert Grid(5).with_neighbours(places, "lat", "lon").groupBy("id").count().agg(F.max("count")).first()[0] == 9


@pytest.mark.parametrize("dataset", DATASETS)
def test_complaint_words(spark, dataset):
    root = data_dir(dataset)
    restaurant = brute.load(root, "food_orders").drop_duplicates("orderid").set_index("orderid")["restaurantid"].to_dict()
    reviews, words = collections.Counter(), collections.Counter()
    for f in brute.customer_feedback(root).itertuples():
        if f.sentiment == "Negative" and isinstance(f.review, str) and f.orderid in restaurant:
            reviews[restaurant[f.orderid]] += 1
            words.update((restaurant[f.orderid], w) for w in {p.strip(".,!?") for p in f.review.lower().split()} - {""})
    everywhere, n = collections.Counter(), sum(reviews.values())
    for (_, word), count in words.items():
        everywhere[word] += count
    found = collections.defaultdict(list)
    for (own, word), count in words.items():
        if count >= 5:
            found[own].append((-Fraction(count * n, reviews[own] * everywhere[word]), -count, word))
    expected = [(own, rank, word, -count, float(-lift)) for own, rows in found.items() for rank, (lift, count, word) in enumerate(sorted(rows)[:5], 1)]
    assert_same_rows([tuple(r) for r in operations.run_complaint_words(spark, root).collect()], expected)

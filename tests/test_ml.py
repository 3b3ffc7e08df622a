"""Labels, splits, metrics and model pipelines."""

import datetime as dt
import os
import shutil
import threading

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tiffin.ml import models, prepare

ML_SQL = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tiffin", "ml", "sql")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["churn_labels", "class_balance"])
def test_matches_reference_sql(spark, name, dataset):
    root = data_dir(dataset)
    with open(os.path.join(ML_SQL, f"{name}.sql")) as fh:
        expected = duck(root, fh.read())
    actual = [tuple(r) for r in getattr(models, f"run_{name}")(spark, root).collect()]
    assert_same_rows(actual, expected)


def test_churn_label_boundary(spark):
    d0 = dt.date(2024, 12, 31)
    rows = [(1, (d0 - dt.timedelta(days=0)).isoformat()), (2, (d0 - dt.timedelta(days=60)).isoformat()),
            (3, (d0 - dt.timedelta(days=61)).isoformat())]
    orders = spark.createDataFrame(rows, "customerid bigint, orderdate string")
    got = {r.customerid: r.churn for r in prepare.churn_labels(orders).collect()}
    assert got == {1: 0, 2: 0, 3: 1}


def test_train_test_split_share_and_stability(spark):
    orders = spark.read.parquet(os.path.join(data_dir("sf0.1"), "food_orders.parquet")).select("orderid")
    a = prepare.train_test_split(orders)
    share = a.where("split = 'test'").select("orderid").distinct().count() / orders.distinct().count()
    assert abs(share - 0.2) <= 0.01
    b = prepare.train_test_split(orders.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0


def test_stratified_split_keeps_class_shares(spark):
    labels = models.run_churn_labels(spark, data_dir("sf0.01")).select("customerid", "churn")
    split = prepare.stratified_split(labels, "customerid", "churn", rows_per_bucket=50)
    for r in split.groupBy("churn").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect():
        assert abs(r.t - round(0.2 * r.n)) <= 1
    again = prepare.stratified_split(labels.repartition(5), "customerid", "churn")
    assert split.exceptAll(again).count() == 0


def test_standardize_uses_training_rows_only(spark):
    df = spark.createDataFrame([(1, 1.0, "train"), (2, 3.0, "train"), (3, 100.0, "test"), (4, None, "test"),
                                (5, 7.0, "other")], "id int, x double, split string")
    got = {r.id: r.z_x for r in prepare.standardize(df, ["x"]).collect()}
    assert got[1] == -1.0 and got[2] == 1.0 and got[3] == 98.0 and got[4] is None
    const = spark.createDataFrame([(1, 2.0, "train"), (2, 2.0, "train"), (3, 5.0, "test")], "id int, x double, split string")
    assert {r.id: r.z_x for r in prepare.standardize(const, ["x"]).collect()} == {1: 0.0, 2: 0.0, 3: 3.0}


def test_delivery_models_beat_the_mean_and_reload(spark, tmp_path):
    root = data_dir("sf0.01")
    frame = models.delivery_frame(spark, root).cache()
    out = str(tmp_path / "delivery")
    result = {r.model: r for r in models.train_delivery_models(frame, out, trees=8, depth=6, rounds=8).collect()}
    assert sum(r.is_winner for r in result.values()) == 1
    winner = next(r for r in result.values() if r.is_winner)
    assert winner.r2 > 0
    first = models.predict_delivery(out, frame)
    second = models.predict_delivery(out, frame)
    assert first.count() == frame.count()
    assert first.where(F.col("predicted_minutes").isNull() | F.isnan("predicted_minutes")).count() == 0
    assert first.exceptAll(second).count() == 0
    # The saved pipeline needs nothing beside it, wherever it is.
    shutil.copytree(f"{out}/pipeline", tmp_path / "elsewhere")
    alone = PipelineModel.load(str(tmp_path / "elsewhere")).transform(frame.drop("deliverytimeminutes")).select("orderid", "prediction")
    assert alone.exceptAll(first).count() == 0
    test = frame.where("split = 'test' AND deliverytimeminutes IS NOT NULL")
    mean = frame.where("split = 'train'").agg(F.avg("deliverytimeminutes")).first()[0]
    scored = test.join(first, "orderid")
    model_rmse = scored.agg(F.sqrt(F.avg((F.col("deliverytimeminutes") - F.col("predicted_minutes")) ** 2))).first()[0]
    mean_rmse = test.agg(F.sqrt(F.avg((F.col("deliverytimeminutes") - F.lit(mean)) ** 2))).first()[0]
    assert model_rmse < mean_rmse
    imp = models.feature_importance(out, "delivery")
    if imp is not None:
        assert sum(r.importance for r in imp.collect()) == pytest.approx(1.0)


def test_churn_models_train_and_score(spark, tmp_path):
    root = data_dir("sf0.01")
    frame = models.churn_frame(spark, root).cache()
    out = str(tmp_path / "churn")
    result = {r.model: r for r in models.train_churn_models(frame, out, trees=8, depth=6, rounds=8).collect()}
    assert set(result) == {"logistic", "tree", "forest", "boosting"}
    winner = next(r for r in result.values() if r.is_winner)
    assert winner.auc > 0.5
    scored = models.predict_churn(out, frame)
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert scored.exceptAll(models.predict_churn(out, frame)).count() == 0


def test_target_averages_for_large_and_unknown_partner_ids(spark):
    schema = "deliverypartnerid bigint, restaurant_city string, y double, partner_avg_delivery_time double, delivery_efficiency double"
    train = spark.createDataFrame([(3_000_000_000, "Pune", 10.0, 0.0, 0.0), (3_000_000_000, "Pune", 20.0, 0.0, 0.0),
                                   (2, "Pune", 30.0, 0.0, 0.0), (None, "Goa", 60.0, 0.0, 0.0)], schema)
    unseen = spark.createDataFrame([(7, "Delhi", None, 0.0, 0.0), (2, None, None, 0.0, 0.0)], schema)
    scored = models.fit_target_averages(train, "y").transform(train.unionByName(unseen)).collect()
    assert [r.partner_avg_delivery_time for r in scored] == [15.0, 15.0, 30.0, 60.0, 30.0, 30.0]
    assert [r.delivery_efficiency for r in scored] == [0.75, 0.75, 1.5, 1.0, 1.0, 1.0]


@pytest.mark.parametrize("task", ["delivery", "churn"])
def test_features_are_engineered_once_to_train_and_score(monkeypatch, task):
    built, trained, folders = [], [], iter([None, "model"])
    monkeypatch.setattr(models, f"{task}_frame", lambda *_: built.append("frame") or "frame")
    monkeypatch.setattr(models, f"train_{task}_models", lambda frame, _: trained.append(frame))
    monkeypatch.setattr(models, f"predict_{task}", lambda folder, frame: (folder, frame))
    monkeypatch.setattr(models, "model_folder", lambda *_: "folder")
    monkeypatch.setattr(models, "_latest_model", lambda *_: next(folders))
    assert getattr(models, f"run_predict_{task}")(None, "tables") == ("model", "frame")
    assert built == trained == ["frame"]

"""Delivery-time and churn models with MLlib.

Each model is one ``Pipeline``: averages of the target and mean imputation
fitted on training rows, a vector assembler (plus scaling for the linear models)
and the estimator, so the saved winner needs nothing beside it. The frame is written once, and
estimators that share a preprocessing also share its cached vectors.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import Imputer, IndexToString, SQLTransformer, StandardScaler, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.expressions import parse_day
from tiffin.ml.forest import fit_forest
from tiffin.ml.metrics import classification_metrics, regression_metrics, roc_auc
from tiffin.ml.prepare import SEED, churn_labels, numeric_features, stratified_split, train_test_split, with_class_weights
from tiffin.plans.cleaning import clean_orders
from tiffin.plans.features import engineer_all_features, enrich_orders
from tiffin.session import written
from tiffin.sources.storage import current_path, new_snapshot, table_folder
from tiffin.sources.tables import ORDERS, read_table

MIN_ROWS_PER_LEAF = 5
# Extra tree-learner settings shared by every tree model. Node-id caching is
# left off: its periodic checkpoints broke later training jobs in a long-lived
# session.
TREE_TUNING: dict = {}


# Aggregation budget of the tree learners per task and pass. It decides which nodes are grown together and
# with that the random feature subsets, so it is fixed: the same data gives the same trees on any machine.
TREE_MEMORY_MB = 256

DELIVERY_MODELS = ("linear", "tree", "forest", "boosting")
CHURN_MODELS = ("logistic", "tree", "forest", "boosting")
# Features whose value is an average of the delivery-time target itself, from averages learned on training rows.
TARGET_AVERAGES = {
    "partner_avg_delivery_time": "_partner_mean",
    "delivery_efficiency": "CASE WHEN _city_mean != 0 THEN _partner_mean / _city_mean ELSE 1.0 END",
}


def _prep_stages(features: list[str], scale: bool) -> list:
    filled = [f"_f_{c}" for c in features]
    stages = [Imputer(strategy="mean", inputCols=features, outputCols=filled),
              VectorAssembler(inputCols=filled, outputCol="_raw_features" if scale else "features")]
    if scale:
        stages.append(StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True))
    return stages


def fit_pipelines(train: DataFrame, features: list[str], estimators: dict, scaled: str, columns: list[str],
                  side_by_side: int = 4) -> dict[str, PipelineModel]:
    """Fit every estimator on ``train``. Only the one named ``scaled`` gets standardised features.

    ``columns`` are the label and weight columns that the estimators read.
    ``side_by_side`` estimators are fitted at a time, as the many short steps of
    boosting leave most cores idle.
    """
    preps = {scale: Pipeline(stages=_prep_stages(features, scale)).fit(train) for scale in (True, False)}
    vectors = {scale: prep.transform(train).select("features", *columns).persist(StorageLevel.MEMORY_AND_DISK)
               for scale, prep in preps.items()}

    def fit(name: str) -> PipelineModel:
        rows = vectors[name == scaled]
        model = fit_forest(estimators[name], rows) if name == "forest" else estimators[name].fit(rows)
        return PipelineModel(stages=[*preps[name == scaled].stages, model])

    try:
        with ThreadPool(side_by_side) as pool:
            return dict(zip(estimators, pool.map(inheritable_thread_target(train.sparkSession)(fit), estimators, chunksize=1)))
    finally:
        for rows in vectors.values():
            rows.unpersist()


def delivery_estimators(label: str, trees: int = 100, depth: int = 15, rounds: int = 100, memory_mb: int = 256) -> dict:
    common = {"featuresCol": "features", "labelCol": label}
    tuning = {**TREE_TUNING, "maxMemoryInMB": memory_mb}
    return {
        "linear": LinearRegression(regParam=0.0, **common),
        "tree": DecisionTreeRegressor(maxDepth=depth, minInstancesPerNode=MIN_ROWS_PER_LEAF, seed=SEED,
                                      **tuning, **common),
        "forest": RandomForestRegressor(numTrees=trees, maxDepth=depth, featureSubsetStrategy="all",
                                        minInstancesPerNode=MIN_ROWS_PER_LEAF, seed=SEED, **tuning, **common),
        "boosting": GBTRegressor(maxIter=rounds, stepSize=0.1, maxDepth=5, minInstancesPerNode=MIN_ROWS_PER_LEAF,
                                 seed=SEED, **tuning, **common),
    }


def churn_estimators(label: str, n_train: int, trees: int = 100, depth: int = 15, rounds: int = 100,
                     memory_mb: int = 256) -> dict:
    common = {"featuresCol": "features", "labelCol": label}
    tuning = {**TREE_TUNING, "maxMemoryInMB": memory_mb}
    return {
        # L2 strength 1 on a summed loss equals regParam 1/n on Spark's mean loss.
        "logistic": LogisticRegression(maxIter=1000, regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                                       standardization=False, weightCol="weight", **common),
        "tree": DecisionTreeClassifier(maxDepth=depth, impurity="gini", minInstancesPerNode=MIN_ROWS_PER_LEAF,
                                       weightCol="weight", seed=SEED, **tuning, **common),
        "forest": RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt",
                                         minInstancesPerNode=MIN_ROWS_PER_LEAF, weightCol="weight", seed=SEED,
                                         **tuning, **common),
        "boosting": GBTClassifier(maxIter=rounds, stepSize=0.1, maxDepth=5, minInstancesPerNode=MIN_ROWS_PER_LEAF,
                                  seed=SEED, **tuning, **common),
    }


# ---------------------------------------------------------------- delivery time


def delivery_frame(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders with every engineered feature, split 80/20 by order id."""
    parents = {n: read_table(spark, root, n, position=True) for n in ("customers", "restaurants", "delivery_partners")}
    cleaned = clean_orders(read_table(spark, root, ORDERS, position=True)).withColumnRenamed("orderdate", "order_day")
    cleaned = cleaned.withColumn("orderdate", F.col("order_day").cast("string"))
    enriched = enrich_orders(cleaned, parents["customers"], parents["restaurants"], parents["delivery_partners"],
                             read_table(spark, root, "weather"), read_table(spark, root, "traffic"), keep=True)
    return train_test_split(engineer_all_features(enriched), "orderid")


def fit_target_averages(train: DataFrame, label: str) -> PipelineModel:
    """Stages that replace the target-average features by averages of ``label`` over the rows of ``train``.

    Partners and cities without such a row get the average of all. Each value is found by its position
    in an index, so a row costs the same however many partners there are.
    """
    keyed = SQLTransformer(statement="SELECT *, ifnull(string(deliverypartnerid), '') AS _partner, "
                                     "ifnull(restaurant_city, '') AS _city FROM __THIS__")
    rows, stages = keyed.transform(train), [keyed]
    overall = rows.agg(F.avg(label)).first()[0]
    for key in ("_partner", "_city"):
        means = dict(rows.groupBy(key).agg(F.avg(label)).orderBy(key).collect())
        stages += [StringIndexerModel.from_labels([*means], inputCol=key, outputCol=f"{key}_at", handleInvalid="keep"),
                   IndexToString(inputCol=f"{key}_at", outputCol=f"{key}_text", labels=[str(mean) for mean in (*means.values(), overall)])]
    stages += [SQLTransformer(statement="SELECT *, double(_partner_text) AS _partner_mean, double(_city_text) AS _city_mean FROM __THIS__"),
               SQLTransformer(statement="SELECT * EXCEPT (_partner, _partner_at, _partner_text, _partner_mean, _city, _city_at, _city_text, _city_mean, "
                                        f"{', '.join(TARGET_AVERAGES)}), {', '.join(f'{value} AS {name}' for name, value in TARGET_AVERAGES.items())} FROM __THIS__")]
    return PipelineModel(stages=stages)


def train_delivery_models(frame: DataFrame, out_dir: str, label: str = "deliverytimeminutes",
                          trees: int = 100, depth: int = 15, rounds: int = 100) -> DataFrame:
    """Fit four regressors on the training rows, score the test rows, save the
    best by R^2 (first listed on ties) with its preprocessing, and return
    (model, mae, mse, rmse, r2, test_rows, is_winner)."""
    labelled = frame.where(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("double"))
    averages = fit_target_averages(labelled.where(F.col("split") == "train"), label)
    data = averages.transform(labelled)
    features = numeric_features(data, label)
    data = written(data.select("split", label, *features), "delivery-frame")
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    fitted = fit_pipelines(train, features, delivery_estimators(label, trees, depth, rounds, TREE_MEMORY_MB), "linear", [label])
    rows = {name: regression_metrics(model.transform(test), label, "prediction").first() for name, model in fitted.items()}
    winner = max(DELIVERY_MODELS, key=lambda n: (rows[n].r2 if rows[n].r2 is not None else float("-inf"), -DELIVERY_MODELS.index(n)))
    PipelineModel(stages=[*averages.stages, *fitted[winner].stages]).save(f"{out_dir}/pipeline")
    metrics = frame.sparkSession.createDataFrame(
        [(n, rows[n].mae, rows[n].mse, rows[n].rmse, rows[n].r2, rows[n].n, int(n == winner)) for n in DELIVERY_MODELS],
        "model string, mae double, mse double, rmse double, r2 double, test_rows bigint, is_winner int",
    )
    metrics.write.parquet(f"{out_dir}/metrics")
    return metrics


def predict_delivery(model_dir: str, frame: DataFrame) -> DataFrame:
    """Load the saved delivery pipeline and predict minutes for every row of ``frame`` (featured cleaned orders)."""
    scored = PipelineModel.load(f"{model_dir}/pipeline").transform(frame)
    return scored.select("orderid", F.col("prediction").cast("double").alias("predicted_minutes"))


# ---------------------------------------------------------------- churn


def churn_frame(spark: SparkSession, root: str, days: int = 60) -> DataFrame:
    """One row per labelled customer: the churn label and the features of the
    customer's latest engineered order dated before ``latest - days``.

    Features are engineered from the orders before that cutoff only, so
    whole-history values such as lifetime spend cannot see the window the
    label is defined on. Split 80/20 keeping class shares.
    """
    orders = read_table(spark, root, ORDERS)
    labels = churn_labels(orders, days)
    cutoff = orders.select(parse_day("orderdate").alias("d")).agg(F.date_sub(F.max("d"), days).alias("_cut"))
    early = orders.withColumn("order_day", parse_day("orderdate")).crossJoin(F.broadcast(cutoff)).where(
        F.col("order_day") < F.col("_cut")).drop("_cut")
    parents = {n: read_table(spark, root, n, position=True) for n in ("customers", "restaurants", "delivery_partners")}
    enriched = enrich_orders(early, parents["customers"], parents["restaurants"], parents["delivery_partners"],
                             read_table(spark, root, "weather"), read_table(spark, root, "traffic"), keep=True)
    featured = engineer_all_features(enriched)
    latest_key = F.struct(F.col("order_day"), F.col("ordertime").isNotNull(), F.col("ordertime"), F.col("orderid"))
    cols = [c for c in featured.columns if c != "customerid"]
    latest = featured.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(
        F.max_by(F.struct(*cols), latest_key).alias("_r")).select("customerid", "_r.*")
    data = latest.join(labels.select("customerid", "churn"), "customerid")
    return stratified_split(data, "customerid", "churn")


def train_churn_models(frame: DataFrame, out_dir: str, label: str = "churn",
                       trees: int = 100, depth: int = 15, rounds: int = 100) -> DataFrame:
    """Fit four classifiers, score the stratified test rows, save the best by
    F1 of class 1 (first listed on ties), and return per-model metrics."""
    data = frame.withColumn(label, F.col(label).cast("double"))
    data = with_class_weights(data, label, data.where(F.col("split") == "train"))
    features = numeric_features(data, label, exclude=("weight", "days_inactive"))
    data = written(data.select("split", label, "weight", *features), "churn-frame")
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    estimators = churn_estimators(label, train.count(), trees, depth, rounds, TREE_MEMORY_MB)
    fitted = fit_pipelines(train, features, estimators, "logistic", [label, "weight"])
    rows = {}
    for name, model in fitted.items():
        scored = written(model.transform(test).select(
            label, "prediction", vector_to_array("probability")[1].alias("score")), "churn-scores")
        rows[name] = classification_metrics(scored, label, "prediction").crossJoin(roc_auc(scored, label, "score").select("auc")).first()
    winner = max(CHURN_MODELS, key=lambda n: (rows[n].f1, -CHURN_MODELS.index(n)))
    fitted[winner].save(f"{out_dir}/pipeline")
    metrics = frame.sparkSession.createDataFrame(
        [(n, rows[n].accuracy, rows[n].precision, rows[n].recall, rows[n].f1, rows[n].auc, rows[n].n, int(n == winner))
         for n in CHURN_MODELS],
        "model string, accuracy double, precision double, recall double, f1 double, auc double, test_rows bigint, is_winner int",
    )
    metrics.write.parquet(f"{out_dir}/metrics")
    return metrics


def predict_churn(model_dir: str, frame: DataFrame) -> DataFrame:
    """Load the saved churn pipeline and score each customer row."""
    model = PipelineModel.load(f"{model_dir}/pipeline")
    scored = model.transform(frame)
    return scored.select("customerid", F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("churn_probability"))


# ---------------------------------------------------------------- importances


def feature_importance(model_dir: str, task: str, top: int | None = None) -> DataFrame | None:
    """Impurity importances of a saved tree-model pipeline, ranked; ``None``
    for a linear model, which has none."""
    model = PipelineModel.load(f"{model_dir}/pipeline")
    last = model.stages[-1]
    if not hasattr(last, "featureImportances"):
        return None
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    names = [c[len("_f_"):] for c in assembler.getInputCols()]
    spark = SparkSession.getActiveSession()
    values = last.featureImportances.toArray().tolist()
    df = spark.createDataFrame([(task, n, float(v)) for n, v in zip(names, values)], "task string, feature string, importance double")
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy("task").orderBy(F.desc("importance"), "feature")).cast("int"))
    return ranked.where(F.col("rank") <= top) if top else ranked


# ---------------------------------------------------------------- model folders


def model_folder(spark: SparkSession, root: str, task: str) -> str:
    """Where every training run on the tables at ``root`` adds its model."""
    return table_folder(spark, root, f"models/{task}")


def _latest_model(spark: SparkSession, folder: str) -> str | None:
    try:
        return current_path(spark, folder, "metrics/_SUCCESS")
    except FileNotFoundError:
        return None


def ensure_delivery_model(spark: SparkSession, root: str, frame: DataFrame | None = None) -> str:
    """Folder of the latest delivery model. If there is none, it is trained now, on ``frame`` if that was built before."""
    folder = model_folder(spark, root, "delivery")
    if _latest_model(spark, folder) is None:
        train_delivery_models(frame or delivery_frame(spark, root), new_snapshot(folder))
    return _latest_model(spark, folder)


def ensure_churn_model(spark: SparkSession, root: str, frame: DataFrame | None = None) -> str:
    """Folder of the latest churn model. If there is none, it is trained now, on ``frame`` if that was built before."""
    folder = model_folder(spark, root, "churn")
    if _latest_model(spark, folder) is None:
        train_churn_models(frame or churn_frame(spark, root), new_snapshot(folder))
    return _latest_model(spark, folder)


# ---------------------------------------------------------------- runners (spark, root)


def run_churn_labels(spark, root):
    return churn_labels(read_table(spark, root, ORDERS))


def run_class_balance(spark, root):
    from tiffin.ml.prepare import class_balance

    return class_balance(churn_labels(read_table(spark, root, ORDERS)))


def run_train_test_split(spark, root):
    return train_test_split(read_table(spark, root, ORDERS).select("orderid"), "orderid")


def run_stratified_split(spark, root):
    labels = churn_labels(read_table(spark, root, ORDERS)).select("customerid", "churn")
    return stratified_split(labels, "customerid", "churn")


def run_model_frame(spark, root):
    from tiffin.ml.prepare import fill_with_means

    frame = delivery_frame(spark, root)
    label = "deliverytimeminutes"
    feats = numeric_features(frame, label)
    return fill_with_means(frame.where(F.col(label).isNotNull()), feats).select("orderid", F.col(label).cast("double").alias("label"), *feats)


def run_delivery_time_models(spark, root):
    return train_delivery_models(delivery_frame(spark, root), new_snapshot(model_folder(spark, root, "delivery")))


def run_churn_models(spark, root):
    return train_churn_models(churn_frame(spark, root), new_snapshot(model_folder(spark, root, "churn")))


def run_predict_delivery(spark, root):
    frame = delivery_frame(spark, root)
    return predict_delivery(ensure_delivery_model(spark, root, frame), frame)


def run_predict_churn(spark, root):
    frame = churn_frame(spark, root)
    return predict_churn(ensure_churn_model(spark, root, frame), frame)


def run_feature_importance(spark, root):
    with ThreadPool(2) as pool:  # missing models are trained side by side, as boosting leaves most cores idle
        ensure = inheritable_thread_target(spark)(lambda ensure_model: ensure_model(spark, root))
        delivery, churn = pool.map(ensure, (ensure_delivery_model, ensure_churn_model), chunksize=1)
    parts = [feature_importance(delivery, "delivery"), feature_importance(churn, "churn", top=10)]
    parts = [p for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], "task string, feature string, importance double, rank int")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

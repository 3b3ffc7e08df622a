"""Deep random forests. All rows are made up here."""

import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from tiffin.session import shuffles_removed

SETTINGS = {"numTrees": 12, "maxDepth": 9, "minInstancesPerNode": 5, "seed": 42, "labelCol": "y"}


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(3)
    made = [(draw.random(), draw.choice([0.0, 1.0]), float(draw.randrange(7)), 1.0) for _ in range(4000)]
    points = spark.createDataFrame(made, "a double, b double, c double, same double")
    points = points.withColumn("value", F.when(F.col("b") == 1, F.sin(F.col("a") * 12) * 10).otherwise(F.col("c")))
    return VectorAssembler(inputCols=["a", "b", "c", "same"], outputCol="features").transform(points).cache()


def nodes(tree):
    """(is leaf, rows, depth) of every node of an MLlib tree."""
    open_nodes = [(tree._call_java("rootNode"), 0)]
    while open_nodes:
        node, depth = open_nodes.pop()
        leaf = node.subtreeDepth() == 0
        yield leaf, node.impurityStats().rawCount(), depth
        if not leaf:
            open_nodes += [(node.leftChild(), depth + 1), (node.rightChild(), depth + 1)]


def test_overlapping_threads_leave_the_shuffle_setting_as_it_was(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, first, second = spark.conf.get(setting, "false"), shuffles_removed(spark), shuffles_removed(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(setting) == "true"
    second.__exit__(None, None, None)
    assert spark.conf.get(setting, "false") == before

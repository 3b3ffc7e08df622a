"""Raw table catalogue: names, declared schemas and positional reads.

Raw tables arrive as one Parquet dataset per table. ``orders`` is stored as
``food_orders``. Several cleaning rules keep "the first row in stored order",
so readers can attach ``_pos``: the source file and the row's index inside
it, taken from Parquet's own row numbering. It is fixed by the data, not by
how Spark happens to split or schedule the scan, so a rerun after a lost
executor sees the same order.
"""

from __future__ import annotations

import re

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDERS = "food_orders"

# The twelve raw tables, parents before children.
RAW_TABLES = (
    "cities",
    "customers",
    "restaurants",
    "menu",
    "delivery_partners",
    "promotions",
    "food_orders",
    "order_items",
    "payments",
    "customer_feedback",
    "weather",
    "traffic",
)

# Declared raw schemas, as the tables are delivered before any cleaning.
RAW_SCHEMAS = {
    "cities": "cityid bigint, city string, population bigint, region string, averageincome decimal(12,2), state string",
    "customers": (
        "customerid bigint, name string, age string, gender string, phone string, email string, city string, "
        "state string, pincode string, registrationdate date, membership string, totalorders int, "
        "preferredcuisine string"
    ),
    "restaurants": (
        "restaurantid bigint, restaurantname string, cuisine string, city string, area string, openingtime string, "
        "closingtime string, rating decimal(2,1), averagecost decimal(10,2), ownername string, restauranttype string, "
        "latitude decimal(9,6), longitude decimal(9,6)"
    ),
    "menu": (
        "fooditemid bigint, restaurantid bigint, foodname string, category string, price decimal(10,2), "
        "preparationtime smallint, calories smallint, availability string"
    ),
    "delivery_partners": (
        "deliverypartnerid bigint, name string, age smallint, gender string, vehicletype string, joiningdate date, "
        "city string, rating decimal(2,1), completeddeliveries int, averagedeliverytime decimal(6,2)"
    ),
    "promotions": (
        "promotionid bigint, couponcode string, discountpercentage smallint, campaignname string, startdate date, "
        "enddate date"
    ),
    "food_orders": (
        "orderid bigint, customerid bigint, restaurantid bigint, deliverypartnerid bigint, orderdate string, "
        "ordertime string, deliverytimeminutes smallint, foodcost decimal(10,2), deliveryfee decimal(8,2), "
        "discount decimal(8,2), couponcode string, gst decimal(8,2), finalamount decimal(10,2), orderstatus string, "
        "paymentmethod string"
    ),
    "order_items": (
        "orderitemid bigint, orderid bigint, fooditemid bigint, quantity smallint, unitprice decimal(10,2), "
        "totalprice decimal(10,2)"
    ),
    "payments": (
        "paymentid bigint, orderid bigint, paymentmethod string, paymentstatus string, transactionid string, "
        "paymentdate string"
    ),
    "customer_feedback": (
        "feedbackid bigint, orderid bigint, customerrating smallint, deliveryrating smallint, foodrating smallint, "
        "review string, sentiment string"
    ),
    "weather": (
        "weatherid bigint, city string, date date, temperature decimal(5,2), rainfall decimal(6,2), humidity smallint, "
        "weathercondition string"
    ),
    "traffic": "trafficid bigint, city string, date date, time string, trafficlevel string, averagespeed decimal(5,2)",
}

# Error conditions of missing paths, folders without data and damaged files.
UNREADABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "FAILED_READ_FILE")

# Tables whose size does not grow with the data: safe to broadcast.
FIXED_SIZE_TABLES = ("cities", "promotions", "weather")


def standard_name(name: str) -> str:
    """Trim, lower-case, and turn spaces and hyphens into underscores."""
    return re.sub(r"[ \-]", "_", name.strip().lower())


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standard form."""
    return df.toDF(*[standard_name(c) for c in df.columns])


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def with_position(df: DataFrame) -> DataFrame:
    """Attach ``_pos`` (source file, row index) from the Parquet scan."""
    return df.withColumn(
        "_pos",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def read_table(spark: SparkSession, root: str, name: str, *, position: bool = False,
               declared: bool = True, as_stored: bool = False) -> DataFrame:
    """Read one raw table, with standard column names.

    Stored headings are standardised first ('FoodItem ID' is ``fooditem_id``,
    'OrderID' is ``orderid``), then declared columns are cast to their declared
    types. Declared columns that the file lacks are added as NULL and others
    left out, unless ``as_stored`` asks for the file's own columns.
    """
    df = standardize_columns(spark.read.parquet(table_path(root, name)))
    if position:
        df = with_position(df)
    if not declared or name not in RAW_SCHEMAS:
        return df
    types = dict(field.split(" ", 1) for field in RAW_SCHEMAS[name].split(", "))
    present = [c for c in types if c in df.columns] if as_stored else list(types)
    columns = [(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in present]
    others = [c for c in df.columns if c not in types and (as_stored or c == "_pos")]
    return df.select(*columns, *others)


def is_unreadable(spark: SparkSession, error: PySparkException | Py4JJavaError) -> bool:
    """Whether a read failed for its files, missing or damaged, and not for lost executors, memory or the like."""
    if isinstance(error, PySparkException):
        conditions = [error.getCondition()]
    else:
        conditions, cause = [], error.java_exception
        while cause is not None:
            if is_instance_of(spark.sparkContext._gateway, cause, "org.apache.spark.SparkThrowable"):
                conditions.append(cause.getCondition())
            cause = cause.getCause()
    return any((c or "").split(".")[0] in UNREADABLE for c in conditions)


def read_tables(spark: SparkSession, root: str, names=RAW_TABLES, *, position: bool = False) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n, position=position) for n in names}

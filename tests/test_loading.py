"""Loading of tables with unusual files, exact percentages, and keys of refused rows. All rows are made up here."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tiffin.functions.expressions import pct_half_up
from tiffin.plans import quality
from tiffin.sources import csv_files
from tiffin.sources.csv_files import CSV_FORMAT, import_csv_tables, read_csv
from tiffin.sources.tables import RAW_SCHEMAS, read_table


def test_percentages_are_rounded_once(spark):
    rows = spark.createDataFrame([(1608, 15007), (1, 8), (0, 0), (2, 3)], "c long, n long")
    assert [r[0] for r in rows.select(pct_half_up("c", "n")).collect()] == [10.71, 12.5, None, 66.67]


def test_headings_are_standardised_before_types(spark, tmp_path):
    path = os.path.join(tmp_path, "menu.parquet")
    spark.sql("select 7 as FoodItemID, 3 as ` RestaurantID`, 'Soup' as FoodName, 'x' as `Extra Column`").write.parquet(path)
    row = read_table(spark, str(tmp_path), "menu").first()
    assert (row.fooditemid, row.restaurantid, row.foodname, row.price) == (7, 3, "Soup", None)
    status = {r.table_name: r for r in quality.load_raw_tables(spark, str(tmp_path), ["menu", "cities"])[0].collect()}
    assert (status["menu"].status, status["menu"].row_count, status["menu"].column_count) == ("loaded", 1, 4)
    assert status["cities"].status == "skipped"


def test_a_corrupt_file_is_reported(spark, tmp_path):
    os.makedirs(os.path.join(tmp_path, "cities.parquet"))
    with open(os.path.join(tmp_path, "cities.parquet", "part-0.parquet"), "wb") as fh:
        fh.write(b"not a table" * 10)
    assert quality.load_raw_tables(spark, str(tmp_path), ["cities"])[0].first().status == "skipped"


def test_a_failed_job_is_no_missing_table(spark, tmp_path, monkeypatch):
    failing = spark.range(3).where(F.raise_error(F.lit("out of memory, made up here")).isNull())
    monkeypatch.setattr(quality, "read_table", lambda *a, **k: failing)
    monkeypatch.setattr(csv_files, "read_csv", lambda *a: failing)
    for load in (quality.load_raw_tables, csv_files.import_csv_tables):
        with pytest.raises(PySparkException, match="made up here"):
            load(spark, str(tmp_path), ["cities"])


def test_omitted_column_takes_its_default(spark):
    partners = spark.createDataFrame([(1, "A")], "deliverypartnerid long, name string")
    assert quality.load_typed({"delivery_partners": partners})["delivery_partners"].first().completeddeliveries == 0


def test_a_refused_row_takes_no_key(spark, tmp_path):
    pos = F.struct(F.lit("f").alias("file"), F.col("p").alias("row"))
    cities = spark.createDataFrame([(1, None, 0), (1, "Pune", 1), (1, "Delhi", 2)], "cityid long, city string, p long")
    rest = {c: F.lit(None).cast(t) for c, t in (("population", "long"), ("region", "string"), ("averageincome", "decimal(12,2)"), ("state", "string"))}
    raw = {"cities": cities.withColumn("_pos", pos).drop("p").withColumns(rest)}
    out = {(r.status, r.reason): r.rows for r in quality.quarantine(raw, str(tmp_path)).collect()}
    assert out["accepted", None] == 1 and out["rejected", "cityid:duplicate"] == 1


def test_csv_keeps_every_character(spark, tmp_path):
    texts = ["plain", " outer space\t", 'a "quoted" word', "comma, here", "back\\slash \\", "two\nlines", "carriage\rreturn", "\U0001f35b",
             '"', "\\\"", "'", "#x", "NA", "null", "N/A ", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "`City ID` long, City string").coalesce(1)
    rows.write.options(**CSV_FORMAT).csv(str(tmp_path / "cities"))
    back = read_csv(spark, str(tmp_path / "cities"))
    missing = {"NA", "null", ""}
    assert {int(r.city_id): r.city for r in back.collect()} == {i: None if t in missing else t for i, t in enumerate(texts)}
    assert [r.city_id for r in back.orderBy("_pos").collect()] == [str(i) for i in range(len(texts))]


def test_csv_import_counts_columns_and_reports_missing_files(spark, tmp_path):
    weather = "select 1 as WeatherID, 'Pune' as City union all select 2, 'Pune' union all select 2, null"
    spark.sql(weather).write.options(**CSV_FORMAT).csv(str(tmp_path / "weather"))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in import_csv_tables(spark, str(tmp_path), ["weather", "cities"]).collect()}
    assert got["weather", "weatherid"] == (3, 0, 2, None) and got["weather", "city"] == (3, 1, 1, 8)
    assert got["cities", "region"] == (None, None, None, None)


def test_warehouse_refuses_broken_rows_and_their_children(spark, tmp_path):
    def table(name, *rows):
        """Made-up rows: the columns given, all others NULL."""
        kinds = dict(f.split(" ", 1) for f in RAW_SCHEMAS[name].split(", "))
        values = [[str(row[c]) if row.get(c) is not None else None for c in kinds] for row in rows]
        df = spark.createDataFrame([(i, *v) for i, v in enumerate(values)], "p long, " + ", ".join(f"{c} string" for c in kinds))
        pos = F.struct(F.lit("f").alias("file"), F.col("p").alias("row")).alias("_pos")
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in kinds.items()], pos)

    city = {"city": "Pune"}
    tables = {
        "cities": table("cities", {"cityid": 1, "city": "Pune", "population": 0}, {"cityid": 1, "city": "Pune", "population": 5},
                        {"cityid": 2, "city": "Pune", "population": 5}),
        "restaurants": table("restaurants", {"restaurantid": 1, "restaurantname": "a", "openingtime": "9:30", **city},
                             {"restaurantid": 2, "restaurantname": "b", "openingtime": "24:00:00", **city},
                             {"restaurantid": 3, "restaurantname": "c", "city": "Delhi"}),
        "menu": table("menu", {"fooditemid": 1, "restaurantid": 1, "foodname": "x"}, {"fooditemid": 2, "restaurantid": 2, "foodname": "y"}),
    }
    for _ in range(2):
        got = {r.table_name: tuple(r)[1:] for r in quality.load_warehouse(tables, str(tmp_path)).collect()}
        assert got == {"cities": (3, 1, 2), "restaurants": (3, 1, 2), "menu": (2, 1, 1)}


@pytest.mark.parametrize("odd_field", ["plain", '"two\nlines"', '"a ""quoted"" word, and more"', '5" pipe'])
def test_a_large_csv_file_is_split_and_keeps_its_order(spark, tmp_path, odd_field):
    lines = [f"{i},text {i}" for i in range(5000)] + [f"5000,{odd_field}"]
    with open(tmp_path / "rows.csv", "w", newline="") as fh:
        fh.write("Row ID,Some-Text\n" + "\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        table = read_csv(spark, str(tmp_path / "rows.csv"))
        assert (table.select(F.spark_partition_id()).distinct().count() > 1) == (odd_field[0] == "p" or "quoted" in odd_field)
        rows = table.orderBy("_pos").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [int(r.row_id) for r in rows] == list(range(5001))
    expected = odd_field[1:-1].replace('""', '"') if odd_field[0] == '"' else odd_field
    assert (rows[17].some_text, rows[-1].some_text) == ("text 17", expected)

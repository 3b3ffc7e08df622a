"""Profiling and validation of the raw tables.

Every report is computed with one aggregate pass per table (all column
counters in the same ``agg``) and then unpivoted to a long table, instead of
one job per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.expressions import is_hms, iso_day, parse_day, strip_text
from tiffin.operators.cleaning import NUMBER_PATTERN, to_number
from tiffin.plans.cleaning import CLEANERS
from tiffin.session import written
from tiffin.sources.storage import publish, table_folder
from tiffin.sources.tables import ORDERS, RAW_TABLES, is_unreadable, read_table, with_position, RAW_SCHEMAS

# ---------------------------------------------------------------- schema rules

PRIMARY_KEYS = {
    "cities": "cityid", "customers": "customerid", "restaurants": "restaurantid", "menu": "fooditemid",
    "delivery_partners": "deliverypartnerid", "promotions": "promotionid", ORDERS: "orderid",
    "order_items": "orderitemid", "payments": "paymentid", "customer_feedback": "feedbackid",
    "weather": "weatherid", "traffic": "trafficid",
}

UNIQUE = {"cities": ["city"], "promotions": ["couponcode"]}

NOT_NULL = {
    "cities": ["cityid", "city"],
    "customers": ["customerid", "name", "city", "registrationdate"],
    "restaurants": ["restaurantid", "restaurantname", "city"],
    "menu": ["fooditemid", "restaurantid", "foodname"],
    "delivery_partners": ["deliverypartnerid", "name", "city"],
    "promotions": ["promotionid", "couponcode", "startdate", "enddate"],
    ORDERS: ["orderid", "customerid", "restaurantid", "deliverypartnerid", "orderdate", "ordertime", "orderstatus"],
    "order_items": ["orderitemid", "orderid", "fooditemid"],
    "payments": ["paymentid", "orderid"],
    "customer_feedback": ["feedbackid", "orderid"],
    "weather": ["weatherid", "city", "date"],
    "traffic": ["trafficid", "city", "date", "time"],
}


def _between(c, lo, hi):
    return lambda: (F.col(c) >= lo) & (F.col(c) <= hi)


def _at_least(c, lo):
    return lambda: F.col(c) >= lo


# CHECK rules as (column, predicate that must hold). A NULL result passes.
CHECKS = {
    "cities": [("population", lambda: F.col("population") > 0)],
    "customers": [("age", lambda: to_number("age").between(0, 100)), ("totalorders", _at_least("totalorders", 0))],
    "restaurants": [("rating", _between("rating", 1, 5)), ("averagecost", _at_least("averagecost", 0))],
    "menu": [("price", _at_least("price", 0)), ("preparationtime", _at_least("preparationtime", 0))],
    "delivery_partners": [
        ("age", _between("age", 16, 70)), ("rating", _between("rating", 1, 5)),
        ("completeddeliveries", _at_least("completeddeliveries", 0)),
        ("averagedeliverytime", _at_least("averagedeliverytime", 0)),
    ],
    "promotions": [
        ("discountpercentage", _between("discountpercentage", 0, 100)),
        ("enddate", lambda: F.col("enddate") >= F.col("startdate")),
    ],
    ORDERS: [(c, _at_least(c, 0)) for c in ("deliverytimeminutes", "foodcost", "deliveryfee", "discount", "gst", "finalamount")],
    "order_items": [
        ("quantity", lambda: F.col("quantity") > 0), ("unitprice", _at_least("unitprice", 0)),
        ("totalprice", _at_least("totalprice", 0)),
    ],
    "customer_feedback": [(c, _between(c, 1, 5)) for c in ("customerrating", "deliveryrating", "foodrating")],
}

# Declared foreign keys: (child, column, parent, parent column).
LINKS = [
    (ORDERS, "customerid", "customers", "customerid"),
    (ORDERS, "restaurantid", "restaurants", "restaurantid"),
    (ORDERS, "deliverypartnerid", "delivery_partners", "deliverypartnerid"),
    (ORDERS, "couponcode", "promotions", "couponcode"),
    ("order_items", "orderid", ORDERS, "orderid"),
    ("order_items", "fooditemid", "menu", "fooditemid"),
    ("menu", "restaurantid", "restaurants", "restaurantid"),
    ("payments", "orderid", ORDERS, "orderid"),
    ("customer_feedback", "orderid", ORDERS, "orderid"),
    ("customers", "city", "cities", "city"),
    ("restaurants", "city", "cities", "city"),
    ("delivery_partners", "city", "cities", "city"),
    ("weather", "city", "cities", "city"),
    ("traffic", "city", "cities", "city"),
]

SMALL_PARENTS = ("cities", "promotions")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _unpivot_row(agg: DataFrame, items: Sequence[tuple[str, str]], name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row aggregate into one row per (label, column) pair."""
    arr = F.array(*[F.struct(F.lit(label).alias("k"), F.col(c).cast("bigint").alias("v")) for label, c in items])
    return agg.select(F.explode(arr).alias("_kv")).select(F.col("_kv.k").alias(name_col), F.col("_kv.v").alias(value_col))


# ---------------------------------------------------------------- loading


def load_raw_tables(spark: SparkSession, root: str, names: Sequence[str] = RAW_TABLES):
    """Read each table with its declared schema and standard names.

    Returns ``(status, tables)``: a status row per expected name, and the
    tables that loaded. A missing or unreadable table is reported as
    'skipped', never fatal. Any other failure is raised, so no sound table goes missing.
    """
    tables, rows = {}, []
    for name in names:
        try:
            df = read_table(spark, root, name, as_stored=True)
            rows.append((name, "loaded", df.count(), len(df.columns)))
            tables[name] = df
        except (PySparkException, Py4JJavaError) as error:
            if not is_unreadable(spark, error):
                raise
            rows.append((name, "skipped", None, None))
    return spark.createDataFrame(rows, "table_name string, status string, row_count bigint, column_count int"), tables


def load_and_profile(spark: SparkSession, root: str, names: Sequence[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """The load step followed by the quality report, integrity checks and summary."""
    status, tables = load_raw_tables(spark, root, names)
    out = {"load_status": status, "quality_report": quality_report(tables), "dataset_summary": dataset_summary(tables)}
    if all(t in tables for t in ("customers", ORDERS, "restaurants", "payments")):
        out["integrity_checks"] = integrity_checks(tables)
    return out


# ---------------------------------------------------------------- reports


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, columns, NULL cells and fully repeated rows."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k")).agg(F.sum(F.col("_k") - 1).alias("_dup"))
        nulls = counts.select(
            "_rows",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])).alias("_c"),
        )
        parts.append(
            nulls.crossJoin(distinct).select(
                F.lit(name).alias("table_name"), F.col("_c.column_name").alias("column_name"),
                F.col("_rows").alias("row_count"), F.lit(len(cols)).alias("column_count"),
                F.col("_c.null_count").cast("bigint").alias("null_count"),
                F.coalesce(F.col("_dup"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
            )
        )
    return _union(parts)


def dataset_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: rows, columns and percent of NULL cells."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        nulls = sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), nulls.alias("_nulls")).select(
                F.lit(name).alias("table_name"), "rows", F.lit(len(cols)).alias("columns"),
                F.coalesce(F.try_divide(F.col("_nulls") * 100.0, F.col("rows") * len(cols)), F.lit(0.0)).alias("missing_pct"),
            )
        )
    return _union(parts)


def _sketch_input(df: DataFrame, c: str) -> F.Column:
    """HLL sketches take integers, text or bytes: widen integers, and write
    other values as their exact text, which keeps distinct values distinct."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, T.IntegralType):
        return F.col(c).cast("bigint")
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.col(c)
    return F.col(c).cast("string")


def column_profile(df: DataFrame, approximate: bool = False, lg_k: int = 14) -> DataFrame:
    """Per column: type, non-NULL count, NULL percent and distinct non-NULL values.

    Exact distinct counts need every value of a column shuffled; with
    ``approximate`` each partition builds a small mergeable HyperLogLog sketch
    (2^lg_k buckets, about 0.8% standard error at the default) instead.
    """
    cols = df.columns
    if approximate:
        def distinct(c):
            return F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_k))
    else:
        def distinct(c):
            return F.count_distinct(c)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"_nn{i}"), distinct(c).alias(f"_d{i}")]
    row = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    items = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                F.col(f"_nn{i}").alias("nn"), F.col(f"_d{i}").alias("d"),
            )
            for i, c in enumerate(cols)
        ]
    )
    dname = "approx_distinct" if approximate else "distinct_count"
    return (
        row.select("_rows", F.explode(items).alias("_c"))
        .select(
            F.col("_c.pos").alias("_order"), F.col("_c.column_name").alias("column_name"),
            F.col("_c.data_type").alias("data_type"), F.col("_c.nn").cast("bigint").alias("non_null_count"),
            F.coalesce(F.try_divide((F.col("_rows") - F.col("_c.nn")) * 100.0, F.col("_rows")), F.lit(0.0)).alias("null_pct"),
            F.col("_c.d").cast("bigint").alias(dname),
        )
        .orderBy("_order")
        .drop("_order")
    )


def _surplus_ids(c: str) -> F.Column:
    """Rows minus distinct values, NULL counting as a value."""
    return F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(c)))


def integrity_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Eleven named counters over customers, orders, restaurants and payments."""
    c, o, r, p = tables["customers"], tables[ORDERS], tables["restaurants"], tables["payments"]
    parts = [
        (c, [("customers_null_age", F.count_if(F.col("age").isNull())),
             ("customers_null_email", F.count_if(F.col("email").isNull())),
             ("customers_null_phone", F.count_if(F.col("phone").isNull())),
             ("customers_duplicate_ids", _surplus_ids("customerid"))]),
        (o, [("orders_null_delivery_time", F.count_if(F.col("deliverytimeminutes").isNull())),
             ("orders_negative_foodcost", F.count_if(F.col("foodcost") < 0)),
             ("orders_duplicate_ids", _surplus_ids("orderid"))]),
        (r, [("restaurants_null_rating", F.count_if(F.col("rating").isNull())),
             ("restaurants_duplicate_ids", _surplus_ids("restaurantid"))]),
        (p, [("payments_failed", F.count_if(F.col("paymentstatus") == "Failed")),
             ("payments_duplicate_ids", _surplus_ids("paymentid"))]),
    ]
    frames = []
    for df, checks in parts:
        agg = df.agg(*[expr.alias(f"_k{i}") for i, (_, expr) in enumerate(checks)])
        frames.append(_unpivot_row(agg, [(name, f"_k{i}") for i, (name, _) in enumerate(checks)], "check_name", "violations"))
    return _union(frames)


def orphan_counts(tables: Mapping[str, DataFrame], links=LINKS) -> DataFrame:
    """Child rows whose non-NULL key matches no parent value, per declared link."""
    frames = []
    for child, ccol, parent, pcol in links:
        if child not in tables or parent not in tables:
            continue
        keys = tables[parent].select(F.col(pcol).alias("_pk"))
        if parent in SMALL_PARENTS:
            keys = F.broadcast(keys)
        orphans = (
            tables[child].select(F.col(ccol).alias("_fk")).where(F.col("_fk").isNotNull())
            .join(keys, F.col("_fk") == F.col("_pk"), "left_anti")
            .agg(F.count(F.lit(1)).alias("orphan_rows"))
        )
        rows = tables[child].agg(F.count(F.lit(1)).alias("child_rows"))
        frames.append(
            rows.crossJoin(orphans).select(
                F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("link"), "child_rows", "orphan_rows"
            )
        )
    return _union(frames)


# Text columns that should hold another type: (table, column, declared type, converts?).
TYPED_TEXT = [
    ("customers", "age", "smallint",
     lambda c: strip_text(c).rlike(NUMBER_PATTERN) & (to_number(c) == F.floor(to_number(c))) & to_number(c).between(-32768, 32767)),
    (ORDERS, "orderdate", "date", lambda c: iso_day(c).isNotNull()),
    ("payments", "paymentdate", "date", lambda c: iso_day(c).isNotNull()),
    (ORDERS, "ordertime", "time", is_hms),
    ("restaurants", "openingtime", "time", is_hms),
    ("restaurants", "closingtime", "time", is_hms),
]


def type_mismatches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL values that do not convert to the declared type, per checked column."""
    frames = []
    for table, column, expected, converts in TYPED_TEXT:
        df = tables[table]
        c = F.col(column)
        actual = df.schema[column].dataType.simpleString()
        frames.append(
            df.agg(F.count_if(c.isNotNull() & ~F.coalesce(converts(c), F.lit(False))).alias("failed_values")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(actual).alias("actual_type"),
                F.lit(expected).alias("expected_type"), F.col("failed_values").cast("bigint"),
            )
        )
    return _union(frames)


def _rules(name: str, df: DataFrame) -> list[tuple[str, F.Column]]:
    """(rule name, violating-row counter) for one table."""
    out = []
    pk = PRIMARY_KEYS.get(name)
    if pk:
        out.append((f"{name}.{pk}:pk", F.count(F.lit(1)) - F.count_distinct(F.col(pk))))
    for u in UNIQUE.get(name, []):
        out.append((f"{name}.{u}:unique", F.count(F.lit(1)) - F.count_distinct(F.col(u))))
    for c in NOT_NULL.get(name, []):
        out.append((f"{name}.{c}:not_null", F.count_if(F.col(c).isNull())))
    for c, rule in CHECKS.get(name, []):
        out.append((f"{name}.{c}:check", F.count_if(~F.coalesce(rule(), F.lit(True)))))
    return out


CONSTRAINED = ("cities", "customers", "restaurants", "menu", "delivery_partners", "promotions", ORDERS,
               "order_items", "payments", "customer_feedback")


def constraint_violations(tables: Mapping[str, DataFrame], names: Sequence[str] = CONSTRAINED) -> DataFrame:
    """Rows breaking each primary-key, unique, not-null and check rule."""
    frames = []
    for name in names:
        rules = _rules(name, tables[name])
        agg = tables[name].agg(*[expr.alias(f"_r{i}") for i, (_, expr) in enumerate(rules)])
        frames.append(_unpivot_row(agg, [(r, f"_r{i}") for i, (r, _) in enumerate(rules)], "rule", "violations"))
    return _union(frames)


# ---------------------------------------------------------------- quarantine


def _row_reasons(name: str, df: DataFrame) -> list[F.Column]:
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c}:not_null")) for c in NOT_NULL.get(name, [])]
    reasons += [F.when(~F.coalesce(rule(), F.lit(True)), F.lit(f"{c}:check")) for c, rule in CHECKS.get(name, [])]
    return reasons


def _with_reasons(name: str, rows: DataFrame, orphans: Mapping[str, DataFrame], rules: Sequence[F.Column]) -> DataFrame:
    """Add ``reasons``: why each row is refused, apart from keys that are taken. ``orphans`` holds the parentless keys per column."""
    reasons = _row_reasons(name, rows) + list(rules)
    for column, keys in orphans.items():
        rows = rows.join(keys.withColumnRenamed(column, f"_orphan_{column}"), F.col(column) == F.col(f"_orphan_{column}"), "left")
        reasons.append(F.when(F.col(f"_orphan_{column}").isNotNull(), F.lit(f"{column}:fk")))
    return rows.withColumn("reasons", F.filter(F.array(*reasons), lambda x: x.isNotNull()))


def _key_holders(valid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``_pos`` and ``keys`` of the rows that take their keys when rows are loaded in stored order.

    A row is refused if one of its keys is taken, and then takes none itself. In
    each round the rows that come first for all of their keys take them, and rows
    that share a key with those are out. One key needs one round; only tables of
    a fixed size have more.
    """
    if len(keys) == 1:
        return valid.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(F.min("_pos").alias("_pos"))
    rest, holders = written(valid.select("_pos", *keys), "keyed-rows"), []
    while not rest.isEmpty():
        first = rest
        for key in keys:
            lead = rest.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("_pos").alias("_lead"))
            first = first.join(lead, key, "left").where(F.col("_lead").isNull() | (F.col("_lead") == F.col("_pos"))).drop("_lead")
        first = written(first.select("_pos", *keys), "key-holders")
        holders.append(first)
        for key in keys:
            rest = rest.join(first.select(key), key, "left_anti")
        # Rows without any key never leave by a match.
        rest = written(rest.join(first.select("_pos"), "_pos", "left_anti").select("_pos", *keys), "keyed-rows")
    return _union(holders) if holders else rest


def split_valid(raw: Mapping[str, DataFrame], out_dir: str,
                rules: Mapping[str, Sequence[F.Column]] | None = None) -> dict[str, DataFrame]:
    """Mark every row as accepted or rejected, parents first, and publish each
    table under ``out_dir`` with the columns ``status`` and ``reasons``.

    A row is rejected for a NULL in a NOT NULL column, a failed check, a key
    already taken by an earlier valid row (primary key or unique column), or
    a foreign key that matches no accepted parent, so rejections cascade.
    ``rules`` adds more reasons per table: columns that are NULL for good rows.
    Tables are written and read back before their children use them, which
    also keeps each child's plan short. Rows are only looked up in the keys that
    lack a parent or repeat. These are few as a rule, so whole rows need not be
    shuffled. Inputs need ``_pos``.
    """
    out: dict[str, DataFrame] = {}
    for name in [n for n in RAW_TABLES if n in raw]:
        cols = [c for c in raw[name].columns if c != "_pos"]
        orphans = {}
        for child, ccol, parent, pcol in LINKS:
            if child != name or parent not in out:
                continue
            keys = accepted_rows(out[parent]).select(F.col(pcol).alias(ccol))
            if parent in SMALL_PARENTS:
                keys = F.broadcast(keys)
            orphans[ccol] = written(raw[name].select(ccol).where(F.col(ccol).isNotNull()).distinct().join(keys, ccol, "left_anti"), "orphan-keys")
        df = _with_reasons(name, raw[name], orphans, (rules or {}).get(name, []))
        # A key is taken by the first row that is valid otherwise, not by one that was refused itself.
        keys = [PRIMARY_KEYS[name]] + UNIQUE.get(name, [])
        rivals = raw[name]
        if len(keys) == 1:
            repeated = written(raw[name].groupBy(*keys).count().where("count > 1").select(*keys), "repeated-keys")
            rivals = rivals.join(repeated, keys, "left_semi")
        valid = _with_reasons(name, rivals, orphans, (rules or {}).get(name, [])).where(F.size("reasons") == 0)
        holders = written(_key_holders(valid, keys), "key-holders")
        for key in keys:
            first = holders.where(F.col(key).isNotNull()).select(key, F.col("_pos").alias("_first"))
            taken = F.when(F.col("_pos") > F.col("_first"), F.array(F.lit(f"{key}:duplicate"))).otherwise(F.array().cast("array<string>"))
            df = df.join(first, key, "left").withColumn("reasons", F.concat("reasons", taken)).drop("_first")
        status = F.when(F.size("reasons") == 0, "accepted").otherwise("rejected")
        out[name] = publish(df.select(*cols, "reasons", status.alias("status")), f"{out_dir}/{name}", partition_by="status")
    return out


def accepted_rows(marked: DataFrame) -> DataFrame:
    """Good rows of a table written by ``split_valid``; a scan reads no others."""
    return marked.where(F.col("status") == "accepted").drop("status", "reasons")


def quarantine(raw: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Split every table by ``split_valid`` and count rows: (table_name, status, reason, rows)."""
    counts = []
    for name, marked in split_valid(raw, out_dir).items():
        each = marked.select("status", F.explode_outer("reasons").alias("reason"))
        found = each.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("rows"))
        # A table without accepted rows still says so.
        listed = found.sparkSession.range(1).select(F.lit("accepted").alias("status"), F.lit(None).cast("string").alias("reason"),
                                                    F.lit(0).cast("bigint").alias("rows"))
        counts.append(found.unionByName(listed).groupBy("status", "reason").agg(F.sum("rows").alias("rows")).select(
            F.lit(name).alias("table_name"), "status", "reason", "rows"))
    return _union(counts)


# ---------------------------------------------------------------- warehouse

# A time of day: one or two digits for the hour, seconds optional.
TIME_OF_DAY = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"
TIMES = {"restaurants": ("openingtime", "closingtime"), ORDERS: ("ordertime",), "traffic": ("time",)}


def load_warehouse(cleaned: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Load cleaned tables into typed, keyed and linked tables under ``out_dir``.

    Ages become whole numbers and ratings have one decimal. Rows that break a
    rule stay beside the loaded ones with their reasons. Inputs need ``_pos``.
    Returns (table_name, rows_in, rows_loaded, rows_refused).
    """
    typed = dict(cleaned)
    for name, column, kind, digits in (("customers", "age", "smallint", 0), ("restaurants", "rating", "decimal(3,1)", 1),
                                       ("delivery_partners", "rating", "decimal(3,1)", 1)):
        if name in typed:
            typed[name] = typed[name].withColumn(column, F.round(column, digits).try_cast(kind))
    rules = {name: [F.when(~F.col(c).rlike(TIME_OF_DAY), F.lit(f"{c}:time")) for c in columns] for name, columns in TIMES.items()}
    loaded = F.count_if(F.col("status") == "accepted")
    return _union([
        marked.agg(F.count(F.lit(1)).alias("rows_in"), loaded.alias("rows_loaded")).select(
            F.lit(name).alias("table_name"), "rows_in", "rows_loaded", (F.col("rows_in") - F.col("rows_loaded")).alias("rows_refused"))
        for name, marked in split_valid(typed, out_dir, rules).items()])


# ---------------------------------------------------------------- typed load

# Declared column types of the constrained schema where they differ from the raw text.
TYPED_COLUMNS = {
    "customers": {"age": "smallint"},
    ORDERS: {"orderdate": "date"},
    "payments": {"paymentdate": "date"},
}
# Columns that take 0 when the input omits them (not when a value is NULL).
OMITTED_DEFAULTS = {
    "customers": {"totalorders": ("int", 0)},
    "delivery_partners": {"completeddeliveries": ("int", 0)},
    ORDERS: {"discount": ("decimal(8,2)", 0), "gst": ("decimal(8,2)", 0)},
}


def load_typed(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Cast each table to its declared types; integers are rounded from their
    numeric value first ('29.0' loads as 29), dates must be ``yyyy-MM-dd``,
    and omitted defaulted columns are added with their default."""
    out = {}
    for name, df in tables.items():
        declared = [f.split()[0] for f in RAW_SCHEMAS[name].split(", ")]
        for col, (dtype, default) in OMITTED_DEFAULTS.get(name, {}).items():
            if col not in df.columns:
                df = df.withColumn(col, F.lit(default).cast(dtype))
        exprs = []
        for c in [c for c in declared if c in df.columns]:
            if c in TYPED_COLUMNS.get(name, {}):
                exprs.extend(_typed_exprs(name, [c]))
            else:
                exprs.append(F.col(c))
        out[name] = df.select(*exprs)
    return out


def typed_load_report(raw: Mapping[str, DataFrame], typed: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns, and raw values the cast turned into NULL."""
    frames = []
    for name, t in typed.items():
        changed = [c for c in TYPED_COLUMNS.get(name, {}) if c in raw[name].columns]
        if changed:
            pairs = raw[name].select(
                *[F.col(c).alias(f"_raw_{c}") for c in changed], *[e for e in _typed_exprs(name, changed)]
            )
            lost = sum((F.count_if(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()) for c in changed), F.lit(0))
            agg = pairs.agg(F.count(F.lit(1)).alias("rows"), lost.alias("values_nulled"))
        else:
            agg = raw[name].agg(F.count(F.lit(1)).alias("rows"), F.lit(0).alias("values_nulled"))
        frames.append(agg.select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(t.columns)).alias("columns"),
            F.col("values_nulled").cast("bigint"),
        ))
    return _union(frames)


def _typed_exprs(name: str, cols: Sequence[str]) -> list[F.Column]:
    out = []
    for c in cols:
        target = TYPED_COLUMNS[name][c]
        out.append((iso_day(c) if target == "date" else F.round(to_number(c)).try_cast(target)).alias(c))
    return out


# ---------------------------------------------------------------- runners (spark, root)


def _tables(spark, root, names=RAW_TABLES, position=False):
    return {n: read_table(spark, root, n, position=position) for n in names}


def run_load_raw_tables(spark, root):
    """Load status per table. The reports that follow the load are published beside it."""
    reports = load_and_profile(spark, root)
    return [publish(report, table_folder(spark, root, f"load/{name}")) for name, report in reports.items()][0]


def run_quality_report(spark, root):
    return quality_report(_tables(spark, root))


def run_dataset_summary(spark, root):
    return dataset_summary(_tables(spark, root))


def run_column_profile(spark, root):
    return column_profile(read_table(spark, root, ORDERS))


def run_approx_column_profile(spark, root):
    return column_profile(read_table(spark, root, "order_items"), approximate=True)


def run_integrity_checks(spark, root):
    return integrity_checks(_tables(spark, root, ("customers", ORDERS, "restaurants", "payments")))


def run_orphan_counts(spark, root):
    return orphan_counts(_tables(spark, root))


def run_type_mismatches(spark, root):
    return type_mismatches(_tables(spark, root, ("customers", ORDERS, "payments", "restaurants")))


def run_constraint_violations(spark, root):
    return constraint_violations(_tables(spark, root, CONSTRAINED))


def run_quarantine_split(spark, root, out_dir: str | None = None):
    return quarantine(_tables(spark, root, position=True), out_dir or table_folder(spark, root, "quarantine"))


def run_load_cleaned_warehouse(spark, root, out_dir: str | None = None):
    """Clean the twelve tables and load them; a second run replaces the first one's tables."""
    folder = out_dir or table_folder(spark, root, "warehouse")
    raw = _tables(spark, root, position=True)
    # Cleaned tables hold each key once, so any position serves them; the others keep their stored order.
    cleaned = {n: with_position(publish(CLEANERS[n](df), f"{folder}/cleaned/{n}")) if n in CLEANERS else df for n, df in raw.items()}
    return load_warehouse(cleaned, f"{folder}/loaded")


def run_load_typed_tables(spark, root):
    raw = {name: read_table(spark, root, name, as_stored=True) for name in RAW_TABLES}
    typed = {name: publish(df, table_folder(spark, root, f"typed/{name}")) for name, df in load_typed(raw).items()}
    return typed_load_report(raw, typed)

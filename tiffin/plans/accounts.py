"""People behind customer accounts.

One person may have signed up several times, with a typo in the name, a new
phone or a new email. Records are compared only where they share a phone or an
email, and of all records with one name and one contact just one is compared.
Where very many names share a contact, such as a company's switchboard, names
meet only if they have a spelling in common after two letters are left out of
each, which all names within two edits do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.expressions import strip_text
from tiffin.operators.components import connected_components
from tiffin.session import Scratch, written
from tiffin.sources.tables import read_table

MAX_EDITS = 2
# More names than this at one contact are no longer all compared with each other.
CROWD = 64


def contact_phone(phone) -> Column:
    """The last ten digits; NULL with fewer."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))


def folded(text) -> Column:
    """Without case and outer white space."""
    return strip_text(F.lower(text))


def shortened(name: Column) -> Column:
    """All distinct spellings of ``name`` with up to two characters left out."""
    without = lambda s: F.when(F.length(s) > 0, F.transform(F.sequence(F.lit(1), F.length(s)), lambda i: F.concat(
        F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))).otherwise(F.array(s))
    once = F.array_distinct(without(name))
    return F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, without))))


def same_people(records: DataFrame, crowd: int = CROWD) -> DataFrame:
    """One row per customer id in ``records`` with ``person_id``, its person's smallest id, and ``accounts``.

    Records belong together if they share the id, or if their names are at most
    two edits apart and their phones or emails are equal; and so do all that
    are linked through others. NULL names, short phones and blank emails match nothing.
    """
    spark = records.sparkSession
    email = folded(F.col("email"))
    contacts = F.array(F.concat(F.lit("phone "), contact_phone(F.col("phone"))), F.concat(F.lit("email "), F.when(email != "", email)))
    with Scratch(spark, "accounts") as scratch:
        # Copies and records that differ in other columns only are one row from here on.
        reached = scratch.keep(records.select("customerid", folded(F.col("name")).alias("name"), F.explode(contacts).alias("contact"))
                               .where("name is not null and contact is not null").distinct())
        named = reached.groupBy("contact", "name").agg(F.min("customerid").alias("id"))
        crowded = named.groupBy("contact").agg(F.count(F.lit(1)).alias("names")).where("names > 1")
        named = scratch.keep(named.join(crowded, "contact"))

        few = named.where(F.col("names") <= crowd)
        many = named.where(F.col("names") > crowd).withColumn("spelling", F.explode(shortened(F.col("name"))))
        alike = (F.col("x.name") < F.col("y.name")) & (F.levenshtein(F.col("x.name"), F.col("y.name"), MAX_EDITS) >= 0)
        pair = [F.col("x.id").alias("a"), F.col("y.id").alias("b")]
        near = few.alias("x").join(few.alias("y"), (F.col("x.contact") == F.col("y.contact")) & alike).select(*pair).unionByName(
            many.alias("x").join(many.alias("y"), (F.col("x.contact") == F.col("y.contact")) & (F.col("x.spelling") == F.col("y.spelling")) & alike)
            .select(*pair))
        same = reached.join(reached.groupBy("contact", "name").agg(F.min("customerid").alias("b")), ["contact", "name"]).select(
            F.col("customerid").alias("a"), "b")
        people = connected_components(same.unionByName(near), scratch).withColumnsRenamed({"node": "customerid", "component": "person_id"})
        everyone = records.select("customerid").distinct().join(people, "customerid", "left").select(
            "customerid", F.coalesce("person_id", "customerid").alias("person_id"))
        everyone = written(everyone, "people")
    return everyone.join(everyone.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts")), "person_id").select(
        "customerid", "person_id", "accounts")


def run_merge_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """People among the stored customers and later sign-ups."""
    columns = ["customerid", "name", "phone", "email"]
    return same_people(read_table(spark, root, "customers").select(*columns).unionByName(
        read_table(spark, root, "customer_signups").select(*columns)))

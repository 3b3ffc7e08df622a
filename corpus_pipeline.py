"""From raw documents to a tokenised training mix, one stage after another.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; ``root`` is
the folder with the corpus tables. All but the last return the columns of
``documents``. Between stages the rows are written and read back, so every
stage can be rerun alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.common import read, stored
from tiffin.llm.line_dedup import without_common_lines
from tiffin.llm.mixing import mixed_documents
from tiffin.llm.ngram_join import first_of_each_group
from tiffin.llm.pieces import default_model, encode_texts, load_vocabulary
from tiffin.llm.quality_rules import good_documents


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or do not look like prose of their language."""
    return good_documents(docs)


def cut_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that ten or more documents share out of the texts."""
    return without_common_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies (four fifths of their five-word n-grams in common)."""
    return first_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop or repeat documents so that every source has its share of the words."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text in the mix."""
    return encode_texts(docs, load_vocabulary(default_model())).select(
        "row.doc_id", "row.lang", "row.source", F.coalesce(F.size("ids"), F.lit(0)).alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", cut_common_lines),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)

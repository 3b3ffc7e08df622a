"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Two sets that are alike enough must share one of their first few members, in
any order common to all sets. With rare n-grams first, those prefixes hardly
meet by chance. Candidates from the prefixes pass a length filter (sizes too
different), a positional filter (too few members left after the shared one)
and a suffix filter (the sets, cut into parts by hash, have parts of too
different size), and each remaining pair is verified once on the whole texts.

Copies are folded into one set first. In a large group of near copies not all
pairs are formed either: every prefix n-gram has one pivot, all others are
compared with it, and what links to it is one group. Only pairs from different
groups are then looked at. That loses no link between groups, and within a
group none is needed to know who belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.common import broadcast_if_small, read, stored, unused_name
from tiffin.operators.components import connected_components
from tiffin.session import Scratch, shuffles_removed

# Counters for the frequency of n-grams: they fix the order, not the result, and are sent to every task (16 MB).
COUNTER_BITS = 22
COUNTER_CHUNKS = 64
SUFFIX_PARTS = 64
REMEMBERED_WORDS = 200_000


class Grams(dict):
    """Sets of word n-grams as sorted 64-bit hashes; remembers the hashes of words."""

    def __init__(self, n: int):
        super().__init__()
        self.n = n

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        """Distinct n-grams; a shorter text is one n-gram, one without words none."""
        words = (text or b"").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(self.n, len(words))
        runs = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            runs = (runs ^ hashes[k:len(words) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            runs ^= runs >> np.uint64(32)
        return np.unique(runs)


def _count_slots(n: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, total = Grams(n), np.zeros(1 << COUNTER_BITS, np.int32)
        for batch in batches:
            # Text by text: the n-grams of a whole batch take many times its size.
            for text in batch["text"]:
                np.add.at(total, (grams.of(text.as_py()) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        parts = total.reshape(COUNTER_CHUNKS, -1)
        yield pa.record_batch({"chunk": pa.array(range(COUNTER_CHUNKS), pa.int32()), "counts": [p.tobytes() for p in parts]})

    return count


def _add_counts(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1 << COUNTER_BITS) // COUNTER_CHUNKS, np.int64)
    for batch in batches:
        for counts in batch["counts"]:
            total += np.frombuffer(counts.as_py(), np.int32)
    yield pa.record_batch({"chunk": pa.array([key[0].as_py()], pa.int32()), "counts": [np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()]})


def gram_counts(texts: DataFrame, n: int) -> np.ndarray:
    """How many texts the n-grams of each counter are in, over all texts.

    A task hands on all its counters, so there are as many tasks as can run, not as many as the texts have parts.
    """
    spark = texts.sparkSession
    chunks = texts.select("text").coalesce(2 * spark.sparkContext.defaultParallelism).mapInArrow(_count_slots(n), "chunk int, counts binary")
    with shuffles_removed(spark):
        total = chunks.groupBy("chunk").applyInArrow(_add_counts, "chunk int, counts binary").collect()
    out = np.zeros((COUNTER_CHUNKS, (1 << COUNTER_BITS) // COUNTER_CHUNKS), np.int32)
    for row in total:
        out[row["chunk"]] = np.frombuffer(row["counts"], np.int32)
    return out.reshape(-1)


def _describe_sets(n: int, percent: int, counts):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size, identity, prefix and part sizes of every text's set."""
        grams = Grams(n)
        for batch in batches:
            sizes, marks, prefixes, parts = [], [], [], []
            for text in batch["text"]:
                own = grams.of(text.as_py())
                length = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                order = np.lexsort((own, counts.value[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]))
                sizes.append(len(own))
                marks.append(xxhash.xxh3_128_digest(own.tobytes()))
                prefixes.append(own[order[:length]].view(np.int64))
                parts.append(np.bincount((own & np.uint64(SUFFIX_PARTS - 1)).astype(np.int64), minlength=SUFFIX_PARTS).astype(np.int32))
            yield pa.record_batch({
                "id": batch["id"], "n": pa.array(sizes, pa.int64()), "mark": pa.array(marks, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())), "parts": pa.array(parts, pa.list_(pa.int32())),
            })

    return describe


def _enough(shared: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether ``shared`` common members make sets of these sizes alike enough."""
    return shared * (100 + percent) >= percent * (n_a + n_b)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filter for two sets that share the prefix member at their ``pos``."""
    col = lambda side, name: F.col(f"{side}.{name}")
    left = F.least(col(a, "n") - col(a, "pos"), col(b, "n") - col(b, "pos"))
    return _enough(F.least(col(a, "n"), col(b, "n")), col(a, "n"), col(b, "n"), percent) & _enough(left, col(a, "n"), col(b, "n"), percent)


def _verify(n: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams(n)
        for batch in batches:
            linked = []
            last, other = None, np.empty(0, np.uint64)
            for a, b in zip(batch["text_a"], batch["text_b"]):
                b = b.as_py()
                if b != last:
                    last, other = b, grams.of(b)
                own = grams.of(a.as_py())
                shared = len(np.intersect1d(own, other, assume_unique=True))
                linked.append(shared * 100 >= percent * (len(own) + len(other) - shared))
            yield pa.record_batch({"a": batch["a"], "b": batch["b"]}).filter(pa.array(linked, pa.bool_()))

    return verify


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, n: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs (``a``, ``b``) that pass the suffix filter and are alike in their whole texts."""
    side = lambda s: sets.select(F.col("id").alias(s), F.struct("n", "parts").alias(f"set_{s}"))
    apart = F.aggregate(F.zip_with("set_a.parts", "set_b.parts", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    total = F.col("set_a.n") + F.col("set_b.n")
    close = scratch.keep(pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(
        _enough((total - apart) / 2, F.col("set_a.n"), F.col("set_b.n"), percent)).select("a", "b").distinct())
    # Only texts that are part of a pair are shuffled.
    needed = broadcast_if_small(scratch.keep(close.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
    held = texts.join(needed, "id", "left_semi")
    text = lambda s: held.select(F.col("id").alias(s), F.col("text").alias(f"text_{s}"))
    both = close.join(text("a"), "a").join(text("b"), "b")
    id_type = sets.schema["id"].dataType.simpleString()
    return scratch.keep(both.select("a", "b", "text_a", "text_b").mapInArrow(_verify(n, percent), f"a {id_type}, b {id_type}"))


def similar_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                   percent: int = 80) -> DataFrame:
    """Group documents that are linked by near-equal sets of word n-grams.

    Two documents link when their sets have ``percent`` of their union in
    common. Returns per row of ``docs`` the id, ``n_grams`` (size of its set)
    and ``component``, the smallest id reachable by links. Texts with fewer
    than ``n`` words are one n-gram; NULL and empty texts have no set and link
    with nothing. Rows that share an id are one document. Rows without an id
    take part in no link and have no component. Other columns are not looked at.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    counts = spark.sparkContext.broadcast(gram_counts(texts, n))
    id_type = docs.schema[id_col].dataType.simpleString()
    with Scratch(spark, "near-duplicates") as scratch:
        every = scratch.keep(texts.mapInArrow(
            _describe_sets(n, percent, counts), f"id {id_type}, n long, mark binary, prefix array<long>, parts array<int>"))
        # Equal sets are one node, named by their smallest id.
        first_set = F.min_by(F.struct("n", "prefix", "parts"), "id").alias("s")
        sets = scratch.keep(every.where("n > 0 and id is not null").groupBy("mark").agg(F.min("id").alias("id"), first_set)
                            .select("mark", "id", "s.*"))
        sizes = scratch.keep(every.select("id", "n", "mark"))
        scratch.remove(every)
        postings = sets.select("id", "n", F.posexplode("prefix").alias("pos", "gram"))
        # Most n-grams of a prefix are in no other: they are dropped before postings meet.
        pivots = scratch.keep(postings.groupBy("gram").agg(
            F.min(F.struct("pos", "id", "n")).alias("pivot"), F.count(F.lit(1)).alias("df")).where("df > 1").drop("df"))
        shared = scratch.keep(postings.join(broadcast_if_small(pivots.select("gram")), "gram", "left_semi").join(pivots, "gram"))
        scratch.remove(pivots)

        around = shared.select(F.struct("id", "n", "pos").alias("m"), F.col("pivot").alias("p")).where(
            (F.col("m.id") != F.col("p.id")) & _may_link("m", "p", percent))
        first = _links(around.select(F.col("m.id").alias("a"), F.col("p.id").alias("b")), sets, texts, n, percent, scratch)
        groups = scratch.keep(connected_components(first, scratch))

        group_of = groups.select(F.col("node").alias("id"), "component")
        grouped = shared.join(group_of, "id", "left").join(
            group_of.select(F.col("id").alias("pivot_id"), F.col("component").alias("pivot_group")), F.col("pivot.id") == F.col("pivot_id"), "left"
        ).select("gram", "id", "n", "pos", F.coalesce("component", "id").alias("g"), F.coalesce("pivot_group", "pivot.id").alias("pivot_group"))
        grouped = scratch.keep(grouped)
        scratch.remove(shared)
        outside = grouped.where("g != pivot_group")
        rest = outside.alias("x").join(grouped.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.g") != F.col("y.g"))
                                       & ((F.col("x.id") < F.col("y.id")) | (F.col("y.g") == F.col("y.pivot_group"))) & _may_link("x", "y", percent))
        pairs = rest.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))
        second = _links(pairs, sets, texts, n, percent, scratch)

        component = connected_components(first.unionByName(second), scratch).select(F.col("node").alias("top"), "component")
        named = sizes.join(sets.select("mark", F.col("id").alias("top")), "mark", "left").join(component, "top", "left")
        own = F.when(F.col("n") > 0, F.coalesce("component", "top")).otherwise(F.col("id"))
        return stored(named.select(F.col("id").alias(id_col), F.col("n").alias("n_grams"), F.when(F.col("id").isNotNull(), own).alias("component")),
                      "near-duplicate-groups")


def first_of_each_group(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Rows of ``docs`` without near duplicates: of each group the row with the smallest id stays.

    Where rows share an id, every row is grouped by its own text, and of a row
    repeated in full one stays. Rows without an id and empty texts stay.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    ids = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count()
    if ids.where("count > 1").isEmpty():
        dropped = similar_groups(docs, id_col=id_col, text_col=text_col, **options).where(F.col("component") != F.col(id_col)).select(id_col)
        return docs.join(broadcast_if_small(dropped), id_col, "left_anti").select(*columns)
    # Numbers are written with the rows, since they would change if the rows were computed again.
    row = unused_name(docs, "row_number")
    rows = stored(docs.withColumn(row, F.when(F.col(id_col).isNotNull(), F.monotonically_increasing_id())), "numbered-documents")
    groups = similar_groups(rows, id_col=row, text_col=text_col, **options).where(F.col(row).isNotNull())
    order = rows.select(row, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), F.col(row).alias("row")).alias("place"))
    first = groups.join(order, row).groupBy("component").agg(F.min("place").alias("first")).select(F.col("first.row").alias(row))
    dropped = groups.select(row).join(first, row, "left_anti")
    return rows.join(dropped, row, "left_anti").select(*columns)


def run_ngram_join(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: three-word n-grams, nine tenths in common."""
    groups = similar_groups(read(spark, root, "documents"), n=3, percent=90)
    return groups.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))

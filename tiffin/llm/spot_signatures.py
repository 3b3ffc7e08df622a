"""Document fingerprints from spot signatures.

Function words (the, of, is ...) are spread evenly through running text and
hardly occur in menus, tables and link lists. Each content word that follows
one is a spot, and the chain of content words from there on is its signature.
The set of signatures is the document's fingerprint: it survives edits and
changed surroundings, and two documents are as alike as their sets (Jaccard).

Sets are partitioned by length. Two sets can only be alike to a degree t if
the smaller has t times the size of the larger, so sets in partitions further
apart than neighbours are never compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.common import bound, read, stored

# Function words of English, German, French and Spanish.
ANCHORS = (
    "a", "an", "and", "be", "for", "in", "is", "it", "of", "that", "the", "to", "was", "with",
    "das", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "und", "von", "zu",
    "de", "des", "du", "est", "et", "la", "le", "les", "que", "un", "une",
    "del", "el", "en", "las", "los", "no", "por", "se", "y",
)
CHAIN = 3
BUCKET_CHARS = 16_000_000


def signatures(text: Column) -> Column:
    """Sorted set of a text's signature hashes.

    A text without a function word has the chains from all its words, one
    without words the hash of the text itself; so the set is never empty.
    """
    text = F.coalesce(text, F.lit(""))
    anchors = F.array(*[F.lit(w) for w in sorted(set(ANCHORS))])
    tokens = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # Content words as even hashes, function words as NULL; then the last bit marks a spot.
    hashed = F.transform(tokens, lambda w: F.when(~F.array_contains(anchors, w), F.xxhash64(w).bitwiseAND(F.lit(-2))))
    marked = lambda h: F.filter(F.transform(
        h, lambda x, i: x + F.when((i > 0) & F.get(h, i - 1).isNull(), F.lit(1)).otherwise(F.lit(0))), lambda x: x.isNotNull())
    chain = lambda c, x, i: F.hash(*[(x if k == 0 else F.get(c, i + k)).bitwiseAND(F.lit(-2)) for k in range(CHAIN)])
    at_spots = lambda c: F.filter(
        F.transform(c, lambda x, i: F.when(x.bitwiseAND(F.lit(1)) == 1, chain(c, x, i))), lambda s: s.isNotNull())

    def found(c: Column) -> Column:
        return bound(at_spots(c), lambda s: F.when(F.size(s) > 0, s).when(
            F.size(c) > 0, F.transform(c, lambda x, i: chain(c, x, i))).otherwise(F.array(F.hash(text))))

    return F.sort_array(F.array_distinct(bound(bound(hashed, marked), found)))


def length_partition(size: Column, min_likeness: float) -> Column:
    """Partition of a set by its size; sets alike by ``min_likeness`` are in the same or in neighbouring ones."""
    # The margin keeps sizes that are exact powers from falling on either side by rounding.
    return F.floor(F.log(size.cast("double")) / math.log(1 / min_likeness) + 1e-9).cast("int")


def likeness(a: Column, b: Column, min_likeness: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets.

    A search for sets alike by ``min_likeness`` gets 0 for less, and sets are
    then intersected only if their partitions and sizes allow that much.
    """
    jaccard = bound(F.size(F.array_intersect(a, b)), lambda n: n / (F.size(a) + F.size(b) - n))
    if min_likeness <= 0:
        return jaccard
    near = F.abs(length_partition(F.size(a), min_likeness) - length_partition(F.size(b), min_likeness)) <= 1
    sizes = F.least(F.size(a), F.size(b)) >= min_likeness * F.greatest(F.size(a), F.size(b))
    exact = bound(jaccard, lambda j: F.when(j >= min_likeness, j).otherwise(F.lit(0.0)))
    return F.when(near & sizes, exact).otherwise(F.lit(0.0))


def find_similar(docs: DataFrame, queries: DataFrame, min_likeness: float = 0.8, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Documents whose signature sets are alike by ``min_likeness`` to those of ``queries``, rows with the same two columns.

    Returns ``query_id``, ``id`` and ``likeness``. Documents with equal sets are
    one row, with the smallest of their ids and their number as ``copies``; a
    query finds itself if it is among them. A set that is alike enough shares
    one of a query's few rarest signatures and lies in the same or in a
    neighbouring length partition, and both together are the key of the join.
    NULL texts are empty and alike to each other. Rows without an id are left
    out, and queries must not share one.
    """
    def sets(rows: DataFrame) -> DataFrame:
        own = rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), signatures(F.col(text_col)).alias("sigs"))
        return own.withColumn("part", length_partition(F.size("sigs"), min_likeness))

    held = stored(sets(docs).groupBy("sigs", "part").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "signature-sets")
    asked = stored(sets(queries), "signature-queries")
    postings = held.select("id", "part", F.explode("sigs").alias("sig"))
    frequency = postings.groupBy("sig").agg(F.count(F.lit(1)).alias("df"))
    rarest_first = asked.select("id", "part", F.explode("sigs").alias("sig")).join(frequency, "sig", "left").groupBy("id", "part").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "sig"))).alias("s"))
    enough = F.size("s") - F.ceil(F.size("s") * min_likeness - 1e-9).cast("int") + 1
    keys = rarest_first.select(F.col("id").alias("query_id"), F.explode(F.slice("s", F.lit(1), enough)["sig"]).alias("sig"),
                               F.array(F.col("part") - 1, F.col("part"), F.col("part") + 1).alias("parts"))
    keys = keys.select("query_id", "sig", F.explode("parts").alias("part"))
    pairs = keys.join(postings, ["part", "sig"]).select("query_id", "id").distinct()
    both = pairs.join(asked.select(F.col("id").alias("query_id"), F.col("sigs").alias("own")), "query_id").join(held, "id")
    return both.select("query_id", "id", likeness(F.col("own"), F.col("sigs"), min_likeness).alias("likeness"), "copies").where("likeness > 0")


def fingerprint(sigs: Column) -> Column:
    """A signature set as text: its hashes in order, separated by spaces."""
    return F.array_join(sigs.cast("array<string>"), " ")


def _bucket(value: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, found in two steps of about their root."""
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds)) + 1
    upto = lambda xs: F.size(F.filter(xs, lambda b: b <= value))
    array = F.array(*map(F.lit, bounds))
    outer = F.greatest(upto(F.array(*map(F.lit, bounds[::step]))) - 1, F.lit(0)) * step
    return F.coalesce(outer + bound(F.slice(array, outer + 1, F.lit(step)), upto), F.lit(0))


def with_next(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``text`` of every row with ``next_text``, that of the next row by id (after the last: the first).

    Ids are cut into ranges of about equal text. Each range also gets the
    first row of the one after it as a guest, so a window over a single range
    sees every row's successor. NULL ids come first; equal ids are ordered by text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    chars = rows.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    n = int(chars // BUCKET_CHARS + 1)
    cuts = [i / n for i in range(1, n)]
    bounds = rows.agg(F.percentile_approx("id", cuts, max(10_000, 20 * n))).first()[0] if cuts else []
    placed = rows.withColumn("bucket", _bucket(F.col("id"), sorted(set(bounds or []))))
    # One row per range: small enough to order in one place and to send to every task.
    starts = placed.groupBy("bucket").agg(F.min(F.struct("id")).alias("start"))
    in_order = Window.orderBy("bucket")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hosts = starts.select(
        F.col("bucket").alias("own"), "start.id", F.coalesce(F.lag("bucket").over(in_order), F.last("bucket").over(everything)).alias("host"))
    guests = placed.alias("p").join(
        F.broadcast(hosts.alias("h")), (F.col("p.bucket") == F.col("h.own")) & F.col("p.id").eqNullSafe(F.col("h.id")))
    both = placed.withColumn("guest", F.lit(0)).unionByName(
        guests.select("p.id", "p.text", F.col("h.host").alias("bucket"), F.lit(1).alias("guest")))
    in_range = Window.partitionBy("bucket").orderBy("guest", "id", "text")
    return both.withColumn("next_text", F.lead("text").over(in_range)).where("guest = 0").select("id", "text", "next_text")


def fingerprint_edits(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, and measure how it reacts to an edit.

    The edited text has the second half replaced by the start of the next
    document. Returns the id, ``n_chars``, ``edited`` (the text), both
    fingerprints, and the likeness of the document's fingerprint to that of
    the edited text (``near_edited``) and of the next document (``near_next``).
    NULL texts are empty; a single document is its own next one. Columns other
    than the two named are not looked at.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    rows = with_next(docs, id_col=id_col, text_col=text_col).select(
        "id", F.length("text").cast("long").alias("n_chars"),
        F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half)).alias("edited"),
        signatures(F.col("text")).alias("own"), signatures(F.col("next_text")).alias("next"),
    )
    compared = rows.withColumn("changed", signatures(F.col("edited")))
    return compared.select(
        F.col("id").alias(id_col), "n_chars", "edited", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def run_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return fingerprint_edits(read(spark, root, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")

"""Removing boilerplate lines that many documents share.

The distinct lines of the corpus are hashed and counted, then indexed instead
of being joined: their hashes are cut into shards, and each shard gets a
minimal perfect hash that gives every line its own place in two dense arrays,
one of fingerprints and one of document counts. Documents are grouped into
blocks of bounded size. A block sends each shard the lines it holds, once per
line however often it occurs, and gets back those that are too common. So a
line found in a third of all documents costs one probe per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.llm.common import read, stored

MIN_DOCUMENTS = 10
# Characters of text in a block and behind a shard: sets the memory of one task.
BLOCK_CHARS = 16_000_000
SHARD_CHARS = 64_000_000

_KEY = "slot long, print long"


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: ASCII white space stripped at both ends, A-Z lower-cased."""
    return line.strip().lower()


def _hashes(keys) -> tuple[list[int], list[int]]:
    """Two independent signed 64-bit hashes per key: one places it, one is its fingerprint."""
    wide = b"".join(map(xxhash.xxh3_128_digest, keys))
    both = np.frombuffer(wide, "<i8").reshape(-1, 2)
    return both[:, 0], both[:, 1]


class MinimalPerfectHash:
    """Maps n distinct 64-bit keys one to one onto 0..n-1 in about three bits a key.

    Level by level, the keys still open are thrown at a bitmap of twice their
    number. Those alone in their cell are settled there; the others go on to
    the next level. A key's number is the count of set bits before its cell.
    """

    SPREAD = 2

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.offsets = np.cumsum([0] + [int(x.sum()) for x in levels])
        self.ranks = [np.cumsum(x) - 1 for x in levels]

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & (2**64 - 1))) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(33)
        mixed *= np.uint64(0xC4CEB9FE1A85EC53)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> MinimalPerfectHash:
        levels = []
        while len(keys):
            size = cls.SPREAD * len(keys) + 1
            cells = cls._cells(keys, len(levels), size)
            alone = np.bincount(cells, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[cells]]
        return cls(levels)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key; -1 or any place for keys that were not indexed."""
        out = np.full(len(keys), -1, np.int64)
        todo = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            cells = self._cells(keys[todo], level, len(bits))
            hit = bits[cells]
            out[todo[hit]] = self.offsets[level] + self.ranks[level][cells[hit]]
            todo = todo[~hit]
        return out

    def dump(self) -> list[tuple[int, bytes]]:
        return [(len(x), np.packbits(x).tobytes()) for x in self.levels]

    @classmethod
    def load(cls, parts) -> MinimalPerfectHash:
        return cls([np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for n, b in parts])


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both hashes of every document's distinct line keys, with the document's block."""
    for batch in batches:
        keys: list[bytes] = []
        sizes = []
        for text in batch["text"].to_pylist():
            own = set(map(line_key, (text or b"").split(b"\n")))
            keys.extend(own)
            sizes.append(len(own))
        slot, fingerprint = _hashes(keys)
        block = np.repeat(batch["block"].to_numpy(), sizes)
        yield pa.record_batch({"block": block, "slot": slot, "print": fingerprint})


def _build_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """One row: the shard's perfect hash, fingerprints and counts in its order."""
    slots = table["slot"].to_numpy().view(np.uint64)
    # Different lines with one slot hash stay apart by fingerprint: only the first is placed, the rest are listed.
    _, first = np.unique(slots, return_index=True)
    rest = np.setdiff1d(np.arange(len(slots)), first, assume_unique=True)
    index = MinimalPerfectHash.build(slots[first])
    order = np.empty(len(first), np.int64)
    order[index.places(slots[first])] = first
    order = np.concatenate([order, rest])
    levels = [{"n": n, "bits": b} for n, b in index.dump()]
    counts = np.minimum(table["n_docs"].to_numpy(), 2**31 - 1).astype(np.int32)
    return pa.Table.from_pylist([{
        "shard": key[0].as_py(), "levels": levels, "prints": table["print"].to_numpy()[order].tobytes(),
        "counts": counts[order].tobytes(),
    }], schema=_SHARD_ARROW)


_SHARD_ARROW = pa.schema([
    ("shard", pa.int32()), ("levels", pa.list_(pa.struct([("n", pa.int64()), ("bits", pa.binary())]))),
    ("prints", pa.binary()), ("counts", pa.binary()),
])
_SHARD = "shard int, levels array<struct<n: long, bits: binary>>, prints binary, counts binary"


def _probe(min_documents: int):
    def probe(key: tuple[pa.Scalar, ...], lines: pa.Table, shard: pa.Table) -> pa.Table:
        """The probed lines that are found in too many documents."""
        slots, prints = lines["slot"].to_numpy(), lines["print"].to_numpy()
        common = np.zeros(len(slots), bool)
        for row in shard.to_pylist():
            index = MinimalPerfectHash.load([(x["n"], x["bits"]) for x in row["levels"]])
            known, counts = np.frombuffer(row["prints"], np.int64), np.frombuffer(row["counts"], np.int32)
            place = index.places(slots.view(np.uint64))
            placed = int(index.offsets[-1])
            common |= (place >= 0) & (known[place] == prints) & (counts[place] >= min_documents)
            if placed < len(known):
                common |= np.isin(prints, known[placed:][counts[placed:] >= min_documents])
        return lines.select(["block", "slot", "print"]).filter(pa.array(common))

    return probe


def _drop_lines(min_chars: int):
    def drop(key: tuple[pa.Scalar, ...], docs: pa.Table, common: pa.Table) -> pa.Table:
        """Documents of one block without the common lines."""
        banned = set(zip(common["slot"].to_pylist(), common["print"].to_pylist()))
        texts, n_lines, n_dropped = [], [], []
        for text in docs["text"].to_pylist():
            lines = (text or b"").split(b"\n")
            gone = 0
            if banned:
                keys = list(map(line_key, lines))
                marks = list(zip(*(x.tolist() for x in _hashes(keys))))
                kept = [x for x, k, m in zip(lines, keys, marks)
                        if m not in banned or len(k.decode("utf-8", "replace")) < min_chars]
                gone = len(lines) - len(kept)
                if gone:
                    text = b"\n".join(kept)
            texts.append(text)
            n_lines.append(len(lines))
            n_dropped.append(gone)
        columns = [docs["row"].combine_chunks(), pa.array(texts, pa.binary()).cast(pa.string()),
                   pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        return pa.table(columns, names=["row", "text", "n_lines", "n_dropped"])

    return drop


def drop_common_lines(docs: DataFrame, *, text_col: str = "text", min_documents: int = MIN_DOCUMENTS,
                      min_chars: int = 1) -> DataFrame:
    """Remove every line whose key is found in ``min_documents`` documents or more.

    Returns one row per row of ``docs``: ``row``, a struct of all its columns
    but the text, the new ``text``, ``n_lines`` before and ``n_dropped``. A
    NULL or empty text is one empty line; keys shorter than ``min_chars`` code
    points are never removed, so empty lines stay. NULL texts stay NULL. A
    document counts once per line, repeated rows count as documents of their
    own, and an empty table gives an empty result. Columns of ``docs`` may
    have any name, since they travel inside ``row``.
    """
    others = [c for c in docs.columns if c != text_col]
    text = F.col(f"`{text_col}`")
    row = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(0).alias("none"))
    chars = docs.agg(F.sum(F.length(text) + 1)).first()[0] or 0
    n_blocks, n_shards = int(chars // BLOCK_CHARS + 1), int(chars // SHARD_CHARS + 1)
    block = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c, t in docs.dtypes if not t.startswith("map")]), F.lit(n_blocks)).cast("int")
    blocked = docs.select(row.alias("row"), text.cast("binary").alias("text"), block.alias("block"))

    lines = stored(
        blocked.select("text", "block").mapInArrow(_distinct_lines, f"block int, {_KEY}")
        .groupBy("block", "slot", "print").agg(F.count(F.lit(1)).alias("n_docs")), "lines")
    shard = F.pmod("slot", F.lit(n_shards)).cast("int").alias("shard")
    index = (
        lines.groupBy("slot", "print").agg(F.sum("n_docs").alias("n_docs"))
        .select(shard, "slot", "print", "n_docs").groupBy("shard").applyInArrow(_build_shard, _SHARD)
    )
    common = (
        lines.select(shard, "block", "slot", "print").groupBy("shard").cogroup(index.groupBy("shard"))
        .applyInArrow(_probe(min_documents), f"block int, {_KEY}")
    )
    out = T.StructType([blocked.schema["row"], T.StructField("text", T.StringType()),
                        T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return blocked.groupBy("block").cogroup(common.groupBy("block")).applyInArrow(_drop_lines(min_chars), out)


def without_common_lines(docs: DataFrame, *, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the same columns and rows, common lines cut from the text."""
    cleaned = drop_common_lines(docs, text_col=text_col, **options)
    return cleaned.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines before, lines dropped and hash of the remaining text of every document."""
    cleaned = drop_common_lines(read(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))

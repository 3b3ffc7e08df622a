"""Fill-in-the-middle examples, arranged with piece tables.

A model learns to fill gaps from documents whose middle part stands at the end,
behind marks that say which part is which. A document is held as a piece table:
a list of descriptors (buffer, start, stop) over buffers that never change, the
text and the marks. Cutting splits a descriptor, arranging permutes them, and
nothing is copied until the result is written; hashes run over the pieces. The
way back finds the marks in the arranged text and applies the inverse order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.llm.common import read

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
# Per form the parts of the text in the order they are written, each with the marks before it.
# Parts are numbered 0 prefix, 1 middle, 2 suffix.
ORDERS = {
    "psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)),
    "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)),
}


@dataclass(frozen=True)
class Rates:
    """Percent of documents that are rearranged, and of those the percent with the suffix first."""

    rearranged: int = 100
    suffix_first: int = 50


class PieceTable:
    """Text as descriptors (buffer, start, stop) over immutable buffers."""

    def __init__(self, pieces: Sequence[tuple[bytes, int, int]]):
        self.pieces = tuple(pieces)

    @classmethod
    def of(cls, text: bytes) -> PieceTable:
        return cls([(text, 0, len(text))])

    def cut(self, *places: int) -> PieceTable:
        """Split so that a piece begins at each of the ascending ``places``; equal places leave empty pieces."""
        out, at = [], 0
        places = list(places)
        for buffer, start, stop in self.pieces:
            while places and places[0] <= at + stop - start:
                middle = start + places.pop(0) - at
                out.append((buffer, start, middle))
                at, start = at + middle - start, middle
            out.append((buffer, start, stop))
            at += stop - start
        return PieceTable(out)

    def arrange(self, order: Sequence[int]) -> PieceTable:
        """The pieces numbered in ``order``."""
        return PieceTable([self.pieces[i] for i in order])

    def marked(self, marks: Sequence[bytes]) -> PieceTable:
        """A mark before every piece."""
        return PieceTable([p for mark, own in zip(marks, self.pieces) for p in ((mark, 0, len(mark)), own)])

    def characters(self) -> list[int]:
        """Code points of every piece."""
        return [int(np.count_nonzero((np.frombuffer(b, np.uint8, e - s, s) & 0xC0) != 0x80)) for b, s, e in self.pieces]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for buffer, start, stop in self.pieces:
            digest.update(memoryview(buffer)[start:stop])
        return digest.hexdigest()

    def text(self) -> bytes:
        return b"".join(memoryview(b)[s:e] for b, s, e in self.pieces)


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its newline included; a last line may have none."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def rearrange(text: bytes, key: str, rates: Rates = Rates()) -> tuple[str, int, PieceTable, list[int]]:
    """Form, number of lines, the arranged text, and the characters of prefix and middle (none if plain).

    ``key`` alone decides where the text is cut and how it is arranged.
    """
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, chance, side = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    ends = line_ends(text)
    table = PieceTable.of(text)
    if not text or any(m in text for m in MARKS) or chance % 100 >= rates.rearranged:
        return "plain", len(ends), table, []
    places = [0, *ends.tolist()]
    parts = table.cut(*(places[i] for i in sorted(x % len(places) for x in (first, second))))
    form = "spm" if side % 100 < rates.suffix_first else "psm"
    marks, order = zip(*ORDERS[form])
    return form, len(ends), parts.arrange(order).marked(marks), parts.characters()[:2]


def restore(output: bytes, form: str) -> PieceTable:
    """The original text of an arranged one."""
    if form not in ORDERS:
        return PieceTable.of(output)
    marks, order = zip(*ORDERS[form])
    starts, at = [], 0
    for mark in marks:
        at = output.index(mark, at) + len(mark)
        starts.append(at)
    stops = [s - len(m) for s, m in zip(starts[1:], marks[1:])] + [len(output)]
    inverse = sorted(range(len(order)), key=order.__getitem__)
    return PieceTable([(output, a, b) for a, b in zip(starts, stops)]).arrange(inverse)


def _rearrange(seed: int, rates: Rates):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or b"" for t in batch["text"])
            made = []
            for own, text in zip(batch["id"].to_pylist(), texts):
                form, n, table, sizes = rearrange(text, f"{seed}:{'' if own is None else own}", rates)
                made.append((form, n, *(sizes or (None, None)), table.text(), table.sha256()))
            columns = list(zip(*made)) or [()] * 6
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            yield pa.record_batch([batch["row"], *(pa.array(c, t) for c, t in zip(columns, types))],
                                  names=["row", "form", "n_lines", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return step


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tables = [restore(o.as_py(), f.as_py()) for o, f in zip(batch["output"], batch["form"])]
        yield pa.record_batch([batch["row"], pa.array([t.text() for t in tables], pa.binary()), pa.array([t.sha256() for t in tables])],
                              names=["row", "text", "text_sha256"])


def _whole(df: DataFrame):
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")


def _with_row(rows: DataFrame, **others: str) -> StructType:
    schema = StructType([rows.schema["row"]])
    for name, kind in others.items():
        schema.add(name, kind)
    return schema


def infilling_examples(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] | None = None,
                       seed: int = 7, rates: Rates = Rates()) -> DataFrame:
    """Every row of ``docs`` as a fill-in-the-middle example.

    Texts are cut at line ends, at places that depend on ``seed`` and the id
    alone. Returns ``row`` (the columns of ``docs``, or those in ``keep``),
    ``form`` (psm, spm or plain), ``n_lines``, ``prefix_chars`` and
    ``middle_chars`` (NULL if plain), ``output`` and ``output_sha256``. Empty
    and NULL texts, and texts that hold a mark themselves, stay plain. Repeated
    rows, and rows without an id, are cut alike. An empty table gives an empty result.
    """
    row = _whole(docs.select(*keep) if keep is not None else docs)
    rows = docs.select(row, F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    made = rows.mapInArrow(_rearrange(seed, rates), _with_row(rows, form="string", n_lines="long", prefix_chars="long",
                                                              middle_chars="long", output="binary", output_sha256="string"))
    return made.withColumn("output", F.col("output").cast("string"))


def restored_texts(examples: DataFrame) -> DataFrame:
    """The original ``text`` of every arranged ``output`` with its ``form``, and ``text_sha256``.

    Returns them beside ``row``, the other columns of ``examples``.
    """
    rows = examples.select(_whole(examples.drop("output")), F.col("output").cast("binary").alias("output"), "form")
    back = rows.mapInArrow(_restore, _with_row(rows, text="binary", text_sha256="string"))
    return back.withColumn("text", F.col("text").cast("string"))


def run_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Arrange every document, restore it, and return sizes and digests of both."""
    back = restored_texts(infilling_examples(read(spark, root, "documents"), keep=["doc_id"]))
    return back.select("row.row.doc_id", F.col("row.n_lines").alias("n"), "row.form", "row.prefix_chars", "row.middle_chars",
                       "row.output_sha256", F.col("text_sha256").alias("restored_sha256"))

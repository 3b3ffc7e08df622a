"""SentencePiece encoding and decoding.

The pieces of a vocabulary form an Aho-Corasick automaton. One pass over the
text finds, at every position, all pieces that end there (the automaton's
output links), and each of them may improve the best score of that position:
Viterbi search without a lattice. Characters outside the vocabulary become
bytes where the vocabulary has byte pieces.

In a unigram model every piece has a score of its own. A BPE model merges
neighbours by rank instead, and a segmentation is the model's own exactly when
it would leave every two neighbouring pieces apart. So there it is the step from
one piece to the next that scores, nothing if the two stay apart and minus
infinity if not, and the same single pass finds the model's ids.

Text falls into chunks that no piece can span (a space only ever starts a
piece), so chunks are segmented once and remembered, within a fixed budget.
"""

from __future__ import annotations

import itertools
import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.llm.common import read

SPACE = "▁"
# Stands for a SPACE character of the text itself; no valid text holds it.
LITERAL_SPACE = "\udc81"
UNKNOWN_PENALTY = 10.0
UNKNOWN = -1
# Scores this close are equal: the order of additions differs between segmentations.
ROUNDING = 1e-9
MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED_CHUNKS = 150_000
REMEMBERED_NEIGHBOURS = 400_000
ROWS_AT_ONCE = 500
REMEMBERED_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in id order with their scores (NaN: never produced from text).

    Scores are log probabilities or, with ``merges``, the order in which pieces are merged, highest first.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]  # the piece of each byte value, or none
    unknown_id: int
    prefix_space: bool = True
    merges: bool = False


def load_vocabulary(path: str) -> Vocabulary:
    """Read a unigram or BPE SentencePiece model file whose text normalisation is the identity."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as model_format

    model = model_format.ModelProto()
    with open(path, "rb") as fh:
        model.ParseFromString(fh.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
        raise ValueError(f"{path}: only models that leave the text as it is can be decoded exactly")
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(processor.get_piece_size())
    scores = [processor.get_score(i) for i in ids]
    special = [processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) for i in ids]
    bytes_ = {int(processor.id_to_piece(i)[3:5], 16): i for i in ids if processor.is_byte(i)}
    return Vocabulary(
        tuple(processor.id_to_piece(i) for i in ids), tuple(math.nan if x else s for s, x in zip(scores, special)),
        tuple(bytes_[b] for b in range(256)) if len(bytes_) == 256 else (), processor.unk_id(), rules.add_dummy_prefix,
        model.trainer_spec.model_type == model.trainer_spec.BPE)


class Encoder(dict):
    """Segments texts; as a dict it maps remembered chunks to their ids (as int32 bytes)."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        known = [(p, s, i) for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.scores)) if p and not math.isnan(s)]
        for piece, score, i in known:
            # With each piece goes what is known of the pieces before it: whether the two stay apart.
            self.automaton.add_word(piece, (len(piece), score, i, {None: False}))
        if known:
            self.automaton.make_automaton()
        self.ranks = {p: s for p, s, _ in known}
        self.neighbours = 0
        self.single = {p for p, _, _ in known if len(p) == 1}
        self.unknown_score = min((s for _, s, _ in known), default=0.0) - UNKNOWN_PENALTY
        joined = any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _, _ in known)
        line = "" if any("\n" in p for p, _, _ in known) else "\n"
        self.chunks = re.compile(
            r"(?s).+" if joined else f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + ("|\n" if line else ""))

    def _unknown(self, char: str) -> list[int]:
        if not self.vocabulary.byte_ids:
            return [self.vocabulary.unknown_id]
        return [self.vocabulary.byte_ids[b] for b in (SPACE if char == LITERAL_SPACE else char).encode("utf-8")]

    def _merge(self, text: str) -> list[str]:
        """What merging the best-ranked neighbours, leftmost first, makes of a short text."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
            top = max(ranks)
            if top == -math.inf:
                break
            at = ranks.index(top)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, before: int, piece: int, known: dict) -> bool:
        """Whether a BPE model leaves two neighbours as they are; at the start, whether it makes the piece."""
        if self.neighbours >= REMEMBERED_NEIGHBOURS:
            self.neighbours = 0
            for *_, others in self.automaton.values():
                others.clear()
                others[None] = False
        self.neighbours += 1
        parts = [self.vocabulary.pieces[i] for i in (before, piece) if i != UNKNOWN]
        known[before] = self._merge("".join(parts)) == parts
        return known[before]

    def _merged(self, chunk: str) -> list[int]:
        """A BPE model's ids of characters it knows: at each position exactly one piece stays apart from the one before."""
        n = len(chunk)
        last: list[int | None] = [UNKNOWN] + [None] * n
        lengths = [0] * (n + 1)
        for end, (length, _, i, known) in self.automaton.iter(chunk):
            end += 1
            if last[end] is None:
                before = last[end - length]
                apart = known.get(before)
                if apart or apart is None and self._stay_apart(before, i, known):
                    last[end], lengths[end] = i, length
        ids = []
        while n:
            ids.append(last[n])
            n -= lengths[n]
        return ids[::-1]

    def segment(self, chunk: str) -> list[int]:
        """Ids of the segmentation that the model gives."""
        if not self.vocabulary.merges:
            return self._best(chunk)
        if self.single.issuperset(chunk):
            return self._merged(chunk)
        runs = itertools.groupby(chunk, self.single.__contains__)
        return [i for known, run in runs for i in (self._merged("".join(run)) if known else itertools.chain(*map(self._unknown, run)))]

    def _best(self, chunk: str) -> list[int]:
        """Ids of the best-scoring segmentation; of equal ones, that with the longer last piece."""
        n = len(chunk)
        best, last = [0.0] + [-math.inf] * n, [(0, UNKNOWN)] * (n + 1)
        reached = 0 if not self.single.issuperset(chunk) else n
        for end, (length, score, i, _) in self.automaton.iter(chunk) if len(self.automaton) else ():
            end += 1
            if reached < end:
                self._pass_unknown(chunk, best, last, reached, end)
                reached = end
            total = best[end - length] + score
            if total > best[end] + ROUNDING:
                best[end], last[end] = total, (length, i)
        self._pass_unknown(chunk, best, last, reached, n)
        ids: list[int] = []
        while n:
            length, i = last[n]
            if i != UNKNOWN:
                ids.append(i)
            else:
                ids.extend(reversed(self._unknown(chunk[n - 1])))
            n -= length
        return ids[::-1]

    def _pass_unknown(self, chunk: str, best: list, last: list, start: int, end: int) -> None:
        """Score the positions after ``start`` up to ``end`` whose character is no piece of its own."""
        for at in range(start, end):
            if chunk[at] not in self.single:
                best[at + 1], last[at + 1] = best[at] + self.unknown_score, (1, UNKNOWN)

    def __missing__(self, chunk: str) -> bytes:
        ids = array("i", self.segment(chunk)).tobytes()
        if len(chunk) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text, as int32 bytes."""
        if not text:
            return b""
        text = text.replace(SPACE, LITERAL_SPACE).replace(" ", SPACE)
        if self.vocabulary.prefix_space:
            text = SPACE + text
        return b"".join(map(self.__getitem__, self.chunks.findall(text)))


def piece_bytes(vocabulary: Vocabulary) -> list[bytes]:
    """What each id adds to a decoded text; control pieces add nothing."""
    out = [b"" if math.isnan(s) else p.replace(SPACE, " ").encode("utf-8") for p, s in zip(vocabulary.pieces, vocabulary.scores)]
    for value, i in enumerate(vocabulary.byte_ids):
        out[i] = bytes([value])
    out[vocabulary.unknown_id] = " ⁇ ".encode("utf-8")
    return out


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold few texts, which bounds a worker's memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _encode_batches(vocabulary: Vocabulary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in _portions(batches):
            texts = batch["text"].to_pylist()
            ids = [encoder.encode(t or "") for t in texts]
            ends = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
            lists = pa.ListArray.from_arrays(
                pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)), mask=pa.array([t is None for t in texts]))
            yield pa.record_batch([batch["row"], lists], names=["row", "ids"])

    return encode


def _decode_batches(vocabulary: Vocabulary):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(piece_bytes(vocabulary), pa.binary())
        skip = 1 if vocabulary.prefix_space else 0
        for batch in _portions(batches):
            ids = batch["ids"]
            flat = table.take(ids.flatten())
            ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(ids), 0))
            offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())])
            joined = pc.binary_join(pa.ListArray.from_arrays(offsets, flat), b"").to_pylist()
            texts = [None if gone else x[skip if x[:1] == b" " else 0:].decode("utf-8", "replace")
                     for x, gone in zip(joined, ids.is_null().to_pylist())]
            yield pa.record_batch([batch["row"], pa.array(texts, pa.string())], names=["row", "text"])

    return decode


def _packed(df: DataFrame, column: str, name: str) -> DataFrame:
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(f"`{column}`").alias(name))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` as a struct ``row``, with the ``ids`` of the text.

    A NULL text has NULL ids and an empty one none. Texts are encoded whole;
    repeated rows are encoded alike. Columns may have any name, since they
    travel inside ``row``.
    """
    rows = _packed(docs, text_col, "text")
    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(_encode_batches(vocabulary), schema)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "ids") -> DataFrame:
    """Rows of ``encoded`` as a struct ``row``, with the ``text`` that the ids stand for.

    With byte pieces in the vocabulary, decoding restores every encoded text
    exactly. Bytes that are no valid UTF-8 become U+FFFD.
    """
    rows = _packed(encoded, ids_col, "ids")
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType())])
    return rows.mapInArrow(_decode_batches(vocabulary), schema)


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def run_piece_encoding(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them restores its text."""
    vocabulary = load_vocabulary(model_file or default_model())
    docs = read(spark, root, "documents").select("doc_id", "text", F.xxhash64("text").alias("mark"))
    encoded = encode_texts(docs, vocabulary).select("row.doc_id", "row.mark", "ids")
    decoded = decode_ids(encoded, vocabulary)
    return decoded.select(
        "row.doc_id", F.coalesce(F.size("row.ids"), F.lit(0)).alias("n_tokens"), "row.ids",
        (F.xxhash64("text") == F.col("row.mark")).alias("restored"),
    )

"""Toxic text, learned from confirmed examples and unlabelled text.

Moderators confirm toxic documents; nobody confirms harmless ones. So the
classifiers are trained on positives and on a plain sample of the corpus, in
which some toxic documents hide. Knowing what share of the corpus is toxic
(the class prior), the error on harmless text can be estimated from the sample
minus the positives' part in it. A flexible model could push that estimate
below zero by memorising the positives; it is held at zero instead, and the
step then works against the overfitting (non-negative risk).

Several classifiers are trained side by side, each on the positives and its own
part of a bounded sample, and their log odds are averaged. All documents are
scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.common import read

# The training sample: at most so many confirmed toxic and unlabelled documents, whatever the corpus's size.
MAX_POSITIVE, MAX_UNLABELLED = 8_000, 24_000
CLASSIFIERS = 4
SLOT_BITS = 24
STEM = 4
# A feature is used if it is in this many toxic documents, and more often than in the sample by this many standard errors.
MIN_POSITIVES, MIN_DEVIATION = 3, 4.0
STEPS, RATE, DECAY = 300, 0.1, 1e-4

WORD = re.compile(r"[^\W\d_]+")
REMEMBERED_WORDS = 500_000


class WordSlots(dict):
    """The slot of a word: its hash, remembered up to a fixed number of words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        slot = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace")) >> (64 - SLOT_BITS)
        return slot

    def of(self, text: str | None) -> np.ndarray:
        """Distinct slots of a whole text's words and of their beginnings, letter case aside."""
        found = set(WORD.findall((text or "").lower()))
        found.update([f"{w[:STEM]}-" for w in found])
        return np.fromiter(map(self.__getitem__, found), np.int32, len(found))


def _to_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slots = WordSlots()
    for batch in batches:
        lists = [slots.of(t) for t in batch["text"].to_pylist()]
        yield pa.record_batch([batch["parts"], batch["positive"], pa.array(lists, pa.list_(pa.int32()))],
                              names=["parts", "positive", "slots"])


def risk_gradient(margin: np.ndarray, positive: np.ndarray, prior: float) -> np.ndarray:
    """Derivative of the non-negative risk by each document's log odds, under logistic loss.

    risk = prior * loss(positives as toxic)
           + max(0, loss(sample as harmless) - prior * loss(positives as harmless))
    """
    chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    n_p, n_u = max(positive.sum(), 1), max((~positive).sum(), 1)
    harmless = np.logaddexp(0, margin)
    rest = harmless[~positive].sum() / n_u - prior * harmless[positive].sum() / n_p
    as_harmless = np.where(positive, -prior / n_p, 1 / n_u) * chance
    if rest < 0:
        return -as_harmless
    return as_harmless + np.where(positive, prior / n_p * (chance - 1), 0.0)


def fit(lists: list[np.ndarray], positive: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Slots, their weights and the intercept of one linear classifier (full-batch Adam)."""
    sizes = np.array([len(x) for x in lists])
    slots = np.concatenate(lists) if len(lists) else np.empty(0, np.int32)
    rows = np.repeat(np.arange(len(lists)), sizes)
    vocabulary, inverse = np.unique(slots, return_inverse=True)
    toxic = np.bincount(inverse[positive[rows]], minlength=len(vocabulary))
    rate = (np.bincount(inverse[~positive[rows]], minlength=len(vocabulary)) + 1) / ((~positive).sum() + 2)
    expected = rate * positive.sum()
    frequent = (toxic >= MIN_POSITIVES) & (toxic - expected > MIN_DEVIATION * np.sqrt(expected * (1 + positive.sum() / len(positive))))
    renumbered = np.cumsum(frequent) - 1
    keep = frequent[inverse]
    rows, columns, vocabulary = rows[keep], renumbered[inverse[keep]], vocabulary[frequent]
    weights = np.zeros(len(vocabulary) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        margin = np.bincount(rows, weights[columns], minlength=len(lists)) + weights[-1]
        by_row = risk_gradient(margin, positive, prior)
        gradient = np.append(np.bincount(columns, by_row[rows], minlength=len(vocabulary)) + DECAY * weights[:-1], by_row.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return vocabulary, weights[:-1], float(weights[-1])


def _fit_part(prior: float):
    def fit_part(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["positive", "slots"], key=lambda c: c if c.name == "positive" else c.map(len))
        slots, weights, intercept = fit(list(rows["slots"]), rows["positive"].to_numpy(bool), prior)
        return pd.DataFrame({"slot": np.append(slots, -1), "weight": np.append(weights, intercept)})

    return fit_part


def train(docs: DataFrame, labels: DataFrame, usable: Column, *, id_col: str, text_col: str,
          label_col: str) -> tuple[np.ndarray, np.ndarray, float]:
    """Slots, weights and intercept of the averaged classifiers.

    Only rows for which ``usable`` (over the id) holds are learned from. The
    sample is drawn by a hash of the id, at most ``MAX_POSITIVE`` and
    ``MAX_UNLABELLED`` documents; the class prior comes from all usable labels.
    """
    known = labels.where(usable & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
    prior = known.agg(F.avg((F.col("toxic") > 0).cast("double"))).first()[0]
    if not prior or prior >= 1:
        return np.empty(0, np.int64), np.empty(0), -30.0 if not prior else 30.0
    order = F.xxhash64(F.lit(7), "id")
    every = F.sequence(F.lit(0), F.lit(CLASSIFIERS - 1))
    own = F.array(F.pmod(F.xxhash64(F.lit(8), "id"), F.lit(CLASSIFIERS)).cast("int"))
    pick = lambda ids, n, positive: ids.orderBy(order, "id").limit(n).select(
        "id", (every if positive else own).alias("parts"), F.lit(positive).alias("positive"))
    chosen = pick(known.where("toxic > 0").select("id").distinct(), MAX_POSITIVE, True).unionByName(
        pick(docs.where(usable & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id")), MAX_UNLABELLED, False))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("parts", "positive", "text")
    models = (
        sample.mapInArrow(_to_slots, "parts array<int>, positive boolean, slots array<int>")
        .select(F.explode("parts").alias("part"), "positive", "slots").groupBy("part").applyInPandas(_fit_part(float(prior)), "slot long, weight double")
    )
    # Bounded by the words of the sample.
    mean = models.groupBy("slot").agg((F.sum("weight") / CLASSIFIERS).alias("weight")).toPandas().sort_values("slot")
    if mean.empty:
        return np.empty(0, np.int64), np.empty(0), float(np.log(prior / (1 - prior)))
    slots, weights = mean["slot"].to_numpy(), mean["weight"].to_numpy()
    return slots[1:], weights[1:], float(weights[0])


def _score(model: tuple[np.ndarray, np.ndarray, float]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, weights, intercept = model
        table = np.zeros(1 << SLOT_BITS, np.float32)
        table[slots] = weights
        words = WordSlots()
        for batch in batches:
            margins = np.array([table[words.of(t)].sum(dtype=np.float64) for t in batch["text"].to_pylist()]) + intercept
            scores = 1 / (1 + np.exp(-np.clip(margins, -500, 500)))
            yield pa.record_batch([batch["id"], pa.array(scores, pa.float64())], names=["id", "score"])

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, *, usable: Column | None = None, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Toxicity ``score`` (0 to 1) of every row of ``docs``, with its id.

    Learns from documents for which ``usable`` holds (default: all). NULL and
    empty texts have no words and get the intercept's score. NULL labels are
    ignored. Without a toxic label every score is near 0, with toxic ones only
    near 1. Repeated rows are scored alike; other columns are not looked at.
    """
    model = train(docs, labels, F.lit(True) if usable is None else usable, id_col=id_col, text_col=text_col, label_col=label_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(_score(model), f"id {docs.schema[id_col].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", id_col)


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, chosen by id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(read(spark, root, "documents"), read(spark, root, "labels"), usable=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Toxicity of texts: logistic regression over hashed word n-grams, trained with FTRL-proximal.

Features are the words of a text (letters only, A-Z in lower case), their stems, pairs of
neighbours and pairs with one word between them, each hashed to one of ``SLOTS`` weights and
counted once. A stem is the first ``STEM_BYTES`` bytes, which the forms of a word share.
FTRL-proximal gives every weight a learning rate of its own and keeps weights at zero until
their evidence exceeds ``l1``, so the model is a short list of slots that every task gets.

Training takes a sample of about ``max_docs`` labelled texts, chosen by a hash of the id. It is
dealt to one task for every ``shard_docs`` texts. The tasks learn alone, and the mean of
their weights is the model.

Defined results: null and empty texts score as a text without any feature; null labels are
not learned; without a label everything scores 0; each row of a repeated label is one more
example; repeated rows score alike; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm import words

SLOTS = 1 << 22
BIAS = SLOTS
STEM_BYTES = 4
_code = np.arange(256)
LETTERS = np.where(((words.LOWER >= 97) & (words.LOWER <= 122)) | (_code >= 128), words.LOWER, 32).astype(np.uint8)


@dataclass(frozen=True)
class Settings:
    """``alpha`` and ``beta`` shape the learning rates; ``l1`` and ``l2`` hold weights down."""
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    epochs: int = 3


@dataclass(frozen=True)
class Model:
    slots: np.ndarray
    weights: np.ndarray

    def table(self) -> np.ndarray:
        dense = np.zeros(SLOTS + 1, np.float32)
        dense[self.slots] = self.weights
        return dense


def _features(block: words.Block) -> tuple[np.ndarray, np.ndarray]:
    """Slot and row of every word, stem, word pair and pair around one word."""
    hashes, rows = block.hashes(), block.rows()
    long_enough = block.ends - block.starts >= STEM_BYTES
    letters = block.data[block.starts[long_enough, None] + np.arange(STEM_BYTES)].astype(np.uint64)
    stems = words.mix(letters @ (np.uint64(256) ** np.arange(STEM_BYTES, dtype=np.uint64)) + np.uint64(1))
    slots, of = [hashes, stems], [rows, rows[long_enough]]
    for distance in (1, 2):
        together = rows[distance:] == rows[:-distance]
        pairs = words.mix(hashes[:-distance] * np.uint64(2 * distance + 1) + hashes[distance:])
        slots.append(pairs[together])
        of.append(rows[distance:][together])
    return (np.concatenate(slots) % np.uint64(SLOTS)).astype(np.int64), np.concatenate(of)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, float]]:
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for block in words.blocks(batch.column("text"), LETTERS):
            slots, rows = _features(block)
            order = np.argsort(rows, kind="stable")
            cuts = np.searchsorted(rows[order], np.arange(1, len(block.counts)))
            for i, own in enumerate(np.split(slots[order], cuts)):
                yield np.append(np.unique(own), BIAS).astype(np.int32), labels[block.first + i]


def ftrl(examples: list[tuple[np.ndarray, float]], settings: Settings) -> Model:
    """Learn from ``examples`` (distinct slots, label 0 or 1) in the order given."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        signal = np.sign(z[at]) * np.maximum(np.abs(z[at]) - settings.l1, 0)
        return -signal / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    for _ in range(settings.epochs):
        for at, label in examples:
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            more = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(more) - np.sqrt(n[at])) / settings.alpha * w
            n[at] = more
    used = np.flatnonzero(np.abs(z) > settings.l1)
    return Model(used, weights(used))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        max_docs: int = 20_000, shard_docs: int = 5_000, settings: Settings = Settings()) -> Model | None:
    """Learn from the texts of ``docs`` that ``labels`` marks 0 or 1; None without any."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where(
        "id IS NOT NULL AND label IS NOT NULL")
    n_known = known.count()
    share, shards = max_docs / max(n_known, 1), max(1, min(n_known, max_docs) // shard_docs)
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * share)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # about max_docs ids and labels, whatever the size of the tables
    sample = texts.join(F.broadcast(chosen), "id").repartition(shards, "id").sortWithinPartitions(F.xxhash64("id"), "text", "label")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = list(_examples(batches))
        if examples:
            model = ftrl(examples, settings)
            yield pa.RecordBatch.from_arrays([pa.array([model.slots.tolist()]), pa.array([model.weights.tolist()])],
                                             names=["slots", "weights"])

    parts = sample.select("text", "label").mapInArrow(learn, "slots array<bigint>, weights array<double>").collect()
    if not parts:
        return None
    slots, place = np.unique(np.concatenate([p.slots for p in parts]).astype(np.int64), return_inverse=True)
    return Model(slots, np.bincount(place, np.concatenate([p.weights for p in parts])) / len(parts))


def score(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with ``score``, the probability (0 to 1) that it is toxic."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model is None:
        return texts.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in batches:
            for block in words.blocks(batch.column("text"), LETTERS):
                n = len(block.counts)
                slots, of = _features(block)
                counts = table[slots] != 0
                once = np.unique(of[counts] * np.int64(SLOTS) + slots[counts])
                total = np.bincount(once // SLOTS, table[once % SLOTS], n) + table[BIAS]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(block.first, n), pa.array(1 / (1 + np.exp(-total)))],
                                                 names=["id", "score"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(rows, f"id {kind}, score double").withColumnRenamed("id", id_col)

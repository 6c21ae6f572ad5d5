"""Language identification with error-correcting output codes.

Every language gets a codeword. For each bit one binary n-gram classifier tells the
languages with a 1 from those with a 0: it weighs hashed byte n-grams by how much more
frequent they are on one side. Decoding adds up, for each codeword, the logistic loss of
every bit's evidence, weighted by how well that bit separates its sides, and takes the
codeword of least loss. Close runners-up flag the answer as ambiguous.

A model is fitted on a sample of at most about ``max_docs`` labelled texts, shared evenly
between the languages and chosen by a hash of the text. Prediction reads whole texts.

Defined results: texts without a letter, null and empty texts are ``und`` with score 0;
null or blank labels are not learned; without any label everything is ``und``; repeated
rows are predicted alike; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm import words

UNKNOWN = "und"
SLOTS = 1 << 15
LENGTHS = (2, 3)
AMBIGUOUS_BELOW = 0.75

_code = np.arange(256)
#: lower-case ASCII letters and all bytes of other characters; the rest are spaces
LETTERS = np.where(((words.LOWER >= 97) & (words.LOWER <= 122)) | (_code >= 128), words.LOWER, 32).astype(np.uint8)


@dataclass(frozen=True)
class Model:
    languages: list[str]
    codes: np.ndarray      # languages x bits, -1 or 1
    weights: np.ndarray    # n-gram slots x bits
    strength: np.ndarray   # weight of each bit in decoding


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """Codewords of ``n`` languages: all ways to split up to five in two, or random
    splits, of which more keep codewords far apart."""
    if n <= 5:
        bits = [(1, *rest) for rest in product((-1, 1), repeat=n - 1) if -1 in rest] or [(1,) * n]
        return np.array(bits).T
    bits = int(12 * np.ceil(np.log2(n)))
    return np.random.default_rng(seed).permuted(np.where(np.arange(n)[:, None] % 2, 1, -1).repeat(bits, axis=1), axis=0)


def _grams(block: words.Block) -> tuple[np.ndarray, np.ndarray]:
    """Slot and row of every n-gram that holds a letter. Words are ringed by spaces."""
    counts = block.ends - block.starts + 2
    edges = np.concatenate([[0], np.cumsum(counts)])
    text = np.full(edges[-1], 32, np.int64)
    within = np.arange(edges[-1]) - np.repeat(edges[:-1], counts)
    letters = (within > 0) & (within < np.repeat(counts, counts) - 1)
    text[letters] = block.data[(np.repeat(block.starts, counts) + within - 1)[letters]]
    rows, slots = np.repeat(block.rows(), counts), []
    left = np.repeat(edges[1:], counts) - np.arange(edges[-1])
    for n in LENGTHS:
        value = text.copy()
        for i in range(1, n):
            value[:-i] = value[:-i] * 256 + text[i:]
        value = (value * 2654435761 + n * 40503 >> 9) % SLOTS
        slots.append(np.where(left >= n, value, -1))
    return np.concatenate(slots), np.tile(rows, len(LENGTHS))


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch.column("lang").to_pylist()
        for block in words.blocks(batch.column("text"), LETTERS):
            slots, rows = _grams(block)
            of = np.array(labels[block.first:block.first + len(block.counts)])
            for lang in set(of.tolist()):
                mine = slots[(of == lang)[rows] & (slots >= 0)]
                counts[lang] = counts.get(lang, 0) + np.bincount(mine, minlength=SLOTS)
    if counts:
        yield pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array([c.astype(np.int64).tobytes() for c in counts.values()])],
                                         names=["lang", "counts"])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_docs: int = 20_000) -> Model | None:
    """Fit on a bounded sample of ``labelled``; None if nothing has a label."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text IS NOT NULL AND trim(lang) <> ''")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_docs / len(sizes) / n))))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])
    counts = {lang: np.full(SLOTS, 0.5) for lang in sorted(sizes)}
    for r in sample.repartition(8).mapInArrow(_count_rows, "lang string, counts binary").toLocalIterator():
        counts[r["lang"]] += np.frombuffer(r["counts"], np.int64)

    shares = np.array([c / c.sum() for c in counts.values()])
    codes = codewords(len(shares))
    ones, zeros = ((codes == side).T / np.maximum((codes == side).sum(0), 1)[:, None] @ shares for side in (1, -1))
    weights = np.log(np.maximum(ones, 1e-12) / np.maximum(zeros, 1e-12)).T if len(shares) > 1 else np.ones((SLOTS, 1))
    strength = ((ones - zeros).T * weights).sum(0) if len(shares) > 1 else np.ones(1)
    return Model(list(counts), codes, weights.astype(np.float32), strength / strength.sum())


def _evidence(block: words.Block, weights: np.ndarray) -> np.ndarray:
    """Sum of the n-gram weights of each document and bit, over the root of their number."""
    slots, rows = _grams(block)
    rows, slots = rows[slots >= 0], slots[slots >= 0]
    n = len(block.counts)
    total = np.stack([np.bincount(rows, weights[slots, bit], n) for bit in range(weights.shape[1])], axis=1)
    return total / np.sqrt(np.maximum(np.bincount(rows, minlength=n), 1))[:, None]


def identify(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("has_letter").to_numpy(zero_copy_only=False)
            for block in words.blocks(batch.column("text"), LETTERS):
                n = len(block.counts)
                margin = _evidence(block, model.weights)[:, None, :] * model.codes[None]
                loss = (np.logaddexp(0, -margin) * model.strength).sum(2)
                chance = np.exp(loss.min(1, keepdims=True) - loss)
                chance /= chance.sum(1, keepdims=True)
                best, some = chance.argmax(1), known[block.first:block.first + n]
                score = np.where(some, chance.max(1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first, n),
                     pa.array(np.where(some, np.array(model.languages, object)[best], UNKNOWN), pa.string()),
                     pa.array(score), pa.array(score < AMBIGUOUS_BELOW)], names=["id", "lang_pred", "score", "ambiguous"])

    if model is None:
        return texts.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                            F.lit(True).alias("ambiguous"))
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(rows, f"id {kind}, lang_pred string, score double, ambiguous boolean")
            .withColumnRenamed("id", id_col))

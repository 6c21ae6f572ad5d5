"""Exact similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets is at least
``PERCENT`` / 100. Such sets must share an n-gram among the first ``n - ceil(0.8 n) + 1``
of each (its prefix) under any common order; the order used here puts rare ones first,
so that most documents have nothing but unique n-grams there and need no comparison.

1. Documents with equal sets become one class, named by its smallest id.
2. A sketch of at most ``MAX_CELLS`` cells decides the order. A cell counts the documents
   of all n-grams that hash to it, so it never counts too low: an n-gram counted once is
   in no other document and is left out before anything is shuffled. Any order that is the
   same for all documents gives exact results, so the sketch need not be. Where the corpus
   outgrows it, unique n-grams are no longer recognised and whole prefixes, a fifth of all
   n-grams, are compared; common phrases still come last.
3. Each prefix n-gram has a leader, the smallest class that holds it. A class is first
   compared with the leader it meets most often. Only classes which that leaves in
   different components are then compared with each other, after length, positional and
   suffix filters. A large group of near copies so costs about one comparison per member,
   and no link between components is lost. The suffix filter bounds the number of n-grams
   that only one of two sets has: each set comes with the parities of its n-grams in
   ``PARITY_BITS`` bins, and a bin of different parity holds at least one such n-gram.
4. Each pair is verified once on whole texts, after a second suffix filter on the halves
   of the two sorted sets.

Defined results: A-Z count as a-z; a text of fewer words than an n-gram has its whole
sequence as its only member; a text without words and a null text are empty and linked
with nothing; rows repeated under one id count as one document with one of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm import words
from staylens.llm.columns import few_ids
from staylens.llm.components import components
from staylens.sources.scratch import written

N_GRAM = 5
PERCENT = 80
PARITY_BITS = 1024
MAX_CELLS = 1 << 26  # half a byte each when sent to the tasks
SLICES = 64
#: number of documents (up to 255) to one of 16 levels: exact up to 7, then coarser
LEVELS = np.array([n if n < 8 else min(15, int(8 + np.log(n / 8) / np.log(1.6))) for n in range(256)], np.uint8)


def n_gram_sets(block: words.Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all documents of the block, by document and hash, and
    the edges between documents."""
    hashes, rows = block.hashes(), block.rows()
    grams = words.windows(hashes, N_GRAM)
    inside = words.inside(block.offsets, N_GRAM, len(grams))
    grams, of = grams[inside], rows[:len(grams)][inside]
    short = np.flatnonzero((block.counts > 0) & (block.counts < N_GRAM))
    whole = [words.windows(hashes[a:b], b - a)[0] ^ np.uint64(b - a) for a, b in zip(block.offsets[short], block.offsets[short + 1], strict=True)]
    grams, of = np.concatenate([grams, np.array(whole, np.uint64)]), np.concatenate([of, short])
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    return grams[new], np.searchsorted(of[new], np.arange(len(block.counts) + 1))


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return (total[edges[1:]] - total[edges[:-1]]).view(np.int64)


def _parities(grams: np.ndarray, edges: np.ndarray) -> pa.ListArray:
    """For each document, whether its n-grams in each bin are odd in number, as 64-bit words."""
    n = len(edges) - 1
    bins = np.repeat(np.arange(n) * PARITY_BITS, np.diff(edges)) + (words.mix(grams) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = (np.bincount(bins, minlength=n * PARITY_BITS) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * (PARITY_BITS // 64)),
                                    pa.array(np.packbits(odd).view(np.int64)))


def _prefix(n: np.ndarray) -> np.ndarray:
    return n - (PERCENT * n + 99) // 100 + 1


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in words.blocks(batch.column("text"), words.LOWER):
            grams, edges = n_gram_sets(block)
            n = np.diff(edges)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(block.first, len(n)), pa.array(n), pa.array(_sums(words.mix(grams), edges)),
                 pa.array(_sums(words.mix(~grams), edges)), _parities(grams, edges)],
                names=["id", "n", "set_a", "set_b", "parities"])


def _cells(grams: np.ndarray, n_cells: int) -> np.ndarray:
    return (grams >> np.uint64(65 - n_cells.bit_length())).astype(np.int64)


def _sketch(texts: DataFrame, n_cells: int) -> np.ndarray:
    """Levels of all cells, two to a byte. Every task counts on its own; slices of the counts
    are added up one after the other, so that a task holds one slice at a time."""
    width = n_cells // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.uint8)
        for batch in batches:
            for block in words.blocks(batch.column("text"), words.LOWER):
                cells, times = np.unique(_cells(n_gram_sets(block)[0], n_cells), return_counts=True)
                counts[cells] = np.minimum(counts[cells] + times, 255)
        for i, part in enumerate(counts.reshape(SLICES, width)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([pa.compress(part, "zstd", asbytes=True)])],
                                                 names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(number: int, total: np.ndarray) -> pa.RecordBatch:
            levels = LEVELS[total]
            pairs = pa.compress(levels[::2] | levels[1::2] << 4, "zstd", asbytes=True)
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([pairs])], names=["slice", "levels"])
        number, total = None, None
        for batch in batches:
            for i, counts in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
                if i != number:
                    if number is not None:
                        yield packed(number, total)
                    number, total = i, np.zeros(width, np.int64)
                total = np.minimum(total + np.frombuffer(pa.decompress(counts.as_py(), width, "zstd"), np.uint8), 255)
        if number is not None:
            yield packed(number, total)

    sums = (texts.select("text").mapInArrow(count, "slice int, counts binary").repartition(SLICES, "slice")
            .sortWithinPartitions("slice").mapInArrow(add, "slice int, levels binary"))
    out = np.zeros((SLICES, width // 2), np.uint8)
    for r in sums.toLocalIterator():
        out[r["slice"]] = np.frombuffer(pa.decompress(r["levels"], width // 2, "zstd"), np.uint8)
    return out.ravel()


def _shared_prefixes(texts: DataFrame, kind: str, n_cells: int, shared: Broadcast) -> DataFrame:
    """id and n of every document whose prefix may share n-grams with others, with these
    ``grams`` and the place ``at`` of the first of them in the document's order (rare first)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = shared.value
        for batch in batches:
            for block in words.blocks(batch.column("text"), words.LOWER):
                grams, edges = n_gram_sets(block)
                n, of, cells = np.diff(edges), np.repeat(np.arange(len(edges) - 1), np.diff(edges)), _cells(grams, n_cells)
                level = sketch[cells >> 1] >> (cells & 1).astype(np.uint8) * np.uint8(4) & np.uint8(15)
                unique = np.bincount(of[level < 2], minlength=len(n))
                left = np.maximum(_prefix(n) - unique, 0) * (n > 0)
                rest = (level > 1) & (left > 0)[of]
                grams, of = grams[rest], of[rest]
                order = np.argsort(of * 16 + level[rest], kind="stable")  # n-grams of a document are sorted already
                grams, of = grams[order], of[order]
                starts = np.searchsorted(of, np.arange(len(n)))
                sent = np.arange(len(of)) - starts[of] < left[of]
                found = np.flatnonzero(left)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(left[found])]).astype(np.int32)),
                                                 pa.array(grams[sent].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first, len(n)).take(pa.array(found)), pa.array(n[found]), pa.array(unique[found]), lists],
                    names=["id", "n", "at", "grams"])
    return texts.mapInArrow(rows, f"id {kind}, n long, at long, grams array<long>")


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    # intersection i of sets with n members in all: 100 i >= PERCENT (n - i)
    least = -(-PERCENT * (len(a) + len(b)) // (100 + PERCENT))
    middle = a[len(a) // 2]
    cut_a, cut_b = np.searchsorted(a, middle), np.searchsorted(b, middle)
    if min(cut_a, cut_b) + min(len(a) - cut_a, len(b) - cut_b) < least:
        return False
    return len(np.intersect1d(a, b, assume_unique=True)) >= least


def _verify(pairs: DataFrame, texts: DataFrame, kind: str) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column: pa.Array) -> Iterator[np.ndarray]:
            for block in words.blocks(column, words.LOWER):
                grams, edges = n_gram_sets(block)
                yield from (grams[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True))
        for batch in batches:
            same = [_similar(a, b) for a, b in zip(sets(batch.column("text_a")), sets(batch.column("text_b")), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    named = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")
    involved = texts.join(few_ids(named), "id", "left_semi").dropDuplicates(["id"])
    return (pairs.join(involved.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(involved.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(rows, f"a {kind}, b {kind}"))


def _apart(prefixes: DataFrame, parities: DataFrame) -> DataFrame:
    """Pairs (a, b) from different components that pass the length, positional and suffix
    filters, once for each n-gram that their prefixes share."""
    mixed = prefixes.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    sides = prefixes.join(mixed, "gram", "left_semi").join(parities, "id")
    differ = " + ".join(f"bit_count(x.parities[{i}] ^ y.parities[{i}])" for i in range(PARITY_BITS // 64))
    return sides.alias("x").join(sides.alias("y"), F.expr(
        f"x.gram = y.gram AND x.id < y.id AND x.component <> y.component"
        f" AND 100 * least(x.n, y.n) >= {PERCENT} * greatest(x.n, y.n)"
        f" AND {100 + PERCENT} * least(x.n - x.at, y.n - y.at) >= {PERCENT} * (x.n + y.n)"
        f" AND {100 + PERCENT} * ({differ}) <= {100 - PERCENT} * (x.n + y.n)")).select(
            F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable by links, itself included."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signatures = written(texts.mapInArrow(_signatures, f"id {kind}, n long, set_a long, set_b long, parities array<long>"), "signatures")

    full = signatures.where("n > 0 AND id IS NOT NULL")
    classes = full.groupBy("set_a", "set_b").agg(F.min("id").alias("class"))
    copies = written(full.select("id", "set_a", "set_b").join(classes, ["set_a", "set_b"]).where("id <> class").select("id", "class").distinct(), "copies")
    total = full.agg(F.sum("n")).first()[0] or 0
    n_cells = min(MAX_CELLS, max(2 * SLICES, 1 << int(total).bit_length()))
    sketch = docs.sparkSession.sparkContext.broadcast(_sketch(texts, n_cells))
    once = _shared_prefixes(texts, kind, n_cells, sketch).where("id IS NOT NULL").join(copies, "id", "left_anti").dropDuplicates(["id"])
    prefixes = written(once.select("id", "n", F.posexplode("grams").alias("place", "gram"), "at")
                       .select("id", "n", "gram", (F.col("at") + F.col("place")).alias("at")), "prefixes")
    sketch.destroy()  # or the Python workers keep it

    # sizes within one band are similar enough to link
    band = F.floor(F.log("n") / F.log(F.lit(100 / PERCENT)) + 1e-9)
    groups = prefixes.withColumn("band", band)
    leaders = groups.groupBy("gram", "band").agg(F.min("id").alias("a"))
    near = written(groups.join(leaders, ["gram", "band"]).where("id <> a").groupBy(F.col("id").alias("b"), "a").count()
                   .groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b"), "near")
    led = components(_verify(near, texts, kind))

    open_ = prefixes.join(led, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = _apart(open_, full.select("id", "parities").dropDuplicates(["id"])).distinct()
    rest = _verify(written(apart.join(near, ["a", "b"], "left_anti"), "apart"), texts, kind)

    tied = led.select(F.col("component").alias("a"), F.col("id").alias("b"))
    found = components(tied.union(rest)).withColumnRenamed("id", "class")
    return (signatures.select("id", "n").join(copies, "id", "left").withColumn("class", F.coalesce("class", "id"))
            .join(found, "class", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "class").alias("component_id")))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that link to one with a smaller id, directly or
    through others."""
    found = link_documents(docs, id_col, text_col)
    later = written(found.where(F.col(id_col) > F.col("component_id")).select(F.col(id_col).alias("_later")).distinct(), "later")
    return docs.join(few_ids(later), docs[id_col] == later["_later"], "left_anti")

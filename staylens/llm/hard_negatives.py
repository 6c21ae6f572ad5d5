"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

A score is the inner product of two vectors, each component first multiplied by ``scale``
and rounded down, so that scores are whole numbers and ties are exact.

The vectors are packed into R-trees by sort-tile-recursive packing: sorted by label and
first component they are dealt into tiles of about ``tile_rows`` rows, and within a tile
sorted and sliced by one component after the other. The bounding box of a node gives an
interval for every product of components, and so for the score of anything in it. A search
takes the box with the highest bound first and skips boxes outside the wanted range of
scores or strictly below the last of the best rows so far. The answer is exact.

Anchors are a stated query set. They visit the tiles in blocks; each visit returns its best
rows, and the best of these are taken. The first search finds the positives of an anchor,
the second the negatives in the score window of each positive.

Defined results: rows with a null label or vector or with a null or non-finite component
take no part; missing components of a shorter vector count as 0; rows with the anchor's id
are never its partners; of a repeated anchor id the row with the smallest label and vector
is the anchor, other repeated rows count as often as they occur; ids are whole numbers, and
scores must fit into 64 bits; extra columns are ignored.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.sources.scratch import written

LEAF_ROWS = 256
FANOUT = 16
ANCHOR_BLOCK = 1024


def _packed(vectors: np.ndarray, rows: np.ndarray, by: np.ndarray) -> np.ndarray:
    """``rows`` sorted by the first component of ``by``, cut into slabs, and each slab
    packed by the rest."""
    leaves = -(-len(rows) // LEAF_ROWS)
    if leaves < 2 or not len(by):
        return rows
    rows = rows[np.argsort(vectors[rows, by[0]], kind="stable")]
    slab = -(-leaves // int(np.ceil(leaves ** (1 / len(by))))) * LEAF_ROWS
    return np.concatenate([_packed(vectors, rows[i:i + slab], by[1:]) for i in range(0, len(rows), slab)])


@dataclass(frozen=True)
class Tree:
    """Packed rows and, from the leaves to the root, the boxes over them. Node ``i`` of a
    level covers what starts at ``starts[i]`` in the level below."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def pack(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
        order, starts = [], []
        for label in np.unique(labels):  # a leaf has one label
            own = np.flatnonzero(labels == label)
            by = np.argsort(-vectors[own].astype(float).std(0), kind="stable")[:max(1, (len(own) // LEAF_ROWS).bit_length())]
            starts.append(np.arange(0, len(own), LEAF_ROWS) + sum(map(len, order)))
            order.append(_packed(vectors, own, by))
        order, starts = np.concatenate(order), np.concatenate(starts)
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        low, high, first, last, levels = vectors, vectors, labels, labels, []
        while True:
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            first, last = np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts)
            levels.append((np.append(starts, len(levels[-1][1]) if levels else len(ids)), low, high, first, last))
            if len(low) == 1:
                return cls(ids, labels, vectors, levels)
            starts = np.arange(0, len(low), FANOUT)

    def numeric(self, largest: float) -> Tree:
        """Numbers in which products with components up to ``largest`` stay exact."""
        most = float(np.abs(self.vectors.astype(float)).max(initial=0)) * largest * max(1, self.vectors.shape[1])
        kind = np.float64 if most < 2 ** 53 else object
        return Tree(self.ids, self.labels, self.vectors.astype(kind),
                    [(starts, low.astype(kind), high.astype(kind), *rest) for starts, low, high, *rest in self.levels])

    def search(self, own_id: int, label: int, vector: np.ndarray, same: bool, k: int,
               ranges: list[tuple[float, float]]) -> list[list[tuple[int, int]]]:
        """For each range of scores the best ``k`` rows (score, id) with the same label, or
        with another one."""
        width = self.vectors.shape[1]
        vector = np.pad(vector, (0, max(0, width - len(vector))))[:width].astype(self.vectors.dtype)
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        best: list[list[tuple[int, int]]] = [[] for _ in ranges]
        floors = [low for low, _ in ranges]  # scores below are of no use
        queue = [(-np.inf, len(self.levels), 0)]
        while queue and -queue[0][0] >= min(floors):
            _, level, node = heapq.heappop(queue)
            if level:
                children = slice(0, 1) if level == len(self.levels) else slice(*self.levels[level][0][node:node + 2])
                _, low, high, first, last = (part[children] for part in self.levels[level - 1])
                most, least = high @ up + low @ down, low @ up + high @ down
                fits = (first <= label) & (label <= last) if same else (first != label) | (last != label)
                wanted = np.zeros(len(most), bool)
                for floor, (_, top) in zip(floors, ranges, strict=True):
                    wanted |= (most >= floor) & (least <= top)
                for i in np.flatnonzero(fits & wanted):
                    heapq.heappush(queue, (-most[i], level - 1, children.start + int(i)))
                continue
            rows = slice(*self.levels[0][0][node:node + 2])
            scores, ids = self.vectors[rows] @ vector, self.ids[rows]
            useful = (scores >= min(floors)) & (ids != own_id)
            scores, ids = scores[useful], ids[useful]
            for j, (_, top) in enumerate(ranges):
                inside = (scores >= floors[j]) & (scores <= top)
                if inside.any():
                    found = zip(-scores[inside], ids[inside], strict=True)
                    merged = heapq.nsmallest(k, [*((-s, i) for s, i in best[j]), *((int(s), int(i)) for s, i in found)])
                    best[j] = [(-s, i) for s, i in merged]
                    if len(merged) == k:
                        floors[j] = max(floors[j], best[j][-1][0])
        return best


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Lists as rows of one matrix of the smallest whole-number type, padded with 0."""
    values, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
    lengths = np.diff(ends, prepend=0)
    width = int(lengths.max(initial=0))
    out = np.zeros((len(lengths), max(width, 1)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    kinds = (np.int16, np.int32, np.int64)
    return out.astype(next(t for t in kinds if t == np.int64 or (len(values) == 0 or np.abs(values).max() < np.iinfo(t).max)))


def _tiles(tile_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), []

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            tree = Tree.pack(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"].combine_chunks()))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([pickle.dumps(tree)])], names=["tile", "tree"])

        for batch in batches:
            while batch.num_rows:
                room = 2 * tile_rows - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) >= 2 * tile_rows:
                    yield packed()
        if held:
            yield packed()
    return rows


def _anchor_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, ANCHOR_BLOCK):
            rows = batch.slice(i, ANCHOR_BLOCK).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(rows)])], names=["anchors"])


def _visit(anchors: DataFrame, tiles: DataFrame, n_tiles: int, same: bool, k: int,
           low_percent: int = 0, high_percent: int = 0) -> DataFrame:
    """Best ``k`` partners of every anchor (and positive) in every tile."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, anchors in zip(batch.column("tree"), batch.column("anchors"), strict=True):
                block, found = pickle.loads(anchors.as_py()), []
                tree = pickle.loads(tree.as_py()).numeric(float(max((abs(x) for a in block for x in a["vector"]), default=0)))
                for a in block:
                    positives = [(0, 0)] if same else [(p["score"], p["id"]) for p in a["positives"]]
                    ranges = [(-np.inf, np.inf)] if same else [
                        (-(-low_percent * s // 100), high_percent * s // 100) for s, _ in positives]
                    best = tree.search(a["id"], a["label"], np.array(a["vector"]), same, k, ranges)
                    found += [(a["id"], p, s, i, score) for (s, p), own in zip(positives, best, strict=True) for score, i in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in (zip(*found, strict=True) if found else [[]] * 5)],
                    names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    blocks = anchors.mapInArrow(_anchor_blocks, "anchors binary").withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
    pairs = blocks.repartition(n_tiles, "tile").join(tiles.repartition(n_tiles, "tile").hint("shuffle_hash"), "tile")
    return pairs.select("anchors", "tree").mapInArrow(
        rows, "anchor_id long, positive_id long, positive_score long, id long, score long")


def mine(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100, scale: int = 256,
         tile_rows: int = 8192) -> DataFrame:
    """For every row that ``anchors`` is true of and each of its best ``positives`` rows of
    the same label: the best ``negatives`` rows of other labels that score ``low_percent`` to
    ``high_percent`` of the positive, ranked from 1. Equal scores go by smaller id."""
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("x"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull()
        & ~F.exists("x", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))).select(
        "id", "label", "is_anchor", F.transform("x", lambda x: F.floor(x * scale)).alias("vector"))
    spread = usable.repartitionByRange(max(1, vectors.count() // tile_rows), "label", F.get("vector", F.lit(0)), "id")
    tiles = written(spread.select("id", "label", "vector").mapInArrow(_tiles(tile_rows), "tile int, tree binary"), "tiles")
    n_tiles = (tiles.agg(F.max("tile")).first()[0] or 0) + 1

    chosen = written(usable.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                     .select("id", "row.*"), "anchors")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = (_visit(chosen, tiles, n_tiles, True, positives).withColumn("place", F.row_number().over(by_score))
            .where(F.col("place") <= positives).groupBy(F.col("anchor_id").alias("id"))
            .agg(F.collect_list(F.struct("score", F.col("id"))).alias("positives")))
    window = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    found = _visit(chosen.join(near, "id"), tiles, n_tiles, False, negatives, low_percent, high_percent)
    return (found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))

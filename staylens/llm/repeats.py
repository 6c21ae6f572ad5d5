"""Remove passages that already occur in an earlier document.

A phrase is ``window`` consecutive words. A word goes when a phrase that covers it
also occurs in a document with a smaller id; phrases are judged on the input, not on
what earlier removals leave.

1. Every window is represented by its smallest hash of ``ANCHOR`` words, so equal
   windows have equal anchors while a document has few anchors. Anchors found in one
   document only are dropped by one aggregation.
2. Windows with a recurring anchor are hashed whole; one aggregation confirms which
   phrases recur and gives the first document of each.
3. For each block of documents the fewest confirmed phrases that cover everything to
   remove are compiled into one Aho-Corasick automaton. All documents of the block
   stream through it, and each phrase found in a later document than its first one is
   cut out. The automaton matches text, and its size follows the block, not the corpus.

Defined results: a null text has no words; a text shorter than the window stays whole;
rows repeated under one id do not remove each other; a null id is never a source and
its text stays whole. Rows that share an id must hold the same text. Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from staylens.llm import words
from staylens.sources.scratch import written

ANCHOR = 8


def _anchors(block: words.Block, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of the block's windows and the anchor of each."""
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    short = min(ANCHOR, window)
    found = words.sliding_min(words.windows(hashes, short), window - short + 1)
    starts = np.flatnonzero(words.inside(block.offsets, window, len(found)))
    return starts, found[starts]


def _anchor_rows(window: int, out: pa.Schema):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column("text")):
                starts, anchors = _anchors(block, block.hashes(), window)
                row = block.rows()[starts]
                new = np.ones(len(starts), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
                ids = batch.column("id").take(pa.array(block.first + row[new]))
                yield pa.RecordBatch.from_arrays([pa.array(anchors[new].view(np.int64)), ids], schema=out)
    return rows


def _window_rows(window: int, out: pa.Schema):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            busy = np.flatnonzero(batch.column("anchors").is_valid())
            batch = batch.take(pa.array(busy))
            recurring = np.unique(batch.column("anchors").flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
            for block in words.blocks(batch.column("text")):
                hashes = block.hashes()
                starts, anchors = _anchors(block, hashes, window)
                starts = starts[np.isin(anchors, recurring)]
                row = block.rows()[starts]
                whole = words.windows(hashes, window)[starts] if len(starts) else np.empty(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(whole.view(np.int64)), batch.column("id").take(pa.array(block.first + row)),
                     pa.array((starts - block.offsets[row]).astype(np.int32))], schema=out)
    return rows


def _cover(starts: np.ndarray, window: int) -> list[int]:
    """Indexes of the fewest windows that cover what all windows at the sorted
    ``starts`` cover."""
    chosen, i = [], 0
    while i < len(starts):
        chosen.append(i)
        last = int(np.searchsorted(starts, starts[i] + window, side="right")) - 1
        i = last if last > i else i + 1
    return chosen


def _strip(window: int, out: pa.Schema):
    def phrases(parts: list[list[bytes]], repeats: list) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for text, found in zip(parts, repeats, strict=True):
            if found:
                found = sorted({r["start"]: r["first_id"] for r in found}.items())
                for i in _cover(np.array([start for start, _ in found]), window):
                    start, first = found[i]
                    automaton.add_word(f" {b' '.join(text[start:start + window]).decode()} ", first)
        if len(automaton):
            automaton.make_automaton()
        return automaton

    def keep(text: list[bytes], own, automaton: ahocorasick.Automaton) -> list[bytes]:
        plain = f" {b' '.join(text).decode()} "
        ends = [end for end, first in automaton.iter(plain) if first < own]
        if not ends:
            return text
        spaces = np.cumsum([len(word.decode()) + 1 for word in text])
        removed = np.zeros(len(text) + 1, np.int64)
        last = np.searchsorted(spaces, ends) + 1
        np.add.at(removed, last - window, 1)
        np.add.at(removed, last, -1)
        return [word for word, gone in zip(text, np.cumsum(removed), strict=False) if not gone]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            for block in words.blocks(batch.column("text")):
                own = ids.slice(block.first, len(block.counts))
                texts = [block.words(a, b) for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
                automaton = phrases(texts, batch.column("repeats").slice(block.first, len(texts)).to_pylist())
                kept = texts
                if len(automaton):
                    kept = [keep(text, i, automaton) if i is not None and len(text) >= window else text
                            for text, i in zip(texts, own.to_pylist(), strict=True)]
                removed = [len(a) - len(b) for a, b in zip(texts, kept, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(block.counts), pa.array(removed, pa.int64()),
                     pa.array([b" ".join(k).decode() for k in kept], pa.string())], schema=out)
    return rows


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and
    ``kept_text``, the words that stay joined by single spaces."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    id_type = to_arrow_type(texts.schema["id"].dataType)

    anchors = written(texts.where("id IS NOT NULL").mapInArrow(
        _anchor_rows(window, pa.schema([("anchor", pa.int64()), ("id", id_type)])), f"anchor long, id {kind}"),
        "anchors")
    recurring = anchors.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    of_doc = anchors.join(recurring.select("anchor"), "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))

    # both joins below deal the texts by id, so they share one shuffle of them
    places = texts.join(of_doc.hint("shuffle_hash"), "id", "left").mapInArrow(
        _window_rows(window, pa.schema([("phrase", pa.int64()), ("id", id_type), ("start", pa.int32())])),
        f"phrase long, id {kind}, start int")
    confirmed = places.groupBy("phrase").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    repeats = (places.join(confirmed.where("first_id < last_id"), "phrase").where("id > first_id")
               .groupBy("id").agg(F.collect_list(F.struct("start", "first_id")).alias("repeats")))

    out = pa.schema([("id", id_type), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])
    return (texts.join(repeats.hint("shuffle_hash"), "id", "left")
            .mapInArrow(_strip(window, out), f"id {kind}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))

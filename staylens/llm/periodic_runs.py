"""Stretches of text that repeat themselves, such as a sentence pasted over and over.

A run is a stretch of consecutive words in which words one period apart are identical, as
long as it can be, with its smallest period. Runs are found by a sparse dynamic programme
over diagonals. Each word looks up its latest earlier occurrence in equal context; the
distance between the two is the diagonal it lies on. The match length of a diagonal grows
while the next words stay on it, and when it ends with sufficient length, the run is out.

Of all earlier occurrences only the latest in a context of 2^k words counts, for periods
over 2^(k-1) and up to 2^k. This loses nothing: a run of three periods holds two more
periods of matches, and if a closer occurrence had the same context, the run would have a
smaller period. So a text of n words takes n log n steps even if all its words are equal.

Defined results: null and empty texts have no words and no runs; rows are judged one by
one, so repeated rows get equal results; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from staylens.llm import words

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _lags(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key the place of its latest earlier equal (-1: none), and whether it
    has an equal at all."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, recurs = np.full(len(keys), -1), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = order[:-1][same]
    recurs[order[1:][same]] = recurs[order[:-1][same]] = True
    return earlier, recurs


def find_runs(hashes: np.ndarray, min_words: int = 24, min_periods: int = 3) -> np.ndarray:
    """Start, length and period of every run of at least ``min_words`` words and
    ``min_periods`` (three or more) periods, in order of start, then period."""
    # every run matches on its diagonal for at least this many words
    context = 1 << (-(-min_words * (min_periods - 1) // min_periods)).bit_length() - 1
    shortest, found = 0, [np.empty((0, 3), np.int64)]
    keys = words.windows(hashes, context)
    at = np.arange(len(keys))
    while len(at):
        earlier, recurs = _lags(keys[at])
        lag = np.where(earlier >= 0, at - at[earlier], 0)
        active = (lag > shortest) & (lag <= context)
        place, lag = at[active], lag[active]
        ends = np.ones(len(place) + 1, bool)
        ends[1:-1] = (np.diff(place) != 1) | (np.diff(lag) != 0)
        first, last, period = place[ends[:-1]], place[ends[1:]], lag[ends[:-1]]
        length = last - first + context + period
        long_enough = length >= np.maximum(min_words, min_periods * period)
        found.append(np.stack([first - period, length, period], axis=1)[long_enough])

        # a context twice as long recurs only where both its halves do
        again = np.zeros(len(keys) + context, bool)
        again[at[recurs]] = True
        at = at[recurs]
        at = at[again[at + context]]
        keys[at] = words.mix(keys[at] * np.uint64(0x9E3779B97F4A7C15) + keys[at + context])
        shortest, context = context, 2 * context
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 24,
                  min_periods: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, its ``runs`` (start, length and
    period in words, counted from 0) and ``collapsed``, the text with only the first
    period of each run, words joined by single spaces."""
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    out = pa.schema([("id", to_arrow_type(texts.schema["id"].dataType)), ("n_words", pa.int64()),
                     ("runs", pa.list_(item)), ("collapsed", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column("text")):
                n = len(block.counts)
                # words of different documents never match
                salted = block.hashes() ^ words.mix(block.rows().astype(np.uint64) + np.uint64(1))
                runs = find_runs(salted, min_words, min_periods)
                start, length, period = runs.T
                edges = np.zeros(len(salted) + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                kept = np.cumsum(edges)[:-1] == 0
                texts = []
                for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True):
                    text = block.words(a, b)
                    if not kept[a:b].all():
                        text = [word for word, stays in zip(text, kept[a:b], strict=True) if stays]
                    texts.append(b" ".join(text).decode())
                of = np.searchsorted(block.offsets, start, side="right") - 1
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(start - block.offsets[of]), pa.array(length), pa.array(period)],
                                               fields=list(item)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first, n), pa.array(block.counts), lists, pa.array(texts, pa.string())],
                    schema=out)

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(rows, f"id {kind}, n_words bigint, runs array<{RUN}>, collapsed string")
            .withColumnRenamed("id", id_col))


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The result of ``collapse_runs`` in one flat row per document: the number of runs,
    the run with most periods (ties: the first, then the shorter period) and digests of
    the list of runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("periods"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return (found.select(F.col(id_col).alias("id"), "runs", "collapsed", best.alias("best"))
            .select(F.col("id").alias(id_col), F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
                    (-F.col("best.period")).alias("period"),
                    F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))

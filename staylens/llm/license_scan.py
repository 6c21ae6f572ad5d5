"""Find licence notices in texts, also when a few words differ.

The templates' word n-grams are winnowed (the smallest hash of every ``WINNOW``
consecutive ones is kept) into an inverted index. A text's n-grams that hit the index
propose a template and a place. If enough of them agree on the place, the template is
aligned with the text there, at most ``BAND`` words off the proposed diagonal. The result is
the share of the template's words that match and the characters they span. Close templates,
such as versions of one licence, share all other words, so the words in which they differ
decide between them.

Defined results: case and ASCII punctuation don't matter; null texts and texts without
words have no notices; of overlapping notices the one with the most matching words, less those
that only the template or only the text has, stays (on a tie the first by place, then by name); repeated rows are reported each time; extra
columns are ignored. The templates travel with the code and must fit in memory.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from staylens.llm import words
from staylens.llm.license_templates import NOTICES

N_GRAM = 3
WINNOW = 2
BAND = 6

_mark = np.isin(np.arange(256), [ord(c) for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"])
PLAIN = np.where(_mark, 32, words.LOWER).astype(np.uint8)


def _index(templates: list[tuple[str, str]]) -> tuple[list[tuple[str, list[bytes]]], dict[int, list[tuple[int, int]]]]:
    """Templates as words, and fingerprint -> (template, word position)."""
    texts, index = [], defaultdict(list)
    for t, (name, text) in enumerate(templates):
        block = next(words.blocks(pa.array([text]), PLAIN))
        texts.append((name, block.words(0, len(block.starts))))
        grams = words.windows(block.hashes(), N_GRAM)
        kept = set(words.sliding_min(grams, min(WINNOW, len(grams))).tolist()) if len(grams) else set()
        for at, gram in enumerate(grams.tolist()):
            if gram in kept:
                index[gram].append((t, at))
    return texts, dict(index)


def align(template: list[bytes], text: list[bytes], shift: int) -> tuple[int, int, int]:
    """Align the whole template with a part of ``text``, where word i of the template is
    expected near word i + ``shift``. Returns the number of equal words and the first and
    last of them in the text."""
    nothing = (0, 0, -1, -1)  # score, equal words, first, last
    above: dict[int, tuple[int, int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int, int]] = {}
        for j in range(max(0, i + shift - BAND), min(len(text), i + shift + BAND + 1)):
            score, equal, first, last = above.get(j - 1, nothing if i == 0 else (-i, 0, -1, -1))
            if word == text[j]:
                step = (score + 2, equal + 1, first if equal else j, j)
            else:
                step = (score - 1, equal, first, last)
            skipped = [(s[0] - 1, *s[1:]) for s in (above.get(j), row.get(j - 1)) if s]
            row[j] = max([step, *skipped], key=lambda s: s[0])
        above = row
    _, equal, first, last = max(above.values(), key=lambda s: s[0], default=nothing)
    return equal, first, last


def _scan(texts, index, min_coverage: float, out: pa.Schema):
    prints = np.sort(np.array(list(index), np.uint64))
    indexed = Counter(t for places in index.values() for t, _ in places)
    # a word that differs spoils at most N_GRAM fingerprints; half of the rest may go to inserted words
    needed = {t: max(1, (n - N_GRAM * int((1 - min_coverage) * len(texts[t][1]))) // 2) for t, n in indexed.items()}

    def proposals(text_hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """(template, diagonal) where enough fingerprints lie within the band."""
        diagonals = defaultdict(list)
        for at, gram in text_hits:
            for t, i in index[gram]:
                diagonals[t].append(at - i)
        found = []
        for t, shifts in diagonals.items():
            shifts = np.sort(shifts)
            places = np.unique(shifts)
            near = np.searchsorted(shifts, places + BAND, side="right") - np.searchsorted(shifts, places - BAND)
            last = -np.inf
            for shift in places[near >= needed[t]].tolist():
                if shift - last > BAND // 2:  # a closer one is within the band of the last
                    found.append((t, shift))
                    last = shift
        return found

    def notices(text: list[bytes], hits: list[tuple[int, int]]) -> list[tuple[int, str, float, int, int]]:
        found = []
        for t, shift in proposals(hits):
            name, template = texts[t]
            low = max(0, shift - BAND)
            part = text[low:shift + len(template) + BAND]
            if (Counter(template) & Counter(part)).total() < min_coverage * len(template):
                continue  # too few words in common, in whatever order
            equal, first, last = align(template, part, shift - low)
            if equal >= min_coverage * len(template):
                missing, extra = len(template) - equal, last - first + 1 - equal
                found.append((equal - missing - extra, name, equal / len(template), low + first, low + last))
        chosen = []
        for f in sorted(found, key=lambda f: (-f[0], f[3], f[1])):
            if all(f[4] < c[3] or f[3] > c[4] for c in chosen):
                chosen.append(f)
        return sorted(chosen, key=lambda f: f[3])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column("text"), PLAIN):
                grams = words.windows(block.hashes(), N_GRAM)
                hit = np.flatnonzero(np.isin(grams, prints) & words.inside(block.offsets, N_GRAM, len(grams)))
                of = np.searchsorted(block.offsets, hit, side="right") - 1
                characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)]) if len(hit) else None
                found = []
                for row in np.unique(of).tolist():
                    a, b = block.offsets[row], block.offsets[row + 1]
                    mine = [(at - a, gram) for at, gram in zip(hit[of == row].tolist(), grams[hit[of == row]].tolist(), strict=True)]
                    for _, name, coverage, first, last in notices(block.words(a, b), mine):
                        start, end = (characters[x] - characters[block.bounds[row]]
                                      for x in (block.starts[a + first], block.ends[a + last]))
                        found.append((block.first + row, name, coverage, start, end))
                ids = batch.column("id").take(pa.array([f[0] for f in found], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array([f[i] for f in found], out.field(i).type) for i in range(1, 5))], schema=out)
    return rows


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: dict[str, list[str]] = NOTICES, min_coverage: float = 0.8) -> DataFrame:
    """One row per notice found: the row's id, ``license``, ``coverage`` and the
    characters ``start`` to ``end`` (exclusive)."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    templates, index = _index([(name, text) for name, wordings in notices.items() for text in wordings])
    kind = texts.schema["id"].dataType
    out = pa.schema([("id", to_arrow_type(kind)), ("license", pa.string()), ("coverage", pa.float64()),
                     ("start", pa.int64()), ("end", pa.int64())])
    return (texts.mapInArrow(_scan(templates, index, min_coverage, out),
                             f"id {kind.simpleString()}, license string, coverage double, start long, end long")
            .withColumnRenamed("id", id_col))

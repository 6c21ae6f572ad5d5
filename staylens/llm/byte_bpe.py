"""Byte-level BPE encoding and decoding of whole text columns.

The vocabulary is a rank file (base64 token and rank per line), encoded with the
``tokenizers`` library. Byte-level BPE writes every byte as one printable character;
``BYTE_CHARS`` is that table, and decoding reads it backwards. A token may hold part of
a character: encoding reports the position of that character for each of its tokens,
and decoding joins the bytes of all tokens before it reads characters.

A piece always ends where white space follows other text, and where a run of letters
and digits ends. So a text is encoded in spans cut at such places, mostly single words,
and each worker keeps the tokens of the spans it has seen, up to ``SPANS_KEPT``.

Defined results: a null text counts as empty and gives no tokens; rows keep their ids,
nulls and repeats included; the other columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# \x1c-\x1f are white space to Python but not to the piece pattern
_WHITE = r"[^\S\x1c-\x1f]"
SPAN = re.compile(rf"{_WHITE}*[^\W_]+|{_WHITE}*(?:(?!{_WHITE})[\W_])+[^\W_]*|{_WHITE}+")
SPANS_KEPT = 120_000
SPANS_AT_ONCE = 5_000
ROWS_AT_ONCE = 200

_printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
_rest = [b for b in range(256) if b not in _printable]
BYTE_CHARS = {**{b: chr(b) for b in _printable}, **{b: chr(256 + i) for i, b in enumerate(_rest)}}


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that are merged last on the way to ``token``."""
    parts = [bytes([b]) for b in token]
    while len(parts) > 2:
        at = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def tokenizer_of(ranks: dict[bytes, int]) -> Tokenizer:
    def chars(token: bytes) -> str:
        return "".join(BYTE_CHARS[b] for b in token)

    merges = [tuple(map(chars, _halves(token, ranks))) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    tokenizer = Tokenizer(BPE({chars(t): r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = Sequence([Split(Regex(PIECE), "isolated"), ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


@lru_cache(maxsize=2)
def _encoder(saved: str, with_starts: bool) -> Callable[[set[str]], dict[str, bytes]]:
    """A function that returns the tokens of at least the given spans: their ids as
    int32 bytes, if wanted followed by as many character starts. One per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    tokenizer, known, before = Tokenizer.from_str(saved), {}, {}

    def learn(spans: set[str]) -> dict[str, bytes]:
        nonlocal known, before
        if len(known) > SPANS_KEPT:  # a span stays as long as it is used again
            known, before = {}, known
        missing = [span for span in spans if span not in known]
        known.update({span: before[span] for span in missing if span in before})
        new = [span for span in missing if span not in before]
        for a in range(0, len(new), SPANS_AT_ONCE):
            part = new[a:a + SPANS_AT_ONCE]
            found = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, np.int32)
            starts = np.array([a for a, _ in found.offsets], np.int32) if with_starts else ids[:0]
            edges = np.searchsorted(np.array(found.word_ids), np.arange(len(part) + 1)).tolist()
            for span, a, b in zip(part, edges[:-1], edges[1:], strict=True):
                known[span] = ids[a:b].tobytes() + starts[a:b].tobytes()
        return known
    return learn


def _lists(parts: list[bytes]) -> pa.ListArray:
    values = np.frombuffer(b"".join(parts), np.int32)
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def _starts(spans: list[str], within: list[bytes]) -> bytes:
    before = np.cumsum([0, *map(len, spans)])[:-1]
    return (np.frombuffer(b"".join(within), np.int32)
            + np.repeat(before, [len(w) // 4 for w in within]).astype(np.int32)).tobytes()


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
           with_starts: bool = True) -> DataFrame:
    """The id of every row with ``token_ids`` and, if wanted, ``token_starts``: the
    character of the text at which each token begins."""
    saved = tokenizer_of(ranks).to_str()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learn = _encoder(saved, with_starts)
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(a, ROWS_AT_ONCE)
                texts = [SPAN.findall(text or "") for text in part.column("text").to_pylist()]
                known = learn(set().union(*texts))
                ids, starts = [], []
                for spans in texts:
                    found = [known[span] for span in spans]
                    if with_starts:
                        starts.append(_starts(spans, [f[len(f) // 2:] for f in found]))
                        found = [f[:len(f) // 2] for f in found]
                    ids.append(b"".join(found))
                columns = [part.column("id"), _lists(ids)] + ([_lists(starts)] if with_starts else [])
                yield pa.RecordBatch.from_arrays(columns, names=["id", "token_ids", "token_starts"][:len(columns)])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(rows, f"id {kind}, token_ids array<int>" + ", token_starts array<int>" * with_starts)
    return found.withColumnRenamed("id", id_col)


def token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    """Bytes of every token id, read back from the printable form."""
    back = {char: byte for byte, char in BYTE_CHARS.items()}
    vocabulary = tokenizer_of(ranks).get_vocab()
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(back[char] for char in token)
    return table


def decoder(ranks: dict[bytes, int]):
    """A column function: token ids -> the bytes they stand for. Cast the bytes to
    string for the text; cut inside a character, they are not valid UTF-8."""
    table = token_bytes(ranks)

    def join(ids: pa.Array) -> pa.Array:
        return pa.array((b"".join([table[i] for i in row.values.to_numpy().tolist()]) for row in ids), pa.binary())

    return F.arrow_udf(join, "binary")


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)

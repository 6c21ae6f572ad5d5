"""Column expressions and joins shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_IDS = 4_000_000  # about 64 MB
NOT_WORD = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")


def has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def window_hashes(items: Column, k: int) -> Column:
    """Hash of every ``k`` consecutive items, in order; none if there are fewer."""
    return let(items, lambda a: F.when(F.size(a) >= k, F.transform(
        F.sequence(F.lit(0), F.size(a) - k), lambda i: F.xxhash64(*(F.get(a, i + j) for j in range(k)))))
        .otherwise(F.array().cast("array<bigint>")))


def few_ids(ids: DataFrame) -> DataFrame:
    """A written table of ids as the small side of a join: sent to every task if it has at
    most ``BROADCAST_IDS`` rows, so that the texts on the other side need no shuffle."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

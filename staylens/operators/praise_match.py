"""Hotels matched to traveller descriptions by the words of their praise.

Words are weighted by how rare they are in praise: ln(praise sentences / those with the
word). A hotel's vector counts its praise sentences per word, a description's vector has each
of its words once; both carry the weights, and their cosine is the similarity.

Descriptions with the same words are matched once. Vectors are sparse rows keyed by word
hash, packed into blocks of about ``BLOCK_ROWS``. Every pair of blocks meets in one small
matrix product. Blocks are read from their files for that, never copied through a shuffle,
and a task keeps only the best hotels of each description over all pairs that it sees: what
is stored grows with hotels and descriptions, not with their product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.text import clean_text
from staylens.operators import reviews as rv
from staylens.operators.curation import current_profiles
from staylens.operators.scoring import lexicon_score
from staylens.sources.scratch import written

BLOCK_ROWS = 1000
WORD_COLUMNS = 4096  # words per matrix product, a bound on memory
ANY = ""             # counts all praise sentences of a hotel


def _words(text):
    return F.array_distinct(F.regexp_extract_all(text, F.lit("[a-z]+"), F.lit(0)))


def praise_words(reviews: DataFrame) -> DataFrame:
    """(hotel_id, word, sentences): praise sentences of each hotel that contain the word.
    Equal sentences of a hotel are counted together before their words are taken apart."""
    sents = rv.sentences(rv.prepared_reviews(reviews, drop_null_hotel=True))
    praise = (sents.filter(lexicon_score(F.col("sentence")) > 0.5)
              .groupBy("hotel_id", "sentence").agg(F.count(F.lit(1)).alias("rows")))
    return (praise.select("hotel_id", "rows", F.explode(F.array_union(F.array(F.lit(ANY)), _words(F.col("sentence")))).alias("word"))
            .groupBy("hotel_id", "word").agg(F.sum("rows").alias("sentences")))


def word_weights(praise: DataFrame) -> DataFrame:
    """(word, weight) of every word of the praise that tells sentences apart."""
    per_word = praise.groupBy("word").agg(F.sum("sentences").alias("sentences"))
    total = praise.filter(F.col("word") == ANY).agg(F.sum("sentences")).first()[0] or 0
    return (per_word.filter((F.col("word") != ANY) & (F.col("sentences") < total))
            .select("word", F.log(F.lit(float(total)) / F.col("sentences")).alias("weight")))


def _vectors(entries: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: hashes and values of its ``wanted`` words. Values are scaled so
    that those of all words, wanted or not, have length 1."""
    entry = F.when(F.col("wanted"), F.struct(F.xxhash64("word").alias("word"), "value"))
    return (entries.groupBy(key).agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"), F.collect_list(entry).alias("entries"))
            .filter(F.size("entries") > 0)
            .select(key, F.col("entries.word").alias("words"),
                    F.transform("entries", lambda e: e["value"] / F.col("norm")).alias("parts")))


def _blocks(vectors: DataFrame, key: str, name: str) -> DataFrame:
    """The written ``vectors`` packed into rows of about ``BLOCK_ROWS``: ``<name>_keys``, how many
    words each has (``<name>_sizes``), and the words and parts of all, one after the other."""
    blocks = vectors.count() // BLOCK_ROWS + 1
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks))).repartition(blocks, "block")
    packed = dealt.groupBy("block").agg(F.sort_array(F.collect_list(F.struct(key, "words", "parts"))).alias("rows"))
    return written(packed.select(
        F.col("block").alias(f"{name}_block"), F.col(f"rows.{key}").alias(f"{name}_keys"), F.transform("rows.words", F.size).alias(f"{name}_sizes"),
        F.flatten("rows.words").alias(f"{name}_words"), F.flatten("rows.parts").alias(f"{name}_parts")), f"{name}-blocks")


def _matrix(sizes: np.ndarray, words: np.ndarray, parts: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The rows of a block as a dense matrix over ``vocabulary`` (sorted)."""
    out = np.zeros((len(sizes), len(vocabulary)))
    rows, at = np.repeat(np.arange(len(sizes)), sizes), np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = vocabulary[at] == words
    out[rows[known], at[known]] = parts[known]
    return out


def _similarities(pair) -> np.ndarray:
    """Cosines of the descriptions (rows) and hotels (columns) of two blocks."""
    vocabulary = np.unique(pair.text_words)
    similarity = np.zeros((len(pair.text_keys), len(pair.hotel_keys)))
    for i in range(0, len(vocabulary), WORD_COLUMNS):
        part = vocabulary[i:i + WORD_COLUMNS]
        similarity += (_matrix(pair.text_sizes, pair.text_words, pair.text_parts, part)
                       @ _matrix(pair.hotel_sizes, pair.hotel_words, pair.hotel_parts, part).T)
    return similarity.round(6)


def _first(found: pd.DataFrame, n: int) -> pd.DataFrame:
    return found.sort_values(["similarity", "hotel_id"], ascending=[False, True]).groupby("text", sort=False).head(n)


def _best_of_pairs(n: int):
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[int, pd.DataFrame] = {}   # by block of descriptions: their best hotels so far
        least: dict[int, np.ndarray] = {}    # the similarity that another hotel must reach
        for pair in (pair for batch in batches for pair in batch.itertuples()):
            similarity, block = _similarities(pair), pair.text_block
            low = least.setdefault(block, np.full(len(similarity), 1e-6))
            rows, found = np.arange(len(similarity)), []
            for _ in range(min(n, similarity.shape[1])):
                at = similarity[rows].argmax(axis=1)  # hotels are in order, so the first of equals is right
                value = similarity[rows, at]
                good = value >= low[rows]
                rows, at, value = rows[good], at[good], value[good]
                if not len(rows):
                    break
                found.append(pd.DataFrame({"row": rows, "text": pair.text_keys[rows], "hotel_id": pair.hotel_keys[at], "similarity": value}))
                similarity[rows, at] = -1
            if found:
                kept[block] = _first(pd.concat([kept[block], *found] if block in kept else found), n)
                full = kept[block].groupby("row")["similarity"].agg(["size", "min"])
                full = full[full["size"] == n]
                low[full.index] = full["min"]
        yield from (found[["text", "hotel_id", "similarity"]] for found in kept.values())
    return best


def match_profiles(profiles: DataFrame, reviews: DataFrame, n: int = 5) -> DataFrame:
    """(profile_id, rank, hotel_id, similarity): the ``n`` hotels whose praise is closest to
    each current profile's description; equal similarities go by hotel_id."""
    praise = written(praise_words(reviews), "praise")
    weights = word_weights(praise)

    described = current_profiles(profiles).select(
        "profile_id", F.array_join(F.array_sort(_words(clean_text(F.col("description")))), " ").alias("text"))
    entries = written(described.select("text").distinct().select("text", F.explode(F.split("text", " ")).alias("word"))
                      .join(weights.withColumnRenamed("weight", "value"), "word").withColumn("wanted", F.lit(True)), "description-words")
    texts = written(_vectors(entries, "text"), "description-vectors")

    # other words of a hotel count for the length of its vector only
    wanted = weights.join(entries.select("word", "wanted").distinct(), "word", "left")
    hotels = written(_vectors(praise.join(wanted, "word").withColumn("value", F.col("sentences") * F.col("weight")), "hotel_id"),
                     "praise-vectors")

    pairs = _blocks(texts, "text", "text").crossJoin(_blocks(hotels, "hotel_id", "hotel"))
    found = pairs.mapInPandas(_best_of_pairs(n), "text string, hotel_id string, similarity double")
    order = Window.partitionBy("text").orderBy(F.desc("similarity"), "hotel_id")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return described.join(best, "text").select("profile_id", "rank", "hotel_id", "similarity")

"""Aspects and word-count scores of many sentences at a time.

``scoring.aspects_and_score`` judges a sentence by expressions that Spark evaluates word by
word. Over all sentences of all reviews most of the time goes there, so jobs that need only
the score take the words of a whole Arrow batch apart and look them up together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from staylens import config
from staylens.functions.text import ASPECT_WORDS


def aspect_scores(sentences: DataFrame, keep: list[str]) -> DataFrame:
    """One row per aspect that a cleaned ``sentence`` mentions: the columns ``keep``, the
    ``aspect`` and the signed ``score`` of the word-count scorer."""
    lists = [*ASPECT_WORDS.values(), config.LEXICON_POSITIVE, config.LEXICON_NEGATIVE]
    known = sorted(set().union(*lists))
    listed = [[word in words for word in known] for words in lists]
    hyphenated = [word for word in known if "-" in word and not word.endswith("s")]
    aspects = list(ASPECT_WORDS)

    def judged(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        members = np.array(listed)
        keys = pa.array([word.replace("-", "_") for word in known])
        for batch in batches:
            text = batch.column("sentence").cast(pa.string())
            for word in hyphenated:
                text = pc.replace_substring(text, word, word.replace("-", "_"))
            for mark in ".!?,'-":
                text = pc.replace_substring(text, mark, " ")
            words = pc.split_pattern(text, " ")
            code = pc.fill_null(pc.index_in(words.flatten(), value_set=keys), -1).to_numpy()
            hits = np.flatnonzero(code >= 0)
            row = np.searchsorted(words.offsets.to_numpy(), hits, side="right") - 1
            *found, p, n = (np.bincount(row[member[code[hits]]], minlength=len(text)) for member in members)
            score = np.where(p >= n, p + 1, -n - 1) / (p + n + 2)
            kept = batch.select(keep)
            for aspect, count in zip(aspects, found):
                at = np.flatnonzero(count)
                columns = kept.take(pa.array(at)).columns
                yield pa.RecordBatch.from_arrays([*columns, pa.array([aspect] * len(at), pa.string()), pa.array(score[at])],
                                                 names=[*keep, "aspect", "score"])

    schema = T.StructType([*[sentences.schema[c] for c in keep], T.StructField("aspect", T.StringType()), T.StructField("score", T.DoubleType())])
    return sentences.select(*keep, "sentence").mapInArrow(judged, schema)

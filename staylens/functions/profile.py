"""Traveller-profile expressions: keyword hits, aspect weights, travel dimensions
and the archetype slug. Keywords are plain substrings of the lower-cased text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens import config


def profile_text(description: Column) -> Column:
    return F.lower(F.coalesce(description, F.lit("")))


def keyword_hits(text: Column, keywords) -> Column:
    """Number of distinct keywords contained in ``text``: one filter over a literal
    keyword array, a small expression however long the list."""
    listed = F.array(*[F.lit(kw) for kw in dict.fromkeys(keywords)])
    return F.size(F.filter(listed, lambda kw: F.contains(text, kw))).cast("int")


def aspect_hits(text: Column) -> dict[str, Column]:
    return {a: keyword_hits(text, config.PROFILE_ASPECT_KEYWORDS[a]) for a in config.ASPECTS}


def hit_code(hits: dict[str, Column]) -> Column:
    """Mixed-radix code of the aspect-hit vector: equal vectors, equal weights, so
    profiles sharing a code share their ranking."""
    code = F.lit(0).cast("long")
    for a in reversed(config.ASPECTS):
        code = code * F.lit(len(config.PROFILE_ASPECT_KEYWORDS[a]) + 1) + hits[a].cast("long")
    return code


def weight_columns(hits: dict[str, Column], total: Column) -> dict[str, Column]:
    """w_<aspect> = hits / total hits, or 1/5 each when nothing hits."""
    even = 1.0 / len(config.ASPECTS)
    return {f"w_{a}": F.when(total == 0, F.lit(even)).otherwise(hits[a].cast("double") / total.cast("double"))
            for a in config.ASPECTS}


def desired_dims(text: Column, max_dims: int = 3) -> Column:
    """Dimensions with hits, by hits descending then declared order, first
    ``max_dims``; ['general'] when none hits."""
    scored = F.array(*[
        F.struct((-keyword_hits(text, kws)).alias("neg_hits"), F.lit(i).alias("ord"), F.lit(dim).alias("dim"))
        for i, (dim, kws) in enumerate(config.DIMENSION_KEYWORDS.items())
    ])
    chosen = F.slice(F.array_sort(F.filter(scored, lambda s: s["neg_hits"] < 0)), 1, max_dims)
    names = F.transform(chosen, lambda s: s["dim"])
    return F.when(F.size(names) == 0, F.array(F.lit(config.GENERAL_ASPECT))).otherwise(names)


def persona_tags(text: Column) -> Column:
    """Kinds of traveller that the lower-cased text speaks of, in cue order."""
    return F.array_compact(F.array(*[
        F.when(_any_contains(text, cues), F.lit(tag)) for tag, cues in config.PERSONA_CUES
    ]))


def archetype(text: Column, dims: Column) -> Column:
    """Persona tags (in cue order) plus the first word of the top dimension, repeats
    dropped, first three joined by '_'; without persona the first two dimensions."""
    tags = persona_tags(text)
    top_word = F.split(F.element_at(dims, 1), "_").getItem(0)
    with_persona = F.array_join(F.slice(F.array_distinct(F.concat(tags, F.array(top_word))), 1, 3), "_")
    without = F.array_join(F.slice(dims, 1, 2), "_")
    return F.when(F.size(tags) > 0, with_persona).otherwise(without)


def _any_contains(text: Column, cues) -> Column:
    return F.exists(F.array(*[F.lit(c) for c in cues]), lambda cue: F.contains(text, cue))

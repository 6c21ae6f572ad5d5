"""Traveller profiles to aspect weights, travel dimensions and archetypes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens import config
from staylens.config import DEFAULT_SETTINGS, Settings
from staylens.functions import profile as pf
from staylens.operators.curation import current_profiles

HIT_COLUMNS = [f"h_{a}" for a in config.ASPECTS]
WEIGHT_COLUMNS = [f"w_{a}" for a in config.ASPECTS]


def profile_features(profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Current profiles with hit counts, weights, hit_code, desired_dims and archetype.

    All columns are projections of the description: one narrow step after the
    per-profile de-duplication.
    """
    cur = current_profiles(profiles)
    text = pf.profile_text(F.col("description"))
    hits = pf.aspect_hits(text)
    total = sum((hits[a] for a in config.ASPECTS[1:]), hits[config.ASPECTS[0]])
    base = cur.select(
        "profile_id", "description",
        *[hits[a].alias(f"h_{a}") for a in config.ASPECTS],
        total.cast("int").alias("total_hits"),
        pf.desired_dims(text, settings.max_dims).alias("desired_dims"),
        text.alias("_text"))
    hit_cols = {a: F.col(f"h_{a}") for a in config.ASPECTS}
    return (base
            .withColumns(pf.weight_columns(hit_cols, F.col("total_hits")))
            .withColumn("hit_code", pf.hit_code(hit_cols))
            .withColumn("archetype", pf.archetype(F.col("_text"), F.col("desired_dims")))
            .drop("_text"))


def profile_weights(features: DataFrame) -> DataFrame:
    return features.select("profile_id", *WEIGHT_COLUMNS, "total_hits")


def profile_dims(features: DataFrame) -> DataFrame:
    return features.select("profile_id", "desired_dims")


def profile_archetypes(features: DataFrame) -> DataFrame:
    return features.select("profile_id", "archetype", "desired_dims")

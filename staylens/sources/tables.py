"""Input tables and stage files.

Tables are Parquet folders or files named ``<table>.parquet`` under a data folder.
Stage hand-over files follow the formats of the original tool chain: the monthly
table and the drift summary as CSV with a header, recommendations as JSON lines.
All readers declare their schema; a missing input stops the stage with a message
instead of yielding an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import schemas


class MissingInput(FileNotFoundError):
    """A stage input does not exist."""


def _guard(read, path: str, what: str) -> DataFrame:
    try:
        return read()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise MissingInput(f"{what} not found at {path}: run the stage that writes it first") from err
        raise


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables from ``data_dir`` with its declared schema."""
    path = table_path(data_dir, name)
    schema = schemas.TABLE_SCHEMAS[name]
    return _guard(lambda: spark.read.schema(schema).parquet(path), path, f"table {name}")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hotel_reviews")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traveler_profiles")


def monthly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aspect_monthly_feed")


def labelled_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_sentences")


# --- JSON sources (reviews and profiles as JSON documents or JSON lines) ---------

def read_reviews_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Reviews from JSON. ``multiline=True`` reads one JSON array per file, which
    Spark cannot split: prefer JSON lines or Parquet for large inputs."""
    return _guard(lambda: spark.read.schema(schemas.HOTEL_REVIEWS)
                  .option("multiLine", multiline).json(path), path, "reviews")


def read_profiles_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    return _guard(lambda: spark.read.schema(schemas.TRAVELER_PROFILES)
                  .option("multiLine", multiline).json(path), path, "profiles")


# --- stage hand-over files --------------------------------------------------------

# Blanks around ids are kept. A null is an empty field and an empty text is written "",
# so reading needs a null value that no field equals.
KEEP_BLANKS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
READ_NULLS = {"header": True, "nullValue": "\u0000"}


# Line breaks within a field would stop Spark from splitting a file, so they are written as
# %0A and %0D, and a percent sign as %25.
LINE_BREAKS = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def _text_fields(df: DataFrame, change) -> DataFrame:
    return df.withColumns({c: change(F.col(c)) for c, kind in df.dtypes if kind == "string"})


def _without_breaks(df: DataFrame) -> DataFrame:
    return _text_fields(df, lambda c: reduce(lambda x, b: F.replace(x, F.lit(b[0]), F.lit(b[1])), LINE_BREAKS, c))


def _with_breaks(df: DataFrame) -> DataFrame:
    return _text_fields(df, lambda c: reduce(lambda x, b: F.replace(x, F.lit(b[1]), F.lit(b[0])), reversed(LINE_BREAKS), c))


def write_monthly_csv(df: DataFrame, path: str) -> None:
    """Write the monthly aspect sentiment table as CSV with a header."""
    (_without_breaks(df.select([f.name for f in schemas.ASPECT_MONTHLY.fields]))
       .write.mode("overwrite").options(**KEEP_BLANKS).csv(path))


def read_monthly_csv(spark: SparkSession, path: str) -> DataFrame:
    return _with_breaks(_guard(lambda: spark.read.schema(schemas.ASPECT_MONTHLY)
                               .options(**READ_NULLS).csv(path), path, "monthly aspect sentiment"))


def write_summary_csv(df: DataFrame, path: str) -> None:
    """Write the drift summary as CSV with a header; a null flagged season is an
    empty field. Rows are written in (hotel_id, aspect) order across the part files."""
    (_without_breaks(df.select([f.name for f in schemas.PERFORMANCE_SUMMARY.fields]).orderBy("hotel_id", "aspect"))
       .write.mode("overwrite").options(**KEEP_BLANKS).csv(path))


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the drift summary; an empty flagged_season field reads as null."""
    return _with_breaks(_guard(lambda: spark.read.schema(schemas.PERFORMANCE_SUMMARY)
                               .options(**READ_NULLS).csv(path), path, "performance summary"))


def write_recommendations_json(df: DataFrame, path: str) -> None:
    """Write recommendations as JSON lines, one object per profile."""
    (df.select([f.name for f in schemas.RECOMMENDATIONS.fields])
       .write.mode("overwrite").json(path))


def read_recommendations_json(spark: SparkSession, path: str) -> DataFrame:
    return _guard(lambda: spark.read.schema(schemas.RECOMMENDATIONS).json(path), path,
                  "recommendations")

"""Cleaning, sentence splitting, aspect tagging, dates and the word-count scorer."""

import random
import re

from pyspark.sql import functions as F

from staylens import config
from staylens.functions import text as tx
from staylens.operators import batch_scoring, scoring


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def _tagged(spark, texts):
    df = _one_column(spark, texts).withColumn("c", tx.clean_text(F.col("t")))
    df = df.withColumn("s", tx.split_sentences(F.col("c")))
    df = df.withColumn("a", F.transform("s", lambda x: tx.aspect_tags(x)))
    return {r.t: (r.c, list(zip(r.s, [list(a) for a in r.a]))) for r in df.collect()}


def test_cleaning_and_sentences(spark):
    nbsp = " "
    cases = {
        f"The A/C & WiFi/Internet died!  Rooms{nbsp}were dirty.": (
            "the ac wifiinternet died! rooms were dirty.",
            [("the ac wifiinternet died!", ["amenities"]), ("rooms were dirty.", ["cleanliness", "amenities"])]),
        "Dr. Lee, e.g. the manager, was rude. Café near St. Paul.": (
            "dr. lee, e.g. the manager, was rude. caf near st. paul.",
            [("dr. lee, e.g. the manager, was rude.", ["service"]), ("caf near st. paul.", ["location"])]),
        "Cleanliness matters.Pools closed?No beds!": (
            "cleanliness matters.pools closed?no beds!",
            [("cleanliness matters.pools closed?no beds!", ["amenities"])]),
        "It’s a “great” view… worth it!!! Yes.": (
            "its a great view worth it!!! yes.",
            [("its a great view worth it!!!", ["value", "location"]), ("yes.", [])]),
        "Check-ins took hours vs. the ad. Wi-Fi ok.": (
            "check-ins took hours vs. the ad. wi-fi ok.",
            [("check-ins took hours vs. the ad.", ["service"]), ("wi-fi ok.", [])]),
        "Beds. Bedss. Sheetss. Sheets. Streets.": (
            "beds. bedss. sheetss. sheets. streets.",
            [("beds.", ["amenities"]), ("bedss.", []), ("sheetss.", ["cleanliness"]),
             ("sheets.", ["cleanliness"]), ("streets.", ["location"])]),
        "...": ("...", [("...", [])]),
        "": ("", []),
        "  \t ": ("", []),
    }
    got = _tagged(spark, list(cases) + [None])
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] == ("", [])


def _python_clean(text):
    # straightforward restatement of the cleaning rule, used as a brute-force check
    lowered = (text or "").lower()
    kept = re.sub(r"[^a-z0-9\s.!?,'\-]", "", lowered)
    return re.sub(r"\s+", " ", kept).strip()


def test_cleaning_matches_brute_force_on_random_text(spark):
    rng = random.Random(7)
    alphabet = ("abcXYZ019 .!?,'-\t\n \u0085\u001c\u001f 　éÅ😀“”…/&$#_" + "ДЖ")
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    rows = _one_column(spark, texts).select("t", tx.clean_text(F.col("t")).alias("c"),
                                            tx.clean_text(tx.clean_text(F.col("t"))).alias("cc")).collect()
    for r in rows:
        assert r.c == _python_clean(r.t)
        assert r.cc == r.c
        assert re.fullmatch(r"[a-z0-9 .!?,'\-]*", r.c) and "  " not in r.c and r.c == r.c.strip()


def test_stay_dates(spark):
    values = ["2021-02-30", "2021-02-28", "2021-02-28 10:11:12", "2021-02-28 25:11:12", "31/12/2021", "",
              None, "yesterday", "2021-2-28", "2024-12-01"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    stay = tx.parse_stay_date(F.col("d"))
    cal = tx.calendar_columns(stay)
    rows = {r.d: r for r in df.select("d", stay.alias("sd"), *[c.alias(k) for k, c in cal.items()]).collect()}
    assert rows["2021-02-28"].year_month == "2021-02" and rows["2021-02-28"].season == "Winter"
    assert rows["2021-02-28 10:11:12"].quarter == 1
    assert rows["2024-12-01"].season == "Winter" and rows["2024-12-01"].quarter == 4
    for bad in ["2021-02-30", "2021-02-28 25:11:12", "31/12/2021", "", None, "yesterday", "2021-2-28"]:
        r = rows[bad]
        assert r.sd is None and (r.year, r.month, r.quarter) == (-1, -1, -1)
        assert r.season == "Unknown" and r.year_month == "Unknown"


def test_month_start(spark):
    df = spark.createDataFrame([(v,) for v in ["2021-03", "Unknown", "2021-13", "2021-3", None]], "m string")
    got = {r.m: r.ms for r in df.select("m", tx.month_start(F.col("m")).alias("ms")).collect()}
    assert str(got["2021-03"]) == "2021-03-01"
    assert got["Unknown"] is None and got["2021-13"] is None and got["2021-3"] is None and got[None] is None


def test_lexicon_scores(spark):
    sentences = ["great room and fast wifi.", "the manager was rude to us.", "nothing special.",
                 "great great not nothing.", "quiet street."]
    rows = {r.sentence: r for r in scoring.lexicon_scorer(
        spark.createDataFrame([(s,) for s in sentences], "sentence string")).collect()}
    assert (rows["great room and fast wifi."].label, rows["great room and fast wifi."].confidence) == ("POSITIVE", 0.75)
    assert rows["the manager was rude to us."].label == "NEGATIVE"
    assert abs(rows["the manager was rude to us."].confidence - 2 / 3) < 1e-15
    assert rows["great great not nothing."].label == "POSITIVE"
    assert rows["great great not nothing."].confidence == 0.5
    assert (rows["quiet street."].label, rows["quiet street."].confidence) == ("POSITIVE", 0.5)


def test_keyword_lookup_matches_the_patterns_on_random_sentences(spark):
    rng = random.Random(11)
    words = sorted({w.removesuffix("s?") + end for p in config.ASPECT_PATTERNS.values()
                    for w in re.search(r"\((.+?)\)", p)[1].split("|") for end in ("", "s", "ss", "x")}
                   | set(config.LEXICON_POSITIVE + config.LEXICON_NEGATIVE) | {"check", "in", "out", "the"})
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "-", "'", ", ", ".", ""]) for _ in range(rng.randint(0, 6))).strip()
             for _ in range(600)]
    both = scoring.aspects_and_score(F.col("t"))
    rows = _one_column(spark, texts).select("t", tx.aspect_tags(F.col("t")).alias("tags"), both.alias("both"),
                                            scoring.lexicon_score(F.col("t")).alias("score")).collect()
    for r in rows:
        assert r.tags == r.both.aspects == [a for a, p in config.ASPECT_PATTERNS.items() if re.search(p, r.t)], r.t
        assert r.both.score == r.score, r.t


def test_batches_of_sentences_are_judged_like_single_ones(spark):
    rng = random.Random(5)
    words = sorted(set(config.LEXICON_POSITIVE + config.LEXICON_NEGATIVE).union(*tx.ASPECT_WORDS.values())) + ["check", "in", "the", "x"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", "'", ", ", ".", ""]) for _ in range(rng.randint(0, 6))) for _ in range(500)]
    rows = _one_column(spark, texts + [""]).select(F.monotonically_increasing_id().alias("id"), F.col("t").alias("sentence"))
    single = rows.select("id", scoring.aspects_and_score(F.col("sentence")).alias("j")).select("id", F.explode("j.aspects"), "j.score")
    batches = batch_scoring.aspect_scores(rows, ["id"])
    assert sorted(map(tuple, batches.collect())) == sorted(map(tuple, single.collect()))
    assert batch_scoring.aspect_scores(rows.filter("id < 0"), ["id"]).count() == 0


def test_a_sentence_is_taken_apart_once_for_aspects_and_score(spark):
    judged = _one_column(spark, ["rude staff."]).select(scoring.aspects_and_score(F.col("t")).alias("j"))
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert judged.first().j.asDict() == {"aspects": ["service"], "score": -2 / 3}


def test_month_start_takes_real_months_only(spark):
    texts = ["2024-02", "0001-12", "2024-13", "2024-00", "2024-2", " 2024-02", "2024-02\n", "2024-02-01", "Unknown", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", tx.month_start(F.col("t")).cast("string").alias("m")).collect()
    assert {r.t: r.m for r in found if r.m} == {"2024-02": "2024-02-01", "0001-12": "0001-12-01"}

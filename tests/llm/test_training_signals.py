"""Periodic runs and hard negatives against brute force, toxicity against held-out rows.
All texts, labels and vectors are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from staylens.llm import hard_negatives, periodic_runs, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_runs(words, min_words=24, min_periods=3):
    """Every lag of every word, one after the other."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = q
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - first + q >= max(min_words, min_periods * q):
                found.setdefault((first - q, i - first + q), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def repetitive_texts():
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "same " * 3000, "a b " * 40, " ".join("ab"[i % 7 == 0] for i in range(300))]
    for n in (2, 3, 30):
        for _ in range(60):
            text = []
            while len(text) < rng.choice([20, 80, 300]):
                unit = rng.choices([f"é{i}" for i in range(n)], k=rng.choice([1, 2, 5, 8, 9, 17, 40]))
                text += (unit * rng.choice([1, 3, 4, 9]))[:rng.randrange(1, 200)]
            texts.append(rng.choice([" ", "\n", "  "]).join(text))
    return texts


def test_runs(spark):
    texts = dict(enumerate(repetitive_texts()))
    rows = [*texts.items(), (7, texts[7])]  # one row twice
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("x")).withColumn("runs", F.lit(1))
    found = periodic_runs.collapse_runs(docs.repartition(3)).collect()
    assert len(found) == len(rows)
    some = 0
    for r in found:
        words = WORD.findall(texts[r.doc_id] or "")
        runs = slow_runs(words)
        assert [tuple(run) for run in r.runs] == runs and r.n_words == len(words)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        some += len(runs)
    assert some > 100
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_run_limits(spark):
    text = "x " + "a b c d " * 5 + "y"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert periodic_runs.collapse_runs(docs).first().runs == []
    assert [tuple(r) for r in periodic_runs.collapse_runs(docs, min_words=12).first().runs] == [(1, 20, 4)]
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(docs, min_periods=2).count()


def test_run_digests(spark):
    docs = spark.createDataFrame([(1, "a b " * 12 + "c " * 36), (2, None)], "doc_id long, text string")
    one, two = periodic_runs.run_digests(periodic_runs.collapse_runs(docs)).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 24, 36, 1, 36000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
    assert one.runs_sha256 == spark.range(1).select(F.sha2(F.lit("0,24,2\n24,36,1\n"), 256)).first()[0]
    assert one.collapsed_sha256 == spark.range(1).select(F.sha2(F.lit("a b c"), 256)).first()[0]


def test_toxicity(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1200):
        words = ["".join(rng.choices("aeinrst", k=rng.randrange(2, 7))) for _ in range(rng.choice([20, 60, 200]))]
        if bad := i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["Dolt!", "oaf", "cretinous", "CRETINS"]))
        rows.append((i, " ".join(words), int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("id", F.lit("x")).withColumn("label", F.lit(0))
    held_out = F.col("doc_id") % 4 == 2
    nothing = spark.createDataFrame([(1, None), (None, 1), (5000, 1)], "doc_id long, toxic int")
    labels = table.where(~held_out).select("doc_id", "toxic").union(nothing)
    model = toxicity.fit(table.drop("toxic"), labels)
    assert 0 < len(model.slots) < 1000
    odd = spark.createDataFrame([(9000, None), (9001, ""), (9002, "12 !"), (9003, "oaf dolt cretins " * 20_000)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(table.select("doc_id", "text").union(odd), model).collect()}
    truth = {i: label for i, _, label in rows if i % 4 == 2}
    right = sum((scores[i] >= 0.3) == bool(label) for i, label in truth.items())
    assert right >= 0.97 * len(truth)
    assert scores[9000] == scores[9001] == scores[9002] < 0.3 < scores[9003]
    again = toxicity.fit(table.drop("toxic").repartition(5), labels)
    assert (again.slots == model.slots).all() and (again.weights == model.weights).all()


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert toxicity.fit(docs, labels) is None
    assert toxicity.score(docs, None).first().score == 0
    assert toxicity.score(docs.limit(0), None).count() == 0


def slow_negatives(rows, is_anchor, k=5):
    usable = [(i, label, [int(x * 256 // 1) for x in v]) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and abs(x) < float("inf") for x in v)]
    out = set()
    for a, label, v in usable:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in usable if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:k]:
            near = [(n, i) for n, i, other in scored if other != label and 80 * -s <= 100 * -n <= 100 * -s][:k]
            out |= {(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("size", [1, 1e6])
def test_hard_negatives(spark, size):
    rng = random.Random(11)
    centres = [[rng.gauss(0, size) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, size / 3) for x in rng.choice(centres)], rng.randrange(3)) for i in range(2500)]
    rows += [(3000 + i, centres[0], i % 3) for i in range(600)]  # many equal vectors: ties
    rows += [(5000, None, 1), (5010, [1.0, None], 1), (5020, [float("nan")], 2), (5030, [float("inf")], 2),
             (5040, [1.0, 2.0], None), (5050, [], 1), (5060, [2.0 * size], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    table = table.withColumn("id", F.lit("x")).withColumn("score", F.lit(0)).repartition(4)
    found = hard_negatives.mine(table, F.col("vec_id") % 50 == 0, tile_rows=700)
    expected = slow_negatives(rows, lambda i: i % 50 == 0)
    assert len(expected) > 100
    got = found.collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(empty, F.col("vec_id") % 50 == 0).count() == 0
    one = spark.createDataFrame([(0, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(one, F.col("vec_id") % 50 == 0).count() == 0

"""Corpus operators against brute force on small made-up rows: nulls, empty and long
texts, ties, repeated rows, empty tables and clashing column names."""

import collections
import random
import re
import time

import pytest
import tiktoken
from pyspark.sql import functions as F

from staylens.llm import (byte_bpe, decontaminate, disclosure, jaccard_join, language_codes, license_scan, license_templates, quality,
                          repeats, site_lines, url_rules)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXT = "doc_id long, text string"


def corpus(seed: int, groups: int = 12) -> list[tuple[int, str | None]]:
    """Invented texts with exact and near copies, shared passages and odd rows."""
    rng, rows = random.Random(seed), []
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    for _ in range(groups):
        base = rng.choices(vocabulary, k=rng.choice([3, 12, 60, 200, 400]))
        for _ in range(rng.choice([1, 2, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 3])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(words) + (f"\n{passage}" if rng.random() < 0.3 else "")))
    odd = [None, "", " \n\t", "a b", "A b", "é ü x", "same " * 5000]
    return rows + [(1000 + i, text) for i, text in enumerate(odd)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = corpus(4)
    # a repeated row, and columns whose names the operators use themselves
    df = spark.createDataFrame(rows + rows[:1], TEXT).select("doc_id", "text", F.lit(1).alias("id"), F.lit("x").alias("n"))
    return dict(rows), df.repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")


def test_repeats(texts, empty):
    rows, df = texts
    words = {i: WORD.findall(t or "") for i, t in rows.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    found = repeats.remove_repeats(df).collect()
    assert len(found) == df.count()
    for r in found:
        own = words[r.doc_id]
        gone = {j for k in range(len(own) - 49) if first[tuple(own[k:k + 50])] < r.doc_id for j in range(k, k + 50)}
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.kept_text == " ".join(w for j, w in enumerate(own) if j not in gone)
    assert repeats.remove_repeats(empty).count() == 0


def test_similar_documents(texts, empty):
    rows, df = texts
    sets = {}
    for i, text in rows.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard_join.link_documents(df).collect()
    assert len(found) == df.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), group[i]) for i in sets}
    assert {r.doc_id for r in jaccard_join.one_of_each(df).collect()} == set(group.values())
    assert jaccard_join.link_documents(empty).count() == 0


def test_tokens(spark, texts, empty):
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    exact = tiktoken.Encoding("exact", pat_str=byte_bpe.PIECE, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    kinds = ["ab'st", "don't've ", "0123²½", "  \n\t", "!?. \xa0", "\x1c a!", "日本語 ", "😀a ", "é​", "\x85 　a"]
    rows = [(i, "".join(rng.choices(rng.choice(kinds), k=30))) for i in range(2000)] + [(5000, None)]
    found = byte_bpe.encode(spark.createDataFrame(rows, TEXT), ranks)
    for r in found.withColumn("bytes", byte_bpe.decoder(ranks)("token_ids")).collect():
        text = dict(rows)[r.doc_id] or ""
        assert r.token_ids == exact.encode_ordinary(text) and bytes(r.bytes).decode() == text
        assert r.token_starts == exact.decode_with_offsets(r.token_ids)[1] or not text.isascii()
    assert byte_bpe.encode(empty, ranks).count() == 0


def test_quality(texts, empty):
    rows, df = texts
    for r in quality.measure(df).collect():
        text = rows[r.doc_id] or ""
        w, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r.base_failed and r.kept)
    assert quality.passing(df).columns == df.columns and quality.passing(empty).count() == 0


def test_quality_of_many_languages(spark):
    """Ordinary sentences in languages without a stop-word list, made up for the test."""
    ordinary = {
        "ru": "Вчера утром мы поехали на рынок и купили свежий хлеб, молоко и немного яблок для пирога.",
        "pl": "Wczoraj rano pojechaliśmy na targ i kupiliśmy świeży chleb, mleko oraz kilka jabłek na ciasto.",
        "el": "Χθες το πρωί πήγαμε στην αγορά και αγοράσαμε φρέσκο ψωμί, γάλα και λίγα μήλα για την πίτα.",
        "ar": "ذهبنا صباح أمس إلى السوق واشترينا خبزا طازجا وحليبا وبعض التفاح من أجل الفطيرة التي نحبها.",
        "hi": "कल सुबह हम बाज़ार गए और हमने ताज़ी रोटी, दूध और पाई के लिए कुछ सेब खरीदे।",
        "tr": "Dün sabah pazara gittik ve taze ekmek, süt ile turta için birkaç elma aldık.",
        "ja": "昨日の朝、私たちは市場へ行って、焼きたてのパンと牛乳、それからパイに使うりんごをいくつか買いました。",
        "th": "เมื่อวานตอนเช้าเราไปตลาดและซื้อขนมปังสด นม และแอปเปิลสำหรับทำพาย",
    }
    rng, rows = random.Random(4), []
    for i, (lang, text) in enumerate(ordinary.items()):
        words = text.split()
        if len(words) > 5:  # the same words in other orders, 60 or more
            lines = [" ".join(rng.sample(words, len(words))) for _ in range(6)]
        else:
            lines = ["".join(rng.sample(text, len(text))) for _ in range(12)]
        rows.append((i, lang, "\n".join(lines)))
    keywords = " ".join(f"cheap{i} shoes{i}" for i in range(40))
    rows += [(100, "en", keywords), (101, "xx", keywords), (102, None, keywords), (103, "en", "x" * 300 + " word" * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = {r.doc_id: r for r in quality.measure(docs).collect()}
    assert [lang for i, lang in enumerate(ordinary) if not found[i].kept] == []
    assert not found[100].kept and found[101].kept and found[102].kept and not found[103].kept
    assert quality.measure(docs.drop("lang")).where("kept").count() == quality.passing(docs.drop("lang")).count()


def test_personal_data(spark, empty):
    # invented addresses and numbers
    rows = [(1, "write to a@b.c_x@d.e or 10.0.0.256 and 1.2.3.4.5, card 4111-1111 1111-1111 +1 (555) 010-9999"), (2, None),
            (3, "1 " * 20000), (4, "a" * 50000 + "@")]
    rows += [(10 + i, f"{word} ask Zorblatt at boss@corp.example about {word}") for i, word in enumerate(("lunch", "money", "rain"))]
    rows += [(20 + i, f"ordinary text about {w}") for i, w in enumerate(("lunch", "money", "rain") * 10)]
    found = {r.doc_id: r.spans for r in disclosure.find_spans(spark.createDataFrame(rows, TEXT)).collect()}
    by_kind = [(s.kind, dict(rows)[1][s.start:s.end]) for s in found[1]]
    assert by_kind == [("email", "a@b.c"), ("email", "_x@d.e"), ("ip", "1.2.3.4"), ("card", "4111-1111 1111-1111"),
                       ("phone", "+1 (555) 010-9999")]
    assert found[2] == found[3] == found[4] == found[20] == []
    told = {dict(rows)[10][s.start:s.end] for s in found[10] if s.kind == disclosure.TERM}
    assert "Zorblatt" in told and "lunch" not in told
    hidden = spark.createDataFrame([("mail a@b.c now",)], "text string").select(
        disclosure.masked(F.col("text"), disclosure.base_spans(F.col("text"))).alias("x")).first().x
    assert hidden == "mail [email] now" and disclosure.find_spans(empty).count() == 0


def slow_base_spans(text):
    def luhn(digits):
        return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) < 256 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(re.sub("[ -]", "", v)) <= 19 and luhn(re.sub("[ -]", "", v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text) if valid(m[0])]


def test_personal_data_against_plain_python(spark):
    rng = random.Random(6)
    parts = ["a.b@c.de", "x@y", "@", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999",
             "+12", "é😀", " ", ", ", "\n", "word", "7", "-", "."]
    rows = [(i, "".join(rng.choices(parts, k=rng.choice([3, 30, 900])))) for i in range(300)]
    # made-up addresses, one hundred thousand in one text
    rows.append((1000, "é " + ", ".join(f"10.{i >> 16}.{i >> 8 & 255}.{i & 255}" for i in range(100_000))))
    started = time.monotonic()
    found = disclosure.find_spans(spark.createDataFrame(rows, TEXT).repartition(8)).collect()
    assert time.monotonic() - started < 60
    for r in found:
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind != disclosure.TERM] == slow_base_spans(dict(rows)[r.doc_id])


def test_terms_are_counted_over_different_texts(spark):
    # invented names and addresses; one text has many copies, one name is far from its address
    filler = " ".join(["plain words without a meaning"] * 6)
    near = [(i, f"{w} ask Zorblatt at boss@corp.example {w}") for i, w in enumerate(("lunch", "money", "rain"))]
    far = [(10 + i, f"{w} Quillfeather {filler} {w} mail@far.example {w}") for i, w in enumerate(("lunch", "money", "rain"))]
    rows = near + far + [(100 + i, near[0][1]) for i in range(300)] + [(1000 + i, f"{filler} number{i} ordinary") for i in range(400)]
    found = {r.doc_id: r.spans for r in disclosure.find_spans(spark.createDataFrame(rows, TEXT).repartition(4)).collect()}

    def told(i):
        return {dict(rows)[i][s.start:s.end] for s in found[i] if s.kind == disclosure.TERM}
    assert "Zorblatt" in told(1) and "Zorblatt" in told(150)
    assert "Quillfeather" in told(10) and "plain" not in told(10)


def test_leaks_with_other_values(spark, empty):
    item = "a train leaves the station with 12 cars and then Alice counts 12 seats in each of the cars on board"
    docs = [(1, f"before. {item} after"), (2, item.replace("12", "75").replace("Alice", "Robert")),
            (3, item.replace("12 cars", "13 cars")), (4, "nothing of the kind is here at all today"), (5, None)]
    items = spark.createDataFrame([(7, item), (7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.leaks(spark.createDataFrame(docs, TEXT), items).collect()}
    assert set(found) == {1, 2} and not found[1].changed and found[2].changed and found[1].first_word == 1
    assert {r.doc_id for r in decontaminate.without_leaks(spark.createDataFrame(docs, TEXT), items).collect()} == {3, 4, 5}
    assert decontaminate.leaks(empty, items).count() == 0


def test_leaks_cover_an_item_in_one_place(spark):
    item = "a train leaves the station with 12 cars and then Alice counts 12 seats in each of the cars on board"
    window = "a train leaves the station with 12 cars"
    numbers = " ".join(str(n) for n in range(500, 700))
    docs = [(1, " and nothing else happens here today. ".join([window] * 30)), (2, f"table {numbers} end"),
            (3, item.replace("and then", "and then, as we all know,")), (4, "so 1 2 3 4 5 6 7 8 9 10 it is")]
    items = [(7, item), (8, "which number follows in the row 1 2 3 4 5 6 7 8 and why does it"), (9, "1 2 3 4 5 6 7 8 9 10")]
    found = decontaminate.leaks(spark.createDataFrame(docs, TEXT), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.first_word, r.changed) for r in found.collect()} == {(3, 7, 0, False), (4, 9, 1, False)}


def test_leaks_after_a_variant_of_the_item(spark):
    item = "a train leaves the station with 12 cars and then Alice counts 12 seats in each of the cars on board"
    variant = item.replace("12 cars", "13 cars")
    docs = [(1, f"{variant}. {variant}. {item}"), (2, f"{variant}. {variant}")]
    found = decontaminate.leaks(spark.createDataFrame(docs, TEXT), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r.doc_id, r.coverage, r.first_word, r.changed) for r in found.collect()] == [(1, 1.0, 42, False)]


def test_leaks_of_short_items(spark):
    docs = [(1, "He asked: who wrote Hamlet, then? Nobody knew."), (2, "who wrote the letter then"), (3, "Who wrote 'Macbeth' then"),
            (4, "what is the capital of Peru today"), (5, None)]
    items = [(7, "Who wrote Hamlet then?"), (8, "What is the capital of Peru?"), (9, "Who wrote")]
    found = decontaminate.leaks(spark.createDataFrame(docs, TEXT), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.first_word, r.coverage) for r in found.collect()} == {(1, 7, 2, 1.0), (4, 8, 0, 1.0)}


def test_tables_of_numbers_are_compared_by_value(spark):
    rng = random.Random(8)
    docs = [(i, " ".join(str(rng.randrange(1000)) for _ in range(10_000))) for i in range(100)]
    series = [(i, "continue the series " + " ".join(str(i + k * k) for k in range(12))) for i in range(200)]
    docs.append((200, f"table {series[5][1]} 144"))
    started = time.monotonic()
    found = decontaminate.leaks(spark.createDataFrame(docs, TEXT).repartition(8), spark.createDataFrame(series, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(200, 5)}
    assert time.monotonic() - started < 60


def test_site_lines(spark, empty):
    rows = [(i, "a", f"menu\nbody {i}\n\nmenu") for i in range(9)] + [(10, "a", None), (11, None, "menu"), (12, "b", "menu\nx")]
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: (r.text, r.lost) for r in site_lines.drop_boilerplate(pages, dropped_col="lost").collect()}
    assert found[3] == ("body 3\n", 2) and found[10] == (None, 0) and found[11] == ("menu", 0) and found[12] == ("menu\nx", 0)
    assert site_lines.drop_boilerplate(empty).count() == 0
    clashing = pages.withColumns({"_lines": F.lit("x"), "_site": F.lit(1), "lines": F.lit(2)})
    assert site_lines.drop_boilerplate(clashing).where("text = 'body 3\n' AND _lines = 'x' AND _site = 1").count() == 1


def test_copies_of_a_page_are_no_boilerplate(spark):
    copied = "menu\none story\nwith two lines"
    rows = [(i, "a", copied if i % 3 == 0 else f"menu\nbody {i}") for i in range(30)]
    # few different pages: a total that counts copies would hide the menu
    rows += [(100 + i, "b", "alone" if i > 5 else f"menu\nbody {i}") for i in range(90)]
    found = {r.doc_id: r.text for r in site_lines.drop_boilerplate(
        spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)).collect()}
    assert {found[i] for i in range(0, 30, 3)} == {"one story\nwith two lines"} and found[1] == "body 1"
    assert found[100] == "body 0" and found[150] == "alone"


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("x.org", "/a", "block"), ("x.org", "/a", "allow")],
                                  "host string, path string, verdict string")
    urls = ["http://W.X.org/ab?q", "http://x.org/A", "http://yx.org/a", "http://x.org", "x.org/a", None, None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("other"))
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [("w.x.org", "/ab", "x.org/a", "block"), ("x.org", "/A", "org/", "allow"), ("yx.org", "/a", "org/", "allow"),
                     ("x.org", "", None, "allow"), *[("", "", None, "allow")] * 3]
    # rules that share a digest prefix are told apart by the whole digest
    short = url_rules.judge_urls(pages, rules, prefix_digits=0).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in short] == found


def test_languages(spark, data_root, empty):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_codes.fit(docs.where(~held))
    found = language_codes.identify(docs.where(held), model).join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], TEXT)
    assert {r.lang_pred for r in language_codes.identify(odd, model).collect()} == {"und"}
    assert language_codes.fit(empty) is None and language_codes.identify(odd, None).count() == 3


def test_license_notices(spark, empty):
    rows = [(1, "É first.\nLicensed under the  APACHE license, version 2.0. End"), (2, "a license for everything"), (3, None)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, TEXT)).collect()
    assert [(r.doc_id, r.license, rows[0][1][r.start:r.end]) for r in found] == [
        (1, "Apache-2.0", "Licensed under the  APACHE license, version 2.0")]
    assert license_scan.scan_licenses(empty).count() == 0


def test_close_licenses_are_told_apart(spark):
    wordings = [(name, text) for name, texts in license_templates.NOTICES.items() for text in texts]
    rng, rows = random.Random(3), []
    for name, text in wordings:
        words = text.split()
        rows.append((len(rows), name, f"Some file.\n{text}\nThe rest."))
        # one word in 30 is another one; version numbers and names stay
        plain = [i for i, w in enumerate(words) if w.islower() and w.isalpha() and w not in ("version", "license")]
        for i in rng.sample(plain, len(words) // 30):
            words[i] = "changed"
        rows.append((len(rows), name, " ".join(words)))
    found = collections.defaultdict(list)
    for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, name string, text string")).collect():
        found[r.doc_id].append(r.license)
    assert [(name, text) for i, name, text in rows if found[i] != [name]] == []


def test_license_notices_in_usual_wording(spark):
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
              "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
              "later version.")
    prose = "the terms of the license and the use of the software in the hope that it will be useful to any person " * 2000
    docs = spark.createDataFrame([(1, notice), (2, notice.replace("GNU", "GNU Lesser").replace("version 2", "version 2.1")), (3, prose)], TEXT)
    assert {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()} == {(1, "GPL-2.0"), (2, "LGPL-2.1")}

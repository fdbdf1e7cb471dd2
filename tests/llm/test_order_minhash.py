"""Fingerprints by word order against a plain version, and their likeness against edits. All texts are made up."""

import random

from pyspark.sql import functions as F

from perilscope.llm.order_minhash import ENTRIES, fingerprint, likeness, written


def rows(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return table.withColumn("f", fingerprint(F.col("text")))


def compared(spark, pairs):
    table = spark.createDataFrame(pairs, "a string, b string")
    return [r[0] for r in table.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]


def words(n, seed):
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(n)]


def test_fingerprints_hold_the_two_next_runs_of_every_point(spark):
    """The runs around the circle are looked up one by one, from hash values that Spark gives for single runs."""
    texts = ["one", "one two", "a a a a a a a b a a a", " ".join(words(400, 1)), "中文字 中文字", " ".join(words(9, 2) * 30)]
    for text, row in zip(texts, rows(spark, texts).orderBy("i").collect()):
        units = [c for w in text.split() for c in (w if w[0] > "⺀" else [w])]
        runs = spark.createDataFrame([(i, *[*units[i:i + 3], None, None][:3]) for i in range(len(units))], "i int, a string, b string, c string")
        first = {r[0]: r[1] >> 32 for r in runs.select("i", F.xxhash64("a", "b", "c")).collect()}
        seen, numbered = {}, []
        for i in range(len(units)):
            seen[first[i]] = seen.get(first[i], -1) + 1
            numbered.append((i, first[i], seen[first[i]]))
        hashes = spark.createDataFrame(numbered, "i int, x long, copy int").select("i", F.xxhash64("x", "copy")).collect()
        circle = sorted((r[1] >> 32, r[0]) for r in hashes)
        pairs = []
        for point in range(-ENTRIES // 2, ENTRIES // 2):
            k = next((k for k, (x, _) in enumerate(circle) if x >= point << 32 - 6), 0)
            pair = sorted([circle[k], circle[(k + 1) % len(circle)]], key=lambda x: x[1])
            pairs.append((pair[0][0], pair[1][0]))
        expected = spark.createDataFrame(pairs, "x long, y long").coalesce(1).select(F.hash("x", "y")).collect()
        assert row["f"] == [r[0] for r in expected]


def test_likeness_falls_with_edits_and_feels_order(spark):
    text = words(600, 3)
    r = random.Random(4)
    edits = [[w if r.random() > share else "edited" + str(r.random()) for w in text] for share in (0.01, 0.05, 0.2, 0.5)]
    blocks = [text[i:i + 10] for i in range(0, 600, 10)]
    r.shuffle(blocks)
    shuffled = [w for b in blocks for w in b]
    values = compared(spark, [(" ".join(text), " ".join(x)) for x in (text, *edits, words(600, 5), shuffled)])
    assert values[0] == 1 and values[5] == 0
    assert values[:5] == sorted(values[:5], reverse=True) and values[1] > 0.85 and values[4] < 0.5
    assert 0.4 < values[6] < 0.85


def test_odd_texts(spark):
    same = rows(spark, [None, "", " \n ", "x", "x", "y" * 100_000, "long " * 100_000]).select("i", "f", written(F.col("f")).alias("w")).orderBy("i").collect()
    assert [len(r["f"]) for r in same] == [0, 0, 0, *[ENTRIES] * 4]
    assert [len(r["w"]) for r in same] == [0, 0, 0, *[8 * ENTRIES] * 4]
    assert same[3]["w"] == same[4]["w"]
    assert compared(spark, [(None, ""), ("", "x"), ("x", "x"), ("x", "y")]) == [1, 0, 1, 0]

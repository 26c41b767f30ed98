"""Operators that look at a whole corpus. All texts here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from featurelake.llm import near_duplicates, quality_model, vector_search

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randint(0, 5000)}" for _ in range(n)]


def test_near_copies_share_a_class(spark):
    rng = random.Random(3)
    base = [words(rng, 200) for _ in range(20)]
    rows = [(i, " ".join(text)) for i, text in enumerate(base)]
    rows += [(100 + i, " ".join([*text[:100], "changed", *text[101:]])) for i, text in enumerate(base)]
    rows += [(200 + i, " ".join(text[:100] + words(rng, 100))) for i, text in enumerate(base)]  # half the text
    rows += [(300, None), (301, ""), (302, " "), (303, "too short"), (304, "Too  short"), (None, "unnamed"), (0, rows[0][1])]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], DOCS).repartition(3)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(docs).collect()}
    expected = {i: i for i, _ in rows} | {100 + i: i for i in range(20)} | {304: 303}
    assert got == expected
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and set(ids) == set(expected.values())
    assert near_duplicates.classes(docs.limit(0)).count() == 0


def test_only_similar_texts_share_a_class_in_a_crowd(spark):
    """Texts of one template, at 0.70 to each other, in pairs at 0.82; and pairs at 0.76 apart from them."""
    rng = random.Random(11)
    fresh = lambda n: [f"w{rng.getrandbits(40)}" for _ in range(n)]
    template, rows = fresh(144), []
    for i in range(0, 800, 2):
        own = fresh(30)
        rows += [(i, template + own), (i + 1, template + own[:13] + fresh(17))]
    for i in range(800, 900, 2):
        text = fresh(174)
        rows += [(i, text), (i + 1, text[:151] + fresh(23))]
    docs = spark.createDataFrame([(i, " ".join(text), "en", "s", 1) for i, text in rows], DOCS)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(docs).collect()}
    assert all(got[i] == i for i in range(0, 800, 2)) and all(got[i] == i for i in range(800, 900))
    assert sum(got[i] == i - 1 for i in range(1, 800, 2)) >= 0.97 * 400


def test_every_similar_pair_is_found_in_a_bucket_of_any_size(spark):
    """Made-up texts of one template, at 0.74 to each other, in pairs at 0.86."""
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.getrandbits(40)}" for _ in range(n)]
    template, rows = fresh(152), []
    for i in range(0, 1200, 2):
        own = fresh(22)
        rows += [(i, template + own), (i + 1, template + own[:9] + fresh(13))]
    docs = spark.createDataFrame([(i, " ".join(text), "en", "s", 1) for i, text in rows], DOCS)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(docs).collect()}
    assert [i for i in range(1200) if got[i] != i - i % 2] == []


def test_a_template_makes_few_pairs_to_compare(spark):
    """Made-up texts of one template, all near the wanted similarity; only every other two are similar."""
    rng = random.Random(7)
    fresh = lambda n: [rng.getrandbits(30) for _ in range(n)]
    template, rows = fresh(150), []
    for i in range(0, 600, 2):
        own = fresh(20)
        rows += [(i, template + own), (i + 1, template + own[:8] + fresh(12))]
    coordinates = bytes(2 * near_duplicates.COORDINATES + 8)  # the same for all, so that all meet
    texts = spark.createDataFrame([(i, coordinates, np.array(units, np.uint32).tobytes()) for i, units in rows],
                                  "node bigint, signature binary, shingles binary")
    members = texts.select("node", F.col("node").alias("class"), F.lit(0).alias("band"), F.lit(1).alias("bucket"))
    found = near_duplicates.pairs_between_classes(members, texts).collect()
    assert sorted(tuple(sorted(pair)) for pair in found) == [(i, i + 1) for i in range(0, 600, 2)]


def test_sketches_differ_in_no_more_places_than_signatures(spark):
    rng = np.random.default_rng(2)
    pairs = []
    for changed in range(0, 129, 8):
        left = rng.integers(0, 1 << 16, 128, dtype=np.uint16)
        right = left.copy()
        right[:changed] ^= rng.integers(1, 1 << 16, changed, dtype=np.uint16)
        pairs.append((changed, left.tobytes() + bytes(8), right.tobytes() + bytes(8)))
    df = spark.createDataFrame(pairs, "changed int, a binary, b binary")
    found = df.select("*", near_duplicates.differing(near_duplicates.sketch(F.col("a")), near_duplicates.sketch(F.col("b"))).alias("n"))
    assert all(r["n"] <= r["changed"] and r["n"] >= 0.7 * r["changed"] for r in found.collect())


def test_quality_on_held_out_documents(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1200):
        text = " ".join(words(rng, rng.randint(5, 80)))
        rows.append((i, text.replace(" ", "*** ") + "###" if i % 4 == 0 else text + ".", "en", f"s{i % 7}", len(text)))
    rows += [(5000, None, None, None, None), (5001, "", "", "", -1)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 600)] + [(None, 1)], "doc_id bigint, quality int")
    scored = {r["doc_id"]: r["kept"] for r in quality_model.score_documents(docs, labels).select("doc.doc_id", "kept").collect()}
    assert len(scored) == len(rows)
    assert np.mean([scored[i] == (i % 4 != 0) for i in range(600, 1200)]) > 0.98
    unlabelled = quality_model.score_documents(docs, labels.limit(0))
    assert unlabelled.where("kept and quality is null").count() == len(rows)


def test_quality_that_shows_only_in_words(spark):
    """Both kinds share their source, length, characters and half their words."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    shared, good, bad = ([word() for _ in range(n)] for n in (200, 60, 60))
    text = lambda own: " ".join(x for pair in zip(rng.choices(shared, k=30), rng.choices(own, k=30)) for x in pair)
    docs = spark.createDataFrame([(i, text(good if i % 2 else bad), "en", "s", 419) for i in range(1200)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id bigint, quality int")
    scored = {r["doc_id"]: r["kept"] for r in quality_model.score_documents(docs, labels).select("doc.doc_id", "kept").collect()}
    assert np.mean([scored[i] == (i % 2 == 1) for i in range(600, 1200)]) > 0.95


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 32)).astype(np.float32)
    vectors[50:80] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 32), (9002, [float("nan")] * 32), (9003, [None] * 32), (9004, []), (9100, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").repartition(3)
    got: dict[int, list] = {}
    for r in vector_search.nearest(df, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 3000, 100))
    exact, hits = vectors.astype(np.float64), 0
    for query, found in got.items():
        score = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        score[query] = np.inf
        best = np.lexsort((np.arange(3000), score))[:10]
        hits += len(set(best.tolist()) & {i for i, _ in found})
        assert len(found) == 10 and all(abs(s - score[i]) < 1e-9 for i, s in found)
    assert [i for i, _ in got[0]] == list(range(50, 60))
    assert hits >= 0.95 * 10 * len(got)
    assert vector_search.nearest(df.where("vec_id >= 9000"), F.lit(True)).where("vec_id < 9100").count() == 0


def test_neighbours_beyond_a_small_list(spark):
    """Six vectors lie far from all others and get a centre of their own, yet each has ten neighbours."""
    vectors = np.random.default_rng(2).standard_normal((4006, 16))
    vectors[4000:] += 1e6
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = vector_search.nearest(df, F.col("vec_id") >= 4000).collect()
    for query in range(4000, 4006):
        score = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        score[query] = np.inf
        got = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert got == np.lexsort((np.arange(4006), score))[:10].tolist()

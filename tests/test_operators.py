"""Operators against brute-force versions on small rows the tests build
(made up for the test), including hot keys, NULLs and repeats."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.operators import aggregates, dedup, graph, joins, profiling, sketches


def test_latest_per_key_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        key = 0 if i % 3 == 0 else rng.randint(1, 30)
        rows.append((key, rng.choice([1, 2, 3]), rng.choice([None, 5, 6]), rng.choice([None, "a", "b", "é"])))
    df = spark.createDataFrame(rows, "k bigint, ext int, chg int, txt string")
    got = {r["k"]: tuple(r) for r in dedup.latest_per_key(df, "k", ["ext", "chg"]).collect()}

    def order(r):
        return (-r[1], -(r[2] if r[2] is not None else -10**9),
                r[3] is not None, r[3] or "")

    expected = {}
    for r in rows:
        if r[0] not in expected or order(r) < order(expected[r[0]]):
            expected[r[0]] = r
    assert got == expected


def test_latest_per_key_pruned_matches_whole_row_reduction(spark):
    # Few change values and a wide payload make many keys whose latest rows
    # tie on time yet differ in the kept column or only in the dropped ones.
    rng = random.Random(11)
    rows = []
    for i in range(600):
        key = None if i % 50 == 0 else (0 if i % 3 == 0 else rng.randint(1, 40))
        rows.append((key, rng.choice([1, 2]), rng.choice([None, 5]), rng.choice([None, "a", "b"]),
                     rng.choice([None, "x", "y", "z"])))
    rows += rows[:20]
    df = spark.createDataFrame(rows, "k bigint, ext int, chg int, kept string, dropped string")

    def order(r):
        return (-r[1], -(r[2] if r[2] is not None else -10**9),
                r[3] is not None, r[3] or "", r[4] is not None, r[4] or "")

    best = {}
    for r in rows:
        if r[0] not in best or order(r) < order(best[r[0]]):
            best[r[0]] = r
    for keep in (["kept"], ["kept", "chg"], []):
        got = dedup.latest_per_key_pruned(df, "k", ["ext", "chg"], keep)
        assert got.columns == [c for c in df.columns if c == "k" or c in keep]
        index = [df.columns.index(c) for c in got.columns]
        expected = Counter(tuple(r[i] for i in index) for r in best.values())
        assert Counter(tuple(r) for r in got.collect()) == expected


def test_prior_counts_with_hot_group_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, 7 if i % 2 == 0 else rng.randint(1, 20), rng.randint(0, 1)) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "id bigint, grp bigint, flag int")
    got, sliced = ({r["id"]: (r["prior_rows"], r["prior_flags"]) for r in
                    aggregates.prior_counts(df, "grp", "id", {"prior_flags": "flag"}, slices).collect()}
                   for slices in (None, 9))
    seen = defaultdict(lambda: [0, 0])
    expected = {}
    for i, grp, flag in sorted(rows):
        expected[i] = tuple(seen[grp])
        seen[grp][0] += 1
        seen[grp][1] += flag
    assert got == expected
    assert sliced == expected


def test_an_outlying_value_leaves_the_slices_even(spark):
    ids = spark.range(1, 10_001).unionByName(spark.createDataFrame([(4 * 10**17,)], "id bigint"))
    sizes = [r["count"] for r in aggregates.range_slices(ids, "id", 8).groupBy("_slice").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 10_000 / 8


def test_column_profile_ignores_the_session_time_zone(spark):
    # 02:30 does not exist on this day in New York.
    df = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00' AS at UNION ALL SELECT timestamp_ntz'2025-03-09 02:30:00.250'")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = profiling.column_profile(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row["min_value"], row["max_value"]) == ("2025-03-09 02:30:00", "2025-03-09 02:30:00.25")


def test_exact_percentiles(spark):
    values = [("a", v) for v in [5, 1, 3, 2, 4, None]] + [("b", None)] + [("c", v) for v in range(1, 71)]
    df = spark.createDataFrame(values, "g string, v int")
    got = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in
           aggregates.exact_percentiles(df, "g", "v", {"p50": 50, "p90": 90}).collect()}
    assert got == {"a": (5, 3, 5), "b": (0, None, None), "c": (70, 35, 63)}


def test_heavy_hitters_are_all_found(spark):
    rng = random.Random(11)
    items = ["hot"] * 3000 + ["warm"] * 400 + [f"c{rng.randint(0, 5000)}" for _ in range(6600)] + [None] * 50
    df = spark.createDataFrame([(x,) for x in items], "code string").repartition(4)
    got = dict(sketches.heavy_hitters(df, "code", 0.02).collect())
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 10 and abs(got["warm"] - 400) <= 10  # 0.1% of the rows


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 3000).select("id", (F.col("id") + 1).alias("next")).repartition(3)
    other = spark.createDataFrame([(9000, 9001), (9001, 9001), (9500, 9500)], "id bigint, next bigint")
    got = {r["node"]: r["component"] for r in graph.connected_components(chain.unionByName(other), "id", "next").collect()}
    assert got == {n: 1 for n in range(1, 3001)} | {9000: 9000, 9001: 9000, 9500: 9500}
    assert graph.connected_components(other.limit(0), "id", "next").count() == 0


def test_bernoulli_sample_is_reproducible(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "key")
    a = {r[0] for r in sketches.bernoulli_sample(df, 0.1, 42, "key").collect()}
    b = {r[0] for r in sketches.bernoulli_sample(df.repartition(5), 0.1, 42, "key").collect()}
    assert a == b and 1800 < len(a) < 2200


def test_bipartite_components_match_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randint(1, 60), f"h{rng.randint(1, 40)}") for _ in range(90)] + [(999, "lonely")]
    df = spark.createDataFrame(edges, "p bigint, h string")
    got = {r["p"]: r["component"] for r in graph.bipartite_components(df, "p", "h").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for p, h in edges:
        a, b = find(("p", p)), find(("h", h))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for p, _ in edges:
        groups[find(("p", p))].append(p)
    expected = {p: min(ps) for ps in groups.values() for p in ps}
    assert got == expected


def test_ntz_micros_ignores_the_session_time_zone(spark):
    import datetime as dt

    from featurelake.functions.timefmt import ntz_micros

    # Wall-clock times made up for the test; 02:30 on 2025-03-09 does not exist in New York.
    times = [dt.datetime(2025, 3, 9, 2, 30, 0, 123456), dt.datetime(2025, 3, 9, 3, 30),
             dt.datetime(2025, 11, 2, 1, 30), dt.datetime(1969, 12, 31, 23, 59, 59, 999999)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(ntz_micros(F.col("ts"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    epoch = dt.datetime(1970, 1, 1)
    assert got == [(t - epoch) // dt.timedelta(microseconds=1) for t in times]


def test_a_large_feed_is_joined_to_its_labels_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    feed = spark.range(4000).select(F.col("id").alias("encounter_id"), F.lit("x").alias("race"))
    labels = spark.range(2000, 4500).select(F.col("id").alias("encounter_id"), F.lit("NO").alias("readmitted"))
    joined = joins.attach_labels(feed, labels, on="encounter_id")
    shares = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 4500 and max(shares) < 250

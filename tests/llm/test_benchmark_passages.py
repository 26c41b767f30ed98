"""Benchmark passages against a plain search. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re

from featurelake.llm import benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda letter: letter[0].lower(), word) for word in WORD.findall(text or "")]


def made_up(rng: random.Random) -> tuple[list, list]:
    some = lambda n: "".join(rng.choice(["a", "B", "ça", "Éa", "9", "x1"]) + rng.choice([" ", ", ", "\n", "-", "."]) for _ in range(n))
    items = [(i, some(rng.choice([10, 11, 30]))) for i in range(30)]
    items += [(30, "only seven words are in this item"), (31, "two words"), (32, None), (33, " . "), (None, some(12)), (3, items[3][1]), (3, some(15))]
    texts = [some(rng.randint(0, 60)) for _ in range(100)]
    texts += [some(rng.randint(0, 9)) + (rng.choice(items)[1] or "") + some(rng.randint(0, 30)) for _ in range(200)]
    texts += [None, "", "...", "Two  WORDS", some(30_000) + items[0][1] + some(20_000), texts[150], texts[150]]
    return items, [(i if i % 50 else None, text, "clash") for i, text in enumerate(texts)]


def expected(items: list, text: str | None) -> tuple[int, set[int], list[str]]:
    own, hit, named = words(text), set(), set()
    places: dict[tuple, list[int]] = {}
    for n in {min(10, len(words(item))) for _, item in items} - {0}:
        for i in range(len(own) - n + 1):
            places.setdefault(tuple(own[i:i + n]), []).append(i)
    for item_id, item in items:
        wanted = words(item)
        n = min(10, len(wanted))
        for i in range(len(wanted) - n + 1 if n else 0):
            for at in places.get(tuple(wanted[i:i + n]), []):
                hit.update(range(at, at + n))
                named.add(str(item_id))
    return len(own), hit, sorted(named - {"None"})


def test_passages_equal_a_plain_search(spark, monkeypatch):
    items, docs = made_up(random.Random(2))
    item_rows = spark.createDataFrame(items, "item_id bigint, text string")
    doc_rows = spark.createDataFrame(docs, "doc_id bigint, text string, window string").repartition(3)
    right = sorted((str(i), n, len(hit), named, bool(hit)) for i, text, _ in docs for n, hit, named in [expected(items, text)])
    for table_size in (benchmark_passages.TABLE_SIZE, 100):  # the second takes several passes
        monkeypatch.setattr(benchmark_passages, "TABLE_SIZE", table_size)
        got = benchmark_passages.contamination(doc_rows, item_rows).collect()
        assert sorted((str(r["doc_id"]), *r[1:]) for r in got) == right
    assert sum(r[-1] for r in right) > 150
    assert benchmark_passages.contamination(doc_rows, item_rows.limit(0)).where("not contaminated").count() == len(docs)
    assert benchmark_passages.contamination(doc_rows.limit(0), item_rows).count() == 0


def test_passages_are_cut_and_copies_of_items_dropped(spark):
    item = "one two three four five six seven eight nine ten eleven"
    long = " ".join(f"own{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"Before. {item}! After, {long}", "x"), (2, item.upper(), "x"), (3, long, "x"), (4, None, "x"), (4, None, "x"),
                                  (5, f"{item} {long}\n{item}", "x")], "doc_id bigint, text string, spans string")
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    got = benchmark_passages.decontaminate(docs, items, most_hit=0.5)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, f"Before! After, {long}", "x"), (3, long, "x"), (4, None, "x"), (4, None, "x"), (5, f" {long}", "x")]

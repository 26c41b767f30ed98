"""Ranked search against a plain computation of every score. All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from featurelake.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda letter: letter[0].lower(), word) for word in WORD.findall(text or "")]


def expected(docs: list, items: list, k: int) -> list[tuple]:
    held = [(doc_id, Counter(words(text))) for doc_id, text in docs if doc_id is not None]
    held = [(doc_id, terms) for doc_id, terms in held if terms]
    n_docs, n_words = len(held), sum(terms.total() for _, terms in held)
    occurs = Counter(term for _, terms in held for term in terms)
    wanted: dict = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(words(text))
    rows = []
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, own in held:
            length = 50 + 50 * own.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * occurs[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * length))
                        for t in terms if t in own)
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return rows


def made_up(seed: int) -> tuple[list, list]:
    rng = random.Random(seed)
    some = lambda n: " ".join(rng.choice(["the", "OF", "é", "Straße"] if rng.random() < 0.5 else [f"w{int(rng.paretovariate(0.6)) % 3000}"]) for _ in range(n))
    docs = [(i, some(rng.randint(0, 80))) for i in range(1500)]
    docs += [(3000 + i, docs[i % 7][1]) for i in range(60)]  # ties
    docs += [(None, "the w1"), (4000, None), (4001, ""), (4002, "w1 " * 30_000), (5, docs[5][1])]
    items = [(i, some(rng.randint(1, 40))) for i in range(40)] + [(40, None), (41, "nowhere"), (None, "w1 w2"), (3, "the w7"), (3, "the w7")]
    return docs, items


def test_ranks_equal_all_scores_sorted(spark, monkeypatch):
    docs, items = made_up(1)
    doc_rows = spark.createDataFrame([(*row, "clash") for row in docs], "doc_id bigint, text string, score string").repartition(5)
    item_rows = spark.createDataFrame(items, "item_id bigint, text string")
    right = sorted(expected(docs, items, 50), key=str)
    assert sorted(map(tuple, lexical_search.search(doc_rows, item_rows).collect()), key=str) == right
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 200)  # several passes
    assert sorted(map(tuple, lexical_search.search(doc_rows, item_rows).collect()), key=str) == right
    assert lexical_search.search(doc_rows.limit(0), item_rows).count() == lexical_search.search(doc_rows, item_rows.limit(0)).count() == 0


def test_accumulators_stop_without_changing_the_best():
    rng = np.random.default_rng(3)
    stopped = 0
    for _ in range(200):
        lists = [(np.flatnonzero(rng.random(400) < share), weight) for share, weight in ((0.05, 900), (0.1, 500), (0.6, 40), (0.9, 9))]
        lists = [(docs, rng.integers(1, weight, len(docs))) for docs, weight in lists if len(docs)]
        whole = np.zeros(400, np.int64)
        for docs, added in lists:
            whole[docs] += added
        best = np.lexsort((np.arange(400), -whole))[:10]
        found, exact = lexical_search.accumulate(lists, 400, 10, 1)
        assert (exact == whole[found]).all() and set(best[whole[best] > 0]) <= set(found)
        stopped += len(found) < np.count_nonzero(whole)
    assert stopped > 100

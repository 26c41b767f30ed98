"""Spelling variants against a comparison of all words with all. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from featurelake.llm import spelling_variants


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i] + [0] * len(b)
        for j, y in enumerate(b, 1):
            row[j] = min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y))
    return row[-1]


def made_up() -> list[str | None]:
    rng = random.Random(9)
    letters = "abcdeéÀß"
    words = ["".join(rng.choices(letters, k=rng.randint(6, 9))) for _ in range(60)]
    for word in words[:40]:
        at = rng.randrange(len(word))
        words += [word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1:]]
    counts = [rng.choice([1, 2, 3, 25, 400]) for _ in words]
    bag = [word for word, n in zip(words, counts) for _ in range(n)]
    bag += ["zzzzzzz"] * 400 + ["zzzzzzy"] * 30 + ["zzzzzyy"] * 3  # forms in a row
    rng.shuffle(bag)
    texts = [rng.choice([" ", ", ", "\n", "-7"]).join(bag[i:i + 50]).replace("a", rng.choice("aA")) for i in range(0, len(bag), 50)]
    return [*texts, texts[0], None, "", "...", "é" * 50_000, "é" * 50_000, "é" * 49_999 + " " + "é" * 49_999]


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    texts = made_up()
    counts = Counter(re.sub("[A-Z]", lambda x: x[0].lower(), word) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    apart = lambda a, b: len(a) > 1000 and a != b if min(len(a), len(b)) > 1000 else abs(len(a) - len(b)) <= 1 and distance(a, b) == 1
    near = {a: [b for b in counts if apart(a, b)] for a in counts}
    best = {a: min(near[a], key=lambda b: (-counts[b], b), default=None) for a in counts}
    form = {a: b if b and counts[b] >= 10 * counts[a] else None for a, b in best.items()}

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    right = {(a, form[a], root(a), n, len(near[a]), counts.get(form[a])) for a, n in counts.items()}
    assert sum(1 for a in form.values() if a) > 20 and any(form[b] for b in form.values() if b)  # a chain of forms
    docs = spark.createDataFrame([(text, "clash") for text in texts], "text string, word string").repartition(3)
    for block in (spelling_variants.BLOCK, 5):  # the second cuts every group of words into blocks
        monkeypatch.setattr(spelling_variants, "BLOCK", block)
        got = spelling_variants.spelling_variants(docs).collect()
        assert len(got) == len(right) and set(map(tuple, got)) == right
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_the_trie_reaches_all_counts_within_the_budget():
    rng = np.random.default_rng(4)
    words = pd.Series(["".join(rng.choice(list("abcdefgh"), rng.integers(4, 8))) for _ in range(1500)]).drop_duplicates()
    counts = spelling_variants.letter_counts(words)
    counts = counts[np.lexsort(counts.T[::-1])]
    found = [pair for left, right in spelling_variants.close_leaves(counts) for pair in zip(left.tolist(), right.tolist())]
    off = counts.astype(int)[:, None, :] - counts
    close = (np.maximum(off, 0).sum(axis=2) <= 1) & (np.maximum(-off, 0).sum(axis=2) <= 1)
    assert len(found) == len(set(found)) and set(found) == set(zip(*(x.tolist() for x in np.nonzero(np.triu(close, 1)))))

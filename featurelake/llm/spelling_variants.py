"""Groups of spellings of one word, found by the counts of its letters.

Letters fall into 16 groups. One inserted, deleted or replaced letter adds one
to at most one group's count and takes one from at most another. Words are the
leaves of a trie whose levels are these counts. A search goes down every branch
that its budget of one surplus and one deficit allows, and compares the leaves
it reaches letter by letter.

The 16 counts are cut into three sections, and a single edit leaves one of them
as it is. So each task searches words that share a section, and large groups of
these are cut into blocks that meet two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.tables import stored

NOT_LETTERS = r"[^A-Za-zÀ-ÿ]+"
TEXTS_AT_ONCE = 500
SHORTEST, LEAST = 7, 2  # letters and occurrences of the words compared
COMMONER = 10  # how many times as common a spelling must be to stand for another
GROUPS, STEP, SECTIONS = 16, 7, ((0, 5), (5, 10), (10, 16))
BLOCK = 20_000  # words that one search holds, twice at most
LEAF = 16384  # pairs that are compared at once instead of going further down


def letter_counts(words: pd.Series) -> np.ndarray:
    """How many letters of each group a word has. Letters are dealt out by code
    point, in a step that gives every section some frequent ones."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(words)), words.str.len())
    return np.bincount(word * GROUPS + letters * STEP % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS).clip(max=60).astype(np.uint8)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def halves(words: pd.Series) -> np.ndarray:
    """Hashes of a word's first and last letters, half as many as it has, then
    of half as many as it would have with a letter less. Of two words one edit
    apart, the first or the last half of the shorter one's length is the same."""
    sizes = lambda word: (len(word) // 2, (len(word) - 1) // 2)
    return np.array([[(hash(word[:n]), hash(word[len(word) - n:])) for n in sizes(word)] for word in words]).reshape(-1, 2, 2)


def close_leaves(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places, the smaller one first, whose counts are within the
    budget. The rows of ``counts`` must be in order: a branch of the trie is a
    range of rows that begin alike."""
    columns = np.ascontiguousarray(counts.T).astype(np.int8)
    open_nodes = [(0, 0, len(counts), np.arange(len(counts)), np.zeros((2, len(counts)), np.int8))]
    while open_nodes:
        level, low, high, searching, spent = open_nodes.pop()
        if level == GROUPS or (high - low) * len(searching) <= LEAF:
            surplus, deficit = (np.repeat(x[:, None], high - low, axis=1) for x in spent)
            for column in columns[level:]:
                off = column[low:high] - column[searching][:, None]
                surplus += np.maximum(off, 0)
                deficit -= np.minimum(off, 0)
                np.minimum(surplus, 2, out=surplus)
                np.minimum(deficit, 2, out=deficit)
            left, right = np.nonzero((surplus <= 1) & (deficit <= 1) & (searching[:, None] < np.arange(low, high)))
            yield searching[left], right + low
            continue
        branch = columns[level, low:high]
        starts = np.flatnonzero(np.diff(branch, prepend=branch[0] ^ 1)) + low
        own = columns[level, searching]
        for start, stop in zip(starts, [*starts[1:], high]):
            off = columns[level, start] - own
            now = spent + np.stack([np.maximum(off, 0), np.maximum(-off, 0)])
            go = (now <= 1).all(axis=0) & (searching < stop)
            if go.any():
                open_nodes.append((level + 1, start, stop, searching[go], now[:, go]))


def near_words(rows: pd.DataFrame, section: int, within: bool) -> pd.DataFrame:
    """All pairs of words one edit apart, each both ways, among ``rows``
    (``word``, ``n``, ``block``) that share a section of counts. Pairs that an earlier
    section finds as well are left to it. Words of a pair are in one block if
    ``within``, otherwise in two."""
    counts = letter_counts(rows["word"])
    order = np.lexsort(counts.T[::-1])
    counts, rows = counts[order], rows.iloc[order]
    word, n, block = (rows[name].to_numpy() for name in ("word", "n", "block"))
    size, half = rows["word"].str.len().to_numpy(), halves(rows["word"])
    found = [(np.empty(0, int), np.empty(0, int))]
    for left, right in close_leaves(counts):
        alike = half[left, (size[left] > size[right]).astype(int)] == half[right, (size[right] > size[left]).astype(int)]
        likely = alike.any(axis=1)
        left, right = left[likely], right[likely]
        mine = (block[left] == block[right]) == within
        for start, stop in SECTIONS[:section]:
            mine &= (counts[left, start:stop] != counts[right, start:stop]).any(axis=1)
        pairs = [(a, b) for a, b in zip(left[mine], right[mine]) if one_edit_apart(word[a], word[b])]
        if pairs:
            found.append(tuple(np.array(pairs).T))
    left, right = (np.concatenate(x) for x in zip(*found))
    one, other = np.concatenate([left, right]), np.concatenate([right, left])
    return pd.DataFrame({"word": word[one], "near": word[other], "near_n": n[other]})


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            words = pc.split_pattern_regex(pc.ascii_lower(batch["text"].slice(start, TEXTS_AT_ONCE)), pattern=NOT_LETTERS).flatten()
            counts = pc.value_counts(words.filter(pc.greater_equal(pc.utf8_length(words), SHORTEST)))
            yield pa.RecordBatch.from_arrays(counts.flatten(), ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts. A word is a whole run
    of letters of the western European alphabets, with A-Z in lower case."""
    counted = docs.select("text").mapInArrow(_counted, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)


def _sections(words: DataFrame) -> DataFrame:
    """``words`` once for each section of their counts (``section``, ``same``) and each two blocks
    (``one``, ``two``) that their own ``block`` is one of."""
    @F.pandas_udf("binary")
    def counts(batch: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in letter_counts(batch)])

    cuts = F.array(*[F.substring("counts", start + 1, stop - start) for start, stop in SECTIONS])
    dealt = words.withColumn("counts", counts("word")).select("word", "n", F.posexplode(cuts).alias("section", "same"))
    sizes = dealt.groupBy("section", "same").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = dealt.join(sizes, ["section", "same"]).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "section", "same", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "word", "n", "block")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every ``word`` of seven letters or more that occurs twice or more in the
    ``text`` of ``docs``, with its occurrences ``n``, the number of words one
    edit from it (``n_near``), the ``form`` it is a variant of, that one's
    ``form_n``, and the ``root`` that forms lead to.

    The form is the most frequent near word (of equal ones the first by code
    point) if it occurs ten times as often as the word; otherwise it is null.
    Null and empty texts have no words; repeated rows count each time.
    """
    words = stored(word_counts(docs), "word-counts")

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return near_words(rows, int(key[0]), key[2] == key[3])

    key = ["section", "same", "one", "two"]  # dealt out anew, for a section's blocks would stay in one task
    pairs = _sections(words).repartition(*key).groupBy(*key).applyInPandas(search, "word string, near string, near_n bigint")
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    frequent = -F.col("best.col1") >= COMMONER * F.col("n")
    placed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.col1")).alias("form_n")), "near-words")
    return placed.join(_roots(placed.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Each word's last form. A form is ten times as common as its word, so
    chains are short; each turn doubles the steps taken."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(onward, "root", "left_semi").isEmpty():
            return forms
        forms = stored(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")

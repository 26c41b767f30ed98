"""Benchmark passages inside a corpus, found with Spark's own functions only.

Test items are cut into windows of ten words. Any ten words of a text hold one
run of five that starts at a multiple of six, so only these runs are looked up,
in a hash table that every task gets of the runs inside all windows. Where one
is found, the windows around it are compared word by word with the items'.
Texts are not shuffled. What is found can be cut out, or the texts dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.llm.expressions import let
from featurelake.llm.tables import stored

WINDOW = 10  # words
#: Windows whose runs are sent to the tasks at a time, some 100 MB. A larger benchmark takes several passes.
TABLE_SIZE = 500_000
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MOST_HIT = 0.5  # of a text's words, before the whole text goes


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), BREAK), lambda word: word != "")


def windows(words: Column, length: int) -> Column:
    """All runs of ``length`` words as ``at`` (from 0) and ``window``."""
    def listed(words: Column) -> Column:
        cut = lambda i: F.struct((i - 1).alias("at"), F.array_join(F.slice(words, i, length), " ").alias("window"))
        starts = F.sequence(F.lit(1), F.size(words) - length + 1)
        return F.when(F.size(words) >= length, F.transform(starts, cut)).otherwise(F.array())

    return let(words, listed)


def item_windows(items: DataFrame) -> DataFrame:
    """``item_id``, ``window`` and its ``length`` in words, each window of an
    item once. An item of fewer than ten words is one window."""
    split = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    own = F.when(F.size("words") < WINDOW, F.array(F.struct(F.lit(0).alias("at"), F.array_join("words", " ").alias("window")))).otherwise(
        windows(F.col("words"), WINDOW))
    return split.select("item_id", F.least(F.size("words"), F.lit(WINDOW)).alias("length"), F.explode(own).alias("own")).select(
        "item_id", "own.window", "length").distinct()


def _anchor(length: int) -> tuple[int, int]:
    """A size and a step, so that any ``length`` words hold exactly one run of
    that size which starts at a multiple of the step."""
    size = (length + 1) // 2
    return size, length - size + 1


def anchor_places(words: Column, length: int) -> Column:
    """The runs to look up in a text for windows of ``length`` words: each with
    all words that such a window around it can have (``near``), where these
    begin in the text (``first``) and how many stand before the run (``skip``)."""
    size, step = _anchor(length)

    def placed(words: Column) -> Column:
        def place(i: Column) -> Column:
            first = F.greatest(i - (step - 1), F.lit(0))
            return F.struct(F.lit(length).alias("length"), first.alias("first"), (i - first).alias("skip"),
                            F.slice(words, first + 1, i - first + (size + step - 1)).alias("near"))
        return F.when(F.size(words) >= length, F.transform(F.sequence(F.lit(0), F.size(words) - size, F.lit(step)), place)).otherwise(F.array())

    if length == 0:
        return F.array(F.struct(*[F.lit(0).alias(name) for name in ("length", "first", "skip")], F.slice(words, 1, 0).alias("near")))
    return let(words, placed)


def _run(words: Column, length: Column, skip: Column) -> Column:
    """The run of a place, or of a window at ``skip``, as text."""
    return F.coalesce(F.array_join(F.slice(words, skip + 1, F.shiftright(length + 1, 1)), " "), F.lit(""))


def _places_found(texts: DataFrame, table: DataFrame, lengths: list[int]) -> DataFrame:
    """``texts`` (``row``, ``words``) with the places whose runs occur in the windows of ``table``.
    ``lengths`` may hold 0: that gives each text one place more, so that those without any stay."""
    inner = F.explode(F.sequence(F.lit(0), F.col("length") - F.shiftright(F.col("length") + 1, 1)))
    runs = (table.select("length", F.split("window", " ").alias("words"), inner.alias("skip"))
            .select("length", _run(F.col("words"), F.col("length"), F.col("skip")).alias("run")).distinct())
    places = texts.select("row", F.explode(F.concat(*[anchor_places(F.col("words"), n) for n in lengths])).alias("place"))
    keyed = places.select("row", "place.*").withColumn("run", _run(F.col("near"), F.col("length"), F.col("skip")))
    always = texts.sparkSession.range(1).select(F.lit(0).alias("length"), F.lit("").alias("run"))
    return keyed.join(F.broadcast(runs.unionByName(always)), ["length", "run"]).drop("run", "skip")


def find_passages(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``docs`` (``doc_id``, ``text``) hold of ``items`` (``item_id``, ``text``).

    The first table has a row for each row of ``docs``: ``doc_id``, ``text_key``
    (a digest of the text) and ``n_words``. The second has one for each distinct
    text with a hit: ``text_key``, ``spans`` (first and last word of each passage,
    from 0, in order), ``n_hit`` (their words) and ``items`` (ids as text, sorted).

    A null text has no words. An item without an id is found but not named.
    Repeated rows on either side change nothing but the number of rows.
    """
    known = stored(item_windows(items), "item-windows")
    table = known.select("window", "length").distinct()
    size = table.agg(F.count(F.lit(1)).alias("n"), F.collect_set("length").alias("lengths")).first()  # ten lengths at most
    passes = max(1, -(-size["n"] // TABLE_SIZE))
    row = F.struct("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), F.size("words").alias("n_words"))
    texts = docs.select("doc_id", "text", words(F.coalesce("text", F.lit(""))).alias("words")).select(row.alias("row"), "words")
    parts = [table.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == turn) for turn in range(passes)]
    places = stored(reduce(DataFrame.unionByName, [
        _places_found(texts, part, [0] * (turn == 0) + sorted(size["lengths"])) for turn, part in enumerate(parts)])
                    .select("row.*", "length", "first", "near"), "benchmark-places")
    around = F.coalesce(*[F.when(F.col("length") == n, windows(F.col("near"), n)) for n in size["lengths"] or [WINDOW]])
    own = (places.where("length > 0").select("text_key", "first", "near", "length").distinct()
           .select("text_key", "first", "length", F.explode(around).alias("own"))
           .select("text_key", (F.col("first") + F.col("own.at")).alias("at"), "length", "own.window")
           .join(table, ["window", "length"], "left_semi").distinct())
    reached = own.groupBy("text_key").agg(F.flatten(F.collect_list(F.sequence("at", F.col("at") + F.col("length") - 1))).alias("hit"))
    named = (own.select("text_key", "window").distinct().join(known, "window").groupBy("text_key")
             .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    spans = reached.select("text_key", let(F.array_sort(F.array_distinct("hit")), lambda hit: F.struct(
        F.size(hit).alias("n_hit"), _runs(hit).alias("spans"))).alias("hit")).select("text_key", "hit.*")
    return places.where("length = 0").select("doc_id", "text_key", "n_words"), spans.join(named, "text_key")


def _runs(numbers: Column) -> Column:
    """First and last of each run of successive numbers in an ascending array."""
    apart = lambda x, i, step: F.coalesce(F.get(numbers, i + step) != x + step, F.lit(True))
    first = F.filter(numbers, lambda x, i: apart(x, i, -1))
    last = F.filter(numbers, lambda x, i: apart(x, i, 1))
    return F.zip_with(first, last, lambda a, b: F.struct(a.alias("first"), b.alias("last")))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``n_words``, ``n_hit``, ``items`` and whether it
    is ``contaminated``, as :func:`find_passages` has them."""
    rows, found = find_passages(docs, items)
    return rows.join(found, "text_key", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def without_passages(text: Column, spans: Column) -> Column:
    """``text`` without the words of ``spans`` and what stands before each."""
    def joined(breaks: Column, whole: Column) -> Column:
        pieces = F.zip_with(breaks, whole, lambda gap, word: F.concat(gap, F.coalesce(word, F.lit(""))))
        keep = lambda pieces: F.transform(F.sequence(F.lit(0), F.size(spans)), lambda i: let(
            F.coalesce(F.get(spans, i - 1)["last"] + 1, F.lit(0)), lambda start: F.array_join(
                F.slice(pieces, start + 1, F.coalesce(F.get(spans, i)["first"], F.size(pieces)) - start), "")))
        return F.array_join(let(pieces, keep), "")

    return let(F.split(text, WORD), lambda breaks: let(
        F.filter(F.split(text, BREAK), lambda word: word != ""), lambda whole: joined(breaks, whole)))


def decontaminate(docs: DataFrame, items: DataFrame, most_hit: float = MOST_HIT) -> DataFrame:
    """``docs`` without benchmark passages: a text that is benchmark in more
    than ``most_hit`` of its words goes, from others the passages are cut.
    All columns and all other rows stay as they are."""
    rows, found = find_passages(docs, items)
    n_words = rows.groupBy("text_key").agg(F.first("n_words").alias("n_words"))
    verdict = found.join(n_words, "text_key").select("text_key", "spans", (F.col("n_hit") > most_hit * F.col("n_words")).alias("drop"))
    keyed = docs.select(F.struct("*").alias("doc"), F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    judged = keyed.join(verdict, "text_key", "left").where(~F.coalesce("drop", F.lit(False)))
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(without_passages(F.col("doc.text"), F.col("spans")))
    return judged.select(*[(text if name == "text" else F.col("doc")[name]).alias(name) for name in docs.columns])

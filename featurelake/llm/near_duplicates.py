"""Near-duplicate documents by weighted MinHash of their word shingles.

A shingle's weight is how often its five words occur in the text. Hashed darts
are thrown at each unit of weight, in an order and at a coordinate that only
the shingle decides; the earliest dart at each coordinate is the signature.
Two texts agree at a coordinate with a probability equal to their weighted
Jaccard similarity. Throwing stops once every coordinate is hit, after about
k log k darts however long the text is.

Texts with the same shingles become one node. Nodes that agree on a band of
coordinates meet in a bucket. Each is first compared with the node that meets
most others, which joins most texts of a class. Then members of a bucket that
are still in different classes are compared, however large the bucket is.

Texts of one template can all lie just below the wanted similarity, so a large
bucket has far more pairs than links. Shingles tell most of them apart unseen:
two texts that share no rare shingle have at most their common ones in common,
and where those are too few, the pair can't be similar. So a text is compared
with the few that share something rare with it, and with those that differ from
the template as little as it does.

Signatures and rare shingles only rule pairs out: a link needs a similarity that
was counted from the texts' shingles. Links are joined into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.tables import stored
from featurelake.operators.graph import connected_components

SHINGLE = 5  # words
SIMILAR = 0.8
COORDINATES = 128
#: A pair at the wanted similarity agrees on a given band with probability 0.26,
#: and on one of 21 bands that share no coordinate with 0.998.
BANDS, ROWS = 21, 6
#: Signatures estimate similarity with a standard deviation of 0.035 at 0.8.
#: Pairs are ruled out at more than three of them below.
SLACK = 0.11
#: A shingle is rare if no more texts than these hold it.
RARE = 10
#: Bits that mark the texts to compare. They take 16 MB in every task's memory;
#: beyond some ten million texts, more and more others pass with them.
MARKS = 1 << 27
TEXTS_AT_ONCE, WORDS_AT_ONCE = 512, 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingle_units(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all units of weight and the text each belongs to. ``words``
    holds the word hashes of all texts in a row, ``ends`` where each ends. The
    n-th occurrence of a shingle is its n-th unit. A text of fewer than five
    words is one shingle."""
    sizes = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(ends)), sizes)
    left = ends[text] - np.arange(len(words))  # words from here to the end of the text
    whole = np.zeros(len(words), np.uint64)
    for n in range(SHINGLE):
        inside = np.flatnonzero(left > n)
        whole[inside] = _mixed(whole[inside] + _ODD + words[inside + n])
    start = (left >= SHINGLE) | (left == sizes[text])
    whole, text = whole[start], text[start]
    order = np.lexsort((whole, text))
    whole, text = whole[order], text[order]
    new = np.ones(len(whole), bool)
    new[1:] = (whole[1:] != whole[:-1]) | (text[1:] != text[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(whole)), 0))
    return _mixed(whole + _ODD * (np.arange(len(whole)) - first).astype(np.uint64)), text


def signatures(units: np.ndarray, text: np.ndarray, n_texts: int, k: int = COORDINATES) -> np.ndarray:
    """The ``n_texts`` x ``k`` signature of 16-bit values. Every text needs a
    unit of weight; ``text`` must ascend."""
    result = np.zeros((n_texts, k), np.uint16)
    weights = np.bincount(text, minlength=n_texts)
    reach = (k * np.log(k) + 2 * k) / np.maximum(weights, 1)
    open_texts = weights > 0
    while open_texts.any():
        thrown = open_texts[text]
        key, owner = units[thrown], text[thrown]
        at = np.zeros(len(key))
        darts = []
        while len(key):  # the next dart of each unit that is not yet beyond its text's reach
            key = _mixed(key + _ODD)
            at = at - np.log1p(-(key >> np.uint64(11)).astype(np.float64) * 2.0**-53)
            near = at <= reach[owner]
            key, owner, at = key[near], owner[near], at[near]
            darts.append((owner, at, key))
        owner, at, key = (np.concatenate(x) for x in zip(*darts))
        value = _mixed(key ^ _ODD)
        place = owner * k + (value % np.uint64(k)).astype(np.int64)
        last_first = np.argsort(-at)  # the earliest dart is written last and stays
        hit = np.zeros(n_texts * k, bool)
        hit[place] = True
        result.reshape(-1)[place[last_first]] = (value >> np.uint64(48)).astype(np.uint16)[last_first]
        open_texts &= ~hit.reshape(n_texts, k).all(axis=1)
        reach = reach * 2
    return result


def _words(text: Column) -> Column:
    """Hashes of a text's words. Case and the kind of white space don't matter."""
    return F.transform(F.filter(F.split(F.lower(text), r"\s+"), lambda word: word != ""), lambda word: F.xxhash64(word))


def _parts(batch: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Units of weight, the text each belongs to and the texts' numbers of
    words, for some texts at a time, to keep the units in memory few."""
    sizes = pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False)
    words, ends = batch.flatten().to_numpy().view(np.uint64), np.cumsum(sizes)
    done = 0
    while done < len(batch):
        start = int(ends[done - 1]) if done else 0
        stop = min(done + TEXTS_AT_ONCE, max(done + 1, int(np.searchsorted(ends, start + WORDS_AT_ONCE))))
        part = ends[done:stop] - start
        yield *shingle_units(words[start:start + part[-1]], part), sizes[done:stop]
        done = stop


def signature(text: Column) -> Column:
    """Signature (``binary``) of a text column, followed by 64 bits that depend
    on all shingles; null for a text without words."""

    @F.arrow_udf("binary")
    def signed(batch: pa.Array) -> pa.Array:
        result = []
        for units, text, sizes in _parts(batch):
            whole = np.zeros(len(sizes), np.uint64)
            np.add.at(whole, text, _mixed(units))
            found = signatures(units, text, len(sizes))
            result += [row.tobytes() + total.tobytes() if size else None for row, total, size in zip(found, whole, sizes)]
        return pa.array(result, pa.binary())

    return signed(_words(text))


def _shingles(text: Column) -> Column:
    """A text's units of weight as 32-bit hashes (``binary``). Among n units,
    chance makes a share of n / 2**32 look alike."""

    @F.arrow_udf("binary")
    def packed(batch: pa.Array) -> pa.Array:
        result = []
        for units, text, sizes in _parts(batch):
            short = (units >> np.uint64(32)).astype(np.uint32)
            ends = np.searchsorted(text, np.arange(len(sizes) + 1))
            result += [short[start:stop].tobytes() for start, stop in zip(ends[:-1], ends[1:])]
        return pa.array(result, pa.binary())

    return packed(_words(text))


def _similarity(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of two texts' shingles."""

    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        result = []
        for a, b in zip(left, right):
            a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b))
            common = len(np.intersect1d(a, b, assume_unique=True))
            result.append(common / (len(a) + len(b) - common))
        return pa.array(result, pa.float64())

    return similarity(left, right)


def agreement(left: Column, right: Column) -> Column:
    """Share of coordinates in which two signatures agree."""

    @F.arrow_udf("double")
    def share(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(len(x), -1)[:, :COORDINATES] for x in (left, right))
        return pa.array((a == b).mean(axis=1))

    return share(left, right)


def sketch(signature: Column) -> Column:
    """Four bits of each coordinate, fifteen coordinates to a number, for
    comparisons inside a join."""
    digits = F.regexp_replace(F.hex(F.substring(signature, 1, 2 * COORDINATES)), "(.)...", "$1")
    return F.array(*[F.conv(F.substring(digits, at + 1, 15), 16, 10).cast("long") for at in range(0, COORDINATES, 15)])


def differing(left: Column, right: Column) -> Column:
    """In how many coordinates two sketches differ. The signatures differ in at
    least as many, so a limit on this number loses no pair that they would keep."""
    halved = lambda x: x.bitwiseOR(F.shiftright(x, 1))
    low_bits = lambda x: halved(x).bitwiseOR(F.shiftright(halved(x), 2)).bitwiseAND(F.lit(0x111111111111111))
    each = F.zip_with(left, right, lambda a, b: F.bit_count(low_bits(a.bitwiseXOR(b))))
    return F.aggregate(each, F.lit(0), lambda total, n: total + n)


def _may_be_similar(left: str, right: str) -> Column:
    return agreement(F.col(left), F.col(right)) >= SIMILAR - SLACK


def _other(table: DataFrame, *names: str) -> DataFrame:
    """The named columns, to be joined as those of a pair's other side."""
    return table.select(*[F.col(name).alias("other" if name == "node" else f"other_{name}") for name in names])


def _maybe_among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows of ``texts`` whose ``text_key`` is in ``wanted``, and few others:
    each wanted key sets one of ``MARKS`` bits, which are sent to all tasks."""
    place = F.pmod(F.xxhash64("text_key"), F.lit(MARKS))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = wanted.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.withColumn("part", part).join(F.broadcast(marks), "part")
            .where(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1).drop("part", "marks"))


def _compared_texts(met: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``signature`` and ``shingles`` of every ``node`` that met another one. All
    later pairs are made of these, so texts move once, and only those that met."""
    wanted = stored(nodes.join(met.select("node").distinct(), "node").select("node", "text_key", "signature"), "met-nodes")
    likely = _maybe_among(docs.select(text_key().alias("text_key"), "text"), wanted)
    texts = (likely.join(wanted.hint("merge"), "text_key").groupBy("text_key", "node")
             .agg(F.first("signature").alias("signature"), F.first("text").alias("text")))
    return stored(texts.select("node", "signature", _shingles(F.col("text")).alias("shingles")), "shingles")


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (``node``, ``other``) whose texts are similar, each once."""
    both = _ordered(pairs).join(texts.select("node", "signature"), "node").join(_other(texts, "node", "signature"), "other")
    close = both.where(_may_be_similar("signature", "other_signature")).select("node", "other")
    held = close.join(texts.select("node", "shingles"), "node").join(_other(texts, "node", "shingles"), "other")
    return stored(held.where(_similarity(F.col("shingles"), F.col("other_shingles")) >= SIMILAR).select("node", "other"), "links")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()


def _buckets(signature: Column) -> Column:
    return F.array(*[F.xxhash64(F.lit(band), F.substring(signature, 2 * ROWS * band + 1, 2 * ROWS)) for band in range(BANDS)])


def _units(shingles: Column) -> Column:
    """The hashes that ``_shingles`` packed."""

    @F.arrow_udf("array<int>")
    def unpacked(batch: pa.Array) -> pa.Array:
        ends = np.cumsum(pc.binary_length(batch).to_numpy(zero_copy_only=False) // 4)
        units = np.frombuffer(b"".join(batch.to_pylist()), np.int32)
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(units, pa.int32()))

    return unpacked(shingles)


def _rare_and_common(texts: DataFrame) -> DataFrame:
    """For every ``node`` its numbers of shingles (``units``) and of those that
    aren't rare (``common``), and all nodes that share a rare one with it
    (``sharing``; null if none)."""
    alike = Window.partitionBy("unit")
    rare = (texts.select("node", F.explode(_units(F.col("shingles"))).alias("unit"))
            .withColumn("holders", F.count(F.lit(1)).over(alike)).where(F.col("holders") <= RARE)
            .withColumn("sharing", F.when(F.col("holders") > 1, F.collect_list("node").over(alike))))
    found = rare.groupBy("node").agg(F.count(F.lit(1)).alias("rare"), F.array_distinct(F.flatten(F.collect_list("sharing"))).alias("sharing"))
    units = F.octet_length("shingles") / 4
    return texts.select("node", units.alias("units")).join(found, "node", "left").select(
        "node", "units", (F.col("units") - F.coalesce("rare", F.lit(0))).alias("common"), "sharing")


def pairs_between_classes(members: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs (``node``, ``other``) of different classes that share a bucket
    and may be similar, each once. ``members`` has ``node``, ``class``, ``band``
    and ``bucket``, ``texts`` the ``signature`` and ``shingles`` of each node.

    The join itself rules out pairs that share no rare shingle and too few
    common ones, pairs whose sketches differ too much, and those that share an
    earlier bucket. Members of a bucket's largest class are not set against each
    other, so many copies beside a few other texts cost little."""
    sizes = members.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("size"))
    largest = (sizes.groupBy("bucket").agg(F.max(F.struct("size", "class")).alias("most"), F.count(F.lit(1)).alias("classes"))
               .where("classes > 1").select("bucket", F.col("most.class").alias("largest")))
    mixed = stored(members.join(largest, "bucket"), "mixed-buckets")
    open_texts = texts.join(mixed.select("node").distinct(), "node")
    marks = open_texts.select("node", sketch(F.col("signature")).alias("sketch"), _buckets(F.col("signature")).alias("buckets"))
    marked = stored(mixed.join(marks.join(_rare_and_common(open_texts), "node"), "node"), "marked-buckets")
    others = _other(marked, "node", "class", "bucket", "sketch", "buckets", "units", "common")
    once = (F.col("class") < F.col("other_class")) | (F.col("other_class") == F.col("largest"))
    needed = SIMILAR / (1 + SIMILAR) * (F.col("units") + F.col("other_units")) - 1e-6
    enough = (F.least("common", "other_common") >= needed) | F.coalesce(F.array_contains("sharing", F.col("other")), F.lit(False))
    close = differing(F.col("sketch"), F.col("other_sketch")) <= (1 - SIMILAR + SLACK) * COORDINATES
    shared = F.zip_with("buckets", "other_buckets", lambda a, b: a == b)
    return marked.where("class != largest").join(
        others, (F.col("bucket") == F.col("other_bucket")) & (F.col("class") != F.col("other_class")) & once & enough & close
        & (F.array_position(shared, True) == F.col("band") + 1)).select("node", "other")


def _busiest(met: DataFrame) -> DataFrame:
    """Each ``node`` with the one it meets (``other``) that meets most nodes."""
    busy = F.struct(F.col("meets"), F.col("node"))
    ranked = met.join(met.groupBy("node").agg(F.sum("size").alias("meets")), "node")
    first = ranked.groupBy("bucket").agg(F.max(busy).alias("first"))
    return met.join(first, "bucket").groupBy("node").agg(F.max("first").alias("first")).select(
        "node", F.col("first.node").alias("other")).where("node != other")


def similar_groups(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``component``, at least of all nodes that are similar to another one.
    ``nodes`` has each distinct ``signature`` once, with its id ``node`` and the
    ``text_key`` of a text in ``docs`` that has it."""
    members = nodes.select("node", F.posexplode(_buckets(F.col("signature"))).alias("band", "bucket"))
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = stored(members.join(stored(buckets, "buckets"), "bucket"), "met")
    texts = _compared_texts(met, nodes, docs)
    joined = connected_components(_similar(_busiest(met), texts), "node", "other")
    named = stored(texts.select("node").join(joined, "node", "left").select(
        "node", F.coalesce("component", "node").alias("class")), "first-classes")
    open_pairs = stored(pairs_between_classes(met.select("node", "band", "bucket").join(named, "node"), texts), "open-pairs")
    if open_pairs.isEmpty():
        return joined
    between = (_similar(open_pairs, texts).join(named, "node").join(_other(named, "node", "class"), "other")
               .select(F.col("class").alias("one"), F.col("other_class").alias("two")))
    merged = connected_components(between, "one", "two").withColumnRenamed("node", "class")
    return named.join(merged, "class", "left").select("node", F.coalesce("component", "class").alias("component"))


def classes(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` its ``doc_id``, ``text_key`` (a digest of the
    text), ``class_id`` and whether it is the one to keep (``first``).

    A class holds all texts that are linked by similarity; its id is its
    smallest ``doc_id``. Rows with equal texts share a class. A null text, or
    one without words, is like no other and its own class. A class whose
    ``doc_id`` are all null has a null id. Rows are neither lost nor repeated.
    """
    rows = stored(docs.select("doc_id", text_key().alias("text_key"), signature(F.col("text")).alias("signature"))
                  .withColumn("node", F.xxhash64("signature")), "signatures")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    nodes = stored(rows.where("signature is not null").groupBy("node").agg(
        F.min(order).alias("least"), F.min("signature").alias("signature"), F.min("text_key").alias("text_key")), "distinct-signatures")
    groups = similar_groups(nodes, docs)
    placed = nodes.select("node", "least").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    named = placed.groupBy("component").agg(F.min("least").alias("head"))
    heads = placed.join(named, "component").select("node", "head")
    with_words = rows.where("signature is not null").join(heads, "node").select("doc_id", "text_key", "head")
    alone = rows.where("signature is null").select("doc_id", "text_key", order.alias("head"))
    return with_words.unionByName(alone).select(
        "doc_id", "text_key", F.col("head.doc_id").alias("class_id"),
        (F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_key") == F.col("head.text_key"))).alias("first"))


def text_key() -> Column:
    return F.md5(F.coalesce("text", F.lit("")))


def _row_key(text_key: Column) -> Column:
    """One string for a document's id and text. It is never null."""
    number = F.col("doc_id").cast("string")
    return F.concat_ws(":", text_key, F.when(number.isNull(), "unnamed").otherwise("named"), number)


def one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each class, with all its
    columns; of rows that repeat it, one."""
    kept = classes(docs).where("first").select(_row_key(F.col("text_key")).alias("row_key"))
    # Repeated rows go first and leave the texts dealt out by key, so the join moves none of them again.
    rows = docs.select(_row_key(text_key()).alias("row_key"), F.struct("*").alias("doc")).dropDuplicates(["row_key"])
    return rows.join(kept, "row_key", "left_semi").select("doc.*")

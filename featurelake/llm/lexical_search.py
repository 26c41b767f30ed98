"""Ranked search for the words of many queries in all documents.

A first pass reduces each document to the query terms in it, a second one ranks
documents term by term. A query's rarest term comes first and each document it
occurs in gets an accumulator. Once the terms still to come can't lift a new
document to the k-th best score so far, no more accumulators are made; those
that exist are updated to their exact scores. Each task ranks its own documents
and passes on the best of them, so no term's documents ever meet in one place.

Scores are whole numbers, so they don't depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelake.llm.benchmark_passages import words
from featurelake.llm.tables import stored

BEST = 50  # documents a query
#: Terms of queries, repeats included, that one pass over the documents serves. More queries take more passes.
TERMS_AT_ONCE = 500_000
TEXTS_AT_ONCE = 500
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: How far a document's length counts, in hundredths.
LENGTH_SHARE = 50


def term_counts(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """For each text its number of words, the places in ``terms`` of those it
    holds, ascending, and how often it holds them."""
    split = pc.split_pattern_regex(pc.fill_null(pc.ascii_lower(texts), ""), pattern=BREAK)
    text, word = pc.list_parent_indices(split).to_numpy(), split.flatten()
    size = np.bincount(text[pc.not_equal(word, "").to_numpy(zero_copy_only=False)], minlength=len(texts))
    term = pc.fill_null(pc.index_in(word, value_set=terms), -1).to_numpy()
    pair, count = np.unique((text * len(terms) + term)[term >= 0], return_counts=True)
    ends = pa.array(np.searchsorted(pair, np.arange(len(texts) + 1) * len(terms)), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (pair % max(len(terms), 1), count)]
    return size, *lists


def _counted(terms: pa.Array) -> Callable:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                size, held, count = term_counts(part["text"], terms)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(size, pa.int64()), held, count], ["doc_id", "n", "terms", "counts"])
    return counted


class Best:
    """The best documents of one query so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A score that a document must reach to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def accumulate(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best and reach ``least``, with
    their exact scores. ``lists`` has each term's documents, ascending, and what
    it adds to their scores, the rarest term first."""
    to_come = np.cumsum([0, *(int(added.max()) for _, added in reversed(lists))])[::-1]
    scores, begun = np.zeros(n_docs, np.int64), 0
    for (docs, added), rest in zip(lists, to_come):
        if rest < least or (scores.max() > rest and n_docs >= k and np.partition(scores, n_docs - k)[n_docs - k] > rest):
            break
        scores[docs] += added
        begun += 1
    found = np.flatnonzero(scores)
    exact = scores[found]
    for docs, added in lists[begun:]:
        at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
        exact += np.where(docs[at] == found, added[at], 0)
    return found, exact


def _ranked(queries: list[tuple[int, np.ndarray]], weights: np.ndarray, n_docs: int, n_words: int, k: int) -> Callable:
    """``queries`` are numbers and terms, the rarest first."""
    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {number: Best(k) for number, _ in queries}
        for batch in batches:
            ids, size = batch["doc_id"].to_numpy(), batch["n"].to_numpy()
            term, count = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            doc = pc.list_parent_indices(batch["terms"]).to_numpy()
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * size * n_docs // max(n_words, 1)
            added = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[doc]))
            order = np.argsort(term, kind="stable")
            doc, added = doc[order], added[order]
            ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
            for number, terms in queries:
                lists = [(doc[ends[t]:ends[t + 1]], added[ends[t]:ends[t + 1]]) for t in terms if ends[t] < ends[t + 1]]
                if lists:
                    found, scores = accumulate(lists, len(ids), k, best[number].least)
                    best[number].add(scores, ids[found])
        for number, own in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own.ids), number), pa.int32()), pa.array(own.ids), pa.array(own.scores)],
                                             ["query", "doc_id", "score"])
    return ranked


def _search(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """The best documents of queries whose ``terms`` (``item_id``, ``term``) fit into memory."""
    pairs = terms.toPandas()
    vocabulary = pa.array(sorted(pairs["term"].unique()), pa.string())
    held = stored(docs.mapInArrow(_counted(vocabulary), "doc_id bigint, n bigint, terms array<int>, counts array<int>"), "term-counts")
    totals = held.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    occurs = np.zeros(len(vocabulary), np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each query term at most
        occurs[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * totals["docs"] + 2) / (2 * n + 1))) for n in occurs.tolist()], np.int64)
    place = {term: i for i, term in enumerate(vocabulary.to_pylist())}
    ids, queries = [], []
    for item_id, own in pairs.groupby("item_id", dropna=False)["term"]:
        own = np.array([place[term] for term in own])
        queries.append((len(ids), own[np.lexsort((own, occurs[own]))]))
        ids.append(None if item_id != item_id else int(item_id))
    found = held.where("n > 0").mapInArrow(_ranked(queries, weights, totals["docs"], totals["words"], k), "query int, doc_id bigint, score bigint")
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), "query int, item_id bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best rows of ``docs`` (``doc_id``, ``text``) for each item of
    ``items`` (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id``
    and ``score``, equal scores by the smaller ``doc_id``.

    A term weighs more the fewer documents hold it, counts less with each
    repeat and less in a long document. Documents without any term of an item
    are not ranked for it. Rows of ``items`` with an equal id, null included,
    are one item. Null texts are empty. Documents without an id take no part;
    repeated ones are ranked each.
    """
    terms = stored(items.select("item_id", F.explode(words(F.coalesce("text", F.lit("")))).alias("term")).distinct(), "query-terms")
    passes = max(1, -(-terms.count() // TERMS_AT_ONCE))
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    return reduce(DataFrame.unionByName, [_search(docs, terms.where(part == turn), k) for turn in range(passes)])

"""Nearest neighbours by randomly rotated one-bit codes.

Vectors are dealt to lists by their nearest centre. What is left of a vector
after its centre is taken off is rotated at random and kept as one bit a
dimension, with two numbers that correct for what the bits lose. Bits and
numbers give an estimate of each distance and bounds that it keeps with high
probability. Only vectors whose lower bound can still beat a query's best upper
bounds are measured exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelake.llm.tables import stored

SAMPLE = 20_000  # vectors that the centres are fitted on, at most
LIST_SIZE, MOST_LISTS = 2_000, 1_024
RECALL = 0.98  # share of near neighbours whose lists a query should look into
BLOCK = 8_000  # rows, and queries, that one task compares at a time
QUERY_BITS = 6
SIGMAS = 3.0  # width of the error bounds


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centres(sample: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """``n`` centres (k-means) of sample vectors."""
    rng = np.random.default_rng(11)
    centres = sample[rng.permutation(len(sample))[:n]].astype(np.float64)
    for _ in range(rounds):
        nearest = _distances(sample, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def lists_to_probe(sample: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of its nearest lists a query must look into, so that they hold
    the wanted share of neighbours: measured by 500 sample vectors' neighbours
    in the sample, which lie farther away than those in the whole table."""
    some = sample[:500]
    near = _distances(some, sample).argsort(axis=1, kind="stable")[:, 1:k + 1]
    if not near.size:
        return 1
    own = _distances(sample, centres).argmin(axis=1)
    place = _distances(some, centres).argsort(axis=1, kind="stable").argsort(axis=1)
    return int(np.quantile(np.take_along_axis(place, own[near], axis=1), recall, method="higher")) + 1


def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(5).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


class Codes:
    """One-bit codes of vectors around a centre."""

    def __init__(self, vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray):
        left = (vectors - centre) @ turn
        self.dimensions = left.shape[1]
        self.length = np.linalg.norm(left, axis=1)
        unit = left / np.maximum(self.length, 1e-300)[:, None]
        #: Inner product of each unit vector with its code's: what the bits keep.
        self.kept = np.maximum(np.abs(unit).sum(axis=1) / math.sqrt(self.dimensions), 1e-9)
        bits = np.packbits(left > 0, axis=1)
        self.bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the squared distance from every vector to
        a rotated query, given relative to the centre. The query is rounded to
        a few bits a dimension, so inner products are counts of common bits."""
        size, d = np.linalg.norm(query), self.dimensions
        unit = query / max(size, 1e-300)
        low, step = unit.min(), max(float(np.ptp(unit)) / (2**QUERY_BITS - 1), 1e-12)
        steps = np.rint((unit - low) / step).astype(np.uint8)
        common = np.zeros(len(self.bits))
        for bit in range(QUERY_BITS):
            plane = np.packbits((steps >> bit) & 1)
            plane = np.pad(plane, (0, -len(plane) % 8)).view(np.uint64)
            common += np.bitwise_count(self.bits & plane).sum(axis=1, dtype=np.int64) * float(1 << bit)
        ones = np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        product = (2 * (low * ones + step * common) - (low * d + step * steps.sum())) / math.sqrt(d)
        estimate = product / self.kept
        error = (SIGMAS * np.sqrt(np.maximum(1 - self.kept**2, 0) / max(d - 1, 1)) + step * math.sqrt(d) / 2) / self.kept
        near = self.length**2 + size**2
        reach = 2 * self.length * size
        return near - reach * np.minimum(estimate + error, 1), near - reach * np.maximum(estimate - error, -1)


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, centre: np.ndarray, turn: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest ``rows`` of each query, other than itself, by exact
    distance in double precision; equal distances by the smaller id."""
    found = []
    if len(rows) and len(queries):
        vectors = np.stack(rows["vector"]).astype(np.float64)
        ids = rows["vec_id"].to_numpy()
        codes = Codes(vectors, centre, turn)
        for query_id, query in zip(queries["vec_id"], np.stack(queries["vector"]).astype(np.float64)):
            low, high = codes.bounds((query - centre) @ turn)
            other = ids != query_id
            enough = min(k, int(other.sum()))
            if enough:
                limit = np.partition(high[other], enough - 1)[enough - 1]
                chosen = np.flatnonzero(other & (low <= limit * (1 + 1e-9) + 1e-12))
                score = np.sqrt(((vectors[chosen] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[chosen], score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[chosen[best]], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: Column, k: int = 10, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean
    distance) of the ``k`` nearest rows found for each row of ``vectors``
    (``vec_id``, ``embedding``) that ``queries`` selects.

    Null, zero and non-finite vectors take no part, nor do those whose length
    is not the commonest. Centres are fitted on at most 20,000 vectors; every
    vector is indexed. Lists are cut into blocks, and so are their queries, so a
    list that holds a third of all rows is many tasks' work. A query whose id is not
    repeated gets fewer than ``k`` neighbours only if there are no more. Repeated rows are
    repeated in the result; rows with a null ``vec_id`` are left out.
    """
    table = stored(vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), queries.alias("asked")), "vectors")
    sizes = table.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if sizes is None:
        return table.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    table = table.where(F.size("vector") == sizes["d"])
    chance = min(1.0, SAMPLE * 0.9 / sizes["count"])
    sample = table.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(chance * (1 << 30))).select("vector").limit(SAMPLE)
    sample = np.array([row["vector"] for row in sample.collect() or table.select("vector").limit(1).collect()])
    centres = fit_centres(sample, min(MOST_LISTS, len(sample), max(1, sizes["count"] // LIST_SIZE)))
    probes, turn = lists_to_probe(sample, centres, k, recall), rotation(sizes["d"])

    @F.pandas_udf("int")
    def own_list(batch: pd.Series) -> pd.Series:
        return pd.Series(_distances(np.stack(batch), centres).argmin(axis=1))

    rows = table.select("vec_id", "vector", own_list("vector").alias("list"))
    held = dict(rows.groupBy("list").count().collect())  # one row per list, so at most 1,024
    in_list = np.array([held.get(at, 0) for at in range(len(centres))])

    @F.pandas_udf("array<int>")
    def lists(batch: pd.Series) -> pd.Series:
        order = _distances(np.stack(batch), centres).argsort(axis=1, kind="stable")
        # Small lists may hold fewer than k vectors besides the query, so it looks into more.
        enough = (np.cumsum(in_list[order], axis=1) <= k).sum(axis=1) + 1
        return pd.Series([row[:max(probes, n)] for row, n in zip(order, enough)])

    asked = table.where("asked").select("vec_id", "vector", F.explode(lists("vector")).alias("list"))
    parts = {name: {at: -(-n // BLOCK) for at, n in counts.items()}
             for name, counts in (("rows", held), ("queries", dict(asked.groupBy("list").count().collect())))}
    count = lambda name: F.element_at(F.create_map(*[F.lit(x) for pair in parts[name].items() for x in pair] or [F.lit(-1), F.lit(1)]),
                                      F.col("list"))
    own = lambda name: F.pmod(F.xxhash64("vec_id"), F.coalesce(count(name), F.lit(1))).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.coalesce(count(name), F.lit(1)) - 1))
    key = ["list", "row_block", "query_block"]
    rows = rows.withColumn("row_block", own("rows")).withColumn("query_block", every("queries"))
    asked = asked.withColumn("query_block", own("queries")).withColumn("row_block", every("rows"))

    def compare(at: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return search_block(left, right, centres[at[0]], turn, k)

    found = rows.groupBy(key).cogroup(asked.groupBy(key)).applyInPandas(
        compare, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

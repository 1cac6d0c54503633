"""Nearest neighbours by cosine over learnt partitions.

A bounded sample of the vectors is joined into a neighbour graph, and the
graph is cut into parts of equal size that split few neighbours. A small
classifier learns to tell a vector's part; it files every vector under its
most probable part and sends each query to the few most probable ones, where
all candidates are compared exactly. How many parts a query visits follows
from the recall measured on the sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placepulse.llm.batches import map_rows
from placepulse.sources.sinks import stage_table

# The router is fitted on at most this many vectors; every vector is indexed.
SAMPLE = 12_000
GRAPH_NEIGHBOURS = 10
# One part for so many sampled vectors, at most MOST_PARTS in all.
PART_SAMPLE = 200
MOST_PARTS = 64
TARGET_RECALL = 0.97
# Rows of a part that one task compares with one block of queries.
BLOCK = 20_000
QUERY_BLOCK = 2_000

RESULT = "query_id long, rank int, vec_id long, score double"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(units: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other vectors of each, by brute force in blocks; shape (n, k)."""
    k = min(k, len(units) - 1)
    found = np.empty((len(units), k), dtype=np.int64)
    for start in range(0, len(units), 500):
        close = units[start : start + 500] @ units.T
        close[np.arange(len(close)), np.arange(start, start + len(close))] = -2
        found[start : start + 500] = np.argpartition(-close, k - 1, axis=1)[:, :k] if k else 0
    return found


def balanced_parts(units: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut the graph into parts of nearly equal size with few neighbours apart.

    Starts from halving the vectors again and again along their widest
    direction, then lets vectors join the part of most of their neighbours as
    long as it has room.
    """
    part = np.zeros(len(units), dtype=np.int64)
    groups = [np.arange(len(units))]
    while len(groups) < parts:
        largest = max(range(len(groups)), key=lambda i: len(groups[i]))
        own = groups.pop(largest)
        centred = units[own] - units[own].mean(axis=0)
        widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = own[np.argsort(centred @ widest, kind="stable")]
        groups += [order[: len(own) // 2], order[len(own) // 2 :]]
    for i, own in enumerate(groups):
        part[own] = i
    room = int(np.ceil(1.1 * len(units) / parts))
    for _ in range(rounds):
        votes = np.zeros((len(units), parts))
        np.add.at(votes, (np.repeat(np.arange(len(units)), graph.shape[1]), part[graph].ravel()), 1)
        wish = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(units)), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            if np.count_nonzero(part == wish[i]) < room:
                part[i] = wish[i]
                moved += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A softmax classifier from vectors to parts, and how many parts a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, most probable first."""
        return np.argsort(-(unit(vectors) @ self.weights + self.bias), axis=1, kind="stable")


def fit_router(vectors: np.ndarray, seed: int = 0) -> Router:
    """Learn the partition of a sample; one part if the sample is small."""
    parts = min(MOST_PARTS, max(1, len(vectors) // PART_SAMPLE))
    if parts == 1:
        return Router(np.zeros((vectors.shape[1], 1)), np.zeros(1), 1)
    units = unit(vectors)
    graph = neighbour_graph(units, GRAPH_NEIGHBOURS)
    part = balanced_parts(units, graph, parts)
    # A vector belongs to the parts of its neighbours as well as to its own.
    target = np.zeros((len(units), parts))
    np.add.at(target, (np.arange(len(units)), part), 1 / 2)
    every = np.repeat(np.arange(len(units)), graph.shape[1])
    np.add.at(target, (every, part[graph].ravel()), 1 / 2 / graph.shape[1])
    theta = np.zeros((units.shape[1] + 1, parts))
    rows = np.hstack([units, np.ones((len(units), 1))])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    chance = np.random.default_rng(seed)
    for step in range(1, 601):
        own = chance.integers(0, len(rows), 1024)
        guess = rows[own] @ theta
        guess = np.exp(guess - guess.max(axis=1, keepdims=True))
        guess /= guess.sum(axis=1, keepdims=True)
        gradient = rows[own].T @ (guess - target[own]) / len(own)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    router = Router(theta[:-1], theta[-1], parts)
    ranked = router.ranked(vectors)
    # Place, in each vector's ranking, of the part that each true neighbour is filed under.
    place = np.argsort(ranked, axis=1)[every, ranked[graph.ravel(), 0]]
    recall = np.cumsum(np.bincount(place, minlength=parts)) / len(place)
    router.probes = int(np.searchsorted(recall, TARGET_RECALL)) + 1
    return router


def nearest_in_block(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[int, int, float]]:
    """Query id, row id and cosine of the k nearest rows of each query, its own row left out."""
    rows, queries = rows.astype(np.float64), queries.astype(np.float64)
    row_norms, query_norms = np.linalg.norm(rows, axis=1), np.linalg.norm(queries, axis=1)
    for start in range(0, len(queries), 200):
        close = (queries[start : start + 200] @ rows.T) / query_norms[start : start + 200, None] / row_norms
        close[query_ids[start : start + 200, None] == ids] = -np.inf
        kth = min(k, len(ids)) - 1
        least = -np.partition(-close, kth, axis=1)[:, kth]
        for i, (scores, bound) in enumerate(zip(close, least), start):
            near = np.flatnonzero((scores >= bound - 1e-9) & np.isfinite(scores))
            # The same sum for equal vectors, so that ties are exact.
            exact = (rows[near] * queries[i]).sum(axis=1) / (row_norms[near] * query_norms[i])
            for j in np.lexsort((ids[near], -exact))[:k]:
                yield int(query_ids[i]), int(ids[near[j]]), float(exact[j])


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The k nearest vectors of every query by cosine, ties to the smaller id.

    Both tables hold ids and arrays of numbers; a query's own id is no
    candidate. Returns query_id, rank from 1, vec_id and score; all
    candidates, if there are fewer than k. Rows whose id or vector is null or
    whose vector is zero, holds a null or non-finite number or is not as long
    as most take no part; other columns are left out.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        rows = df.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).dropna()
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.where(~bad & F.exists("vector", lambda x: x != 0))

    rows = usable(vectors)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], RESULT)
    rows, asked = (df.where(F.size("vector") == sizes["size"]) for df in (rows, usable(queries)))

    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    router = fit_router(_matrix(sample["vector"].combine_chunks()))
    shared = spark.sparkContext.broadcast(router)

    # Of equal vectors only the k + 1 smallest ids can be among a query's k
    # nearest others, so a vector shared by many rows stays a small group.
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")

    def file(batches: Iterator[tuple]) -> Iterable[tuple]:
        for own in _chunks(batches, 1000):
            ids, values = zip(*own, strict=True)
            for key, vector, part in zip(ids, values, shared.value.ranked(np.array(values))[:, 0]):
                yield key, vector, int(part)

    filed = stage_table(spark, map_rows(distinct, "id long, vector array<double>, part int", file), "filed-vectors")
    counts = {r["part"]: r["count"] for r in filed.groupBy("part").count().collect()}

    def route(batches: Iterator[tuple]) -> Iterable[tuple]:
        for own in _chunks(batches, 1000):
            ids, values = zip(*own, strict=True)
            for key, vector, ranked in zip(ids, values, shared.value.ranked(np.array(values))):
                held = 0
                for place, part in enumerate(ranked.tolist()):
                    # Visit further parts while the first ones hold too few rows.
                    if place >= shared.value.probes and held > k:
                        break
                    held += counts.get(part, 0)
                    if part in counts:
                        yield key, vector, part

    routed = stage_table(spark, map_rows(asked, "id long, vector array<double>, part int", route), "routed-queries")
    query_counts = {r["part"]: r["count"] for r in routed.groupBy("part").count().collect()}

    # Large parts are compared block by block: each block of rows meets each block of queries.
    sides = spark.createDataFrame(
        [(p, -(-n // BLOCK), -(-query_counts.get(p, 0) // QUERY_BLOCK)) for p, n in counts.items()],
        "part int, row_blocks int, query_blocks int",
    ).where("query_blocks > 0")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        return df.join(F.broadcast(sides), "part").select(
            "id", "vector", "part", block.alias(f"{own}_block"), others.alias(f"{other}_block")
        )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            found = list(
                nearest_in_block(
                    _matrix(right["vector"].combine_chunks()), right["id"].to_numpy(),
                    _matrix(left["vector"].combine_chunks()), left["id"].to_numpy(), k,
                )
            )
        columns = zip(*found, strict=True) if found else ([], [], [])
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table(
            [pa.array(c, type=t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"]
        )

    keys = ["part", "row_block", "query_block"]
    found = (
        dealt(filed, "row", "query")
        .groupBy(*keys)
        .cogroup(dealt(routed, "query", "row").groupBy(*keys))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    whole = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)


def _chunks(rows: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield held
            held = []
    if held:
        yield held

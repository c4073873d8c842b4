"""Exact top-k search by inner product: cover trees over queries and data, searched together."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataloom.llm.tables import ship_library, table

LEAF = 128  # vectors that are compared directly
BRANCHES = 32  # centres tried before the remaining vectors join their nearest one
LONGEST = 2 ** 63 - 1
FOUND = ["query_row", "query_id", "vec_id", "score", "beyond"]
SHRINK = 1.3  # each level of the tree covers balls smaller by this factor


@dataclass
class Ball:
    """Vectors around a centre; ``radius`` reaches the farthest of them."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    parts: list[Ball] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray) -> Ball:
    """Cover the rows by one ball, and that by smaller ones around some of its vectors."""
    centre = points[rows[0]]
    away = np.linalg.norm(points[rows] - centre, axis=1)
    ball = Ball(rows, centre, float(away.max()), float(np.linalg.norm(centre)))
    if len(rows) <= LEAF or ball.radius == 0:
        return ball
    nearest, group = away, np.zeros(len(rows), np.int64)
    for k in range(1, BRANCHES):
        far = int(nearest.argmax())
        if nearest[far] <= ball.radius / SHRINK:
            break
        away = np.linalg.norm(points[rows] - points[rows[far]], axis=1)
        group[away < nearest] = k
        nearest = np.minimum(nearest, away)
        # The centre leads its group, so that the next level starts from it.
        rows[[far, np.flatnonzero(group == k)[0]]] = rows[[np.flatnonzero(group == k)[0], far]]
    parts = [rows[group == k] for k in range(group.max() + 1)]
    if len(parts) > 1:
        ball.parts = [cover_tree(points, p) for p in parts if len(p)]
    return ball


class DualSearch:
    """The k best data rows for every query; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.ids = queries, query_ids, data, ids
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        if len(queries) and len(data):
            self.compare(cover_tree(queries, np.arange(len(queries))), cover_tree(data, np.arange(len(data))))

    @staticmethod
    def highest(q: Ball, d: Ball) -> float:
        """No vector of one ball scores more than this with one of the other."""
        bound = float(q.centre @ d.centre) + q.norm * d.radius + d.norm * q.radius + q.radius * d.radius
        return bound + 1e-9 * abs(bound) + 1e-6

    def compare(self, q: Ball, d: Ball) -> None:
        """Search a pair of balls unless the worst k-th score in the query ball already beats it."""
        if self.highest(q, d) < self.scores[q.rows, -1].min():
            return
        if d.parts and (not q.parts or len(d.rows) >= len(q.rows)):
            for part in sorted(d.parts, key=lambda p: -self.highest(q, p)):
                self.compare(q, part)
        elif q.parts:
            for part in q.parts:
                self.compare(part, d)
        else:
            self.score(q.rows, d.rows)

    def score(self, q: np.ndarray, d: np.ndarray) -> None:
        """Compare all vectors of two groups and keep each query's best."""
        k = self.scores.shape[1]
        for at in range(0, len(d), 4 * LEAF):  # a ball of equal vectors can be large
            part = d[at:at + 4 * LEAF]
            scores = self.queries[q] @ self.data[part].T
            scores[self.query_ids[q][:, None] == self.ids[part]] = -np.inf
            scores = np.hstack([self.scores[q], scores])
            ids = np.hstack([self.found[q], np.broadcast_to(self.ids[part], (len(q), len(part)))])
            best = np.lexsort((ids, -scores), axis=1)[:, :k]
            self.scores[q], self.found[q] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def _whole(x: float) -> int:
    """floor(1024 * x) of a double of any size."""
    return math.floor(x * 1024) if abs(x) < 2.0 ** 60 else int(x) * 1024


def _as_long(score: int) -> tuple[int, str]:
    """The nearest long, and a text by which scores that share it are ordered."""
    if abs(score) < LONGEST:
        return score, ""
    digits = f"{len(str(abs(score))):05d}{abs(score)}"
    return (LONGEST, digits) if score > 0 else (-LONGEST, digits.translate(str.maketrans("0123456789", "9876543210")))


def _compare_exactly(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> Iterator[tuple]:
    """The best of each query, by sums of whole numbers of any size."""
    vectors = [[_whole(x) for x in v] for v in data["vector"]]
    ids = data["vec_id"].tolist()
    for row, own, vector in zip(queries["query_row"], queries["vec_id"], queries["vector"], strict=True):
        query = [_whole(x) for x in vector]
        scores = ((-sum(map(mul, query, v)), i) for i, v in zip(ids, vectors, strict=True) if i != own)
        yield from ((row, own, i, *_as_long(-score)) for score, i in heapq.nsmallest(k, scores))


def _search_tile(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best of one pair of tiles for each of its queries."""
    large = data[data["large"]]
    small, small_data = queries[~queries["large"]], data[~data["large"]]
    exact = [*_compare_exactly(queries[queries["large"]], data, k), *(_compare_exactly(small, large, k) if len(large) else ())]
    parts = [pd.DataFrame(exact, columns=FOUND)] if exact else []
    if len(small) and len(small_data):
        stack = lambda column: np.floor(1024 * np.stack(column.to_numpy()).astype(np.float64))
        trees = DualSearch(stack(small["vector"]), small["vec_id"].to_numpy(), stack(small_data["vector"]),
                           small_data["vec_id"].to_numpy(), k)
        real = np.isfinite(trees.scores)
        per_query = lambda column: np.repeat(small[column].to_numpy(), real.sum(axis=1))
        parts.append(pd.DataFrame({"query_row": per_query("query_row"), "query_id": per_query("vec_id"),
                                   "vec_id": trees.found[real], "score": trees.scores[real].astype(np.int64), "beyond": ""}))
    return pd.concat(parts) if parts else pd.DataFrame(columns=FOUND)


def nearest_vectors(vectors: DataFrame, is_query, k: int = 10, query_rows: int = 4000, data_rows: int = 20000,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` other vectors of highest inner product, compared in whole 1024ths.

    Queries and data are dealt into tiles of bounded size. Each pair of tiles is
    one task's work: it covers both by trees and skips pairs of balls that
    cannot beat the k-th score of any query in the ball. The best of all tiles
    are then merged. Vectors with a norm of 2**16 and more, whose scores doubles
    cannot hold exactly, are compared one by one with whole numbers of any size.

    Returns ``query_id, rank, vec_id, score``, ties ranked by smaller id. A
    vector that is null or empty, holds nulls or non-finite values, or has no id
    takes no part. Scores beyond a long are ranked exactly and returned as the
    nearest long. Only vectors of one length are compared. Rows that repeat an
    id are one vector each but never match their own id; each repeated query row
    gets its own ``k`` results. Other columns are ignored.
    """
    ship_library(vectors.sparkSession)
    # Between smaller vectors, scores are sums of whole numbers below 2**53, which doubles hold exactly.
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = (vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                             F.col(vector_column).cast("array<double>").alias("vector"))
              .where("vec_id is not null and size(vector) > 0").where(finite)
              .withColumns({"large": norm >= 2.0 ** 32, "length": F.size("vector")}))
    queries = usable.where(is_query).withColumn("query_row", F.monotonically_increasing_id())
    tiles = lambda df, rows: max(1, -(-df.count() // rows))
    n_queries, n_data = tiles(queries, query_rows), tiles(usable, data_rows)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = queries.withColumn("query_tile", dealt(n_queries)).withColumn("data_tile", every(n_data))
    right = usable.withColumn("data_tile", dealt(n_data)).withColumn("query_tile", every(n_queries))
    place = ["query_tile", "data_tile", "length"]
    found = (left.groupBy(place).cogroup(right.groupBy(place))
             .applyInPandas(lambda q, d: _search_tile(q, d, k), "query_row long, query_id long, vec_id long, score long, beyond string"))
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), F.desc("beyond"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)

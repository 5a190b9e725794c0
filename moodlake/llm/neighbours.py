"""Approximate nearest neighbours by cosine, with balanced posting lists.

Vectors are filed under the centroids nearest to them.  A vector near a boundary goes
into several lists, and a search opens the lists whose distance is within a ratio of
the nearest list's, and more where these hold too few vectors for an answer.  Both look centroids up in a small-world graph that each task holds
in memory, instead of comparing with every centroid.

Centroids are fitted on a bounded sample (SAMPLE rows), which also bounds the graph;
every row is indexed.  Lists are balanced by splitting clusters that are too large for
their share of the sample.  Lists can still grow without bound where many vectors
are alike, so lists and the queries that open them are cut into blocks and each pair of
blocks is a separate piece of work.  Equal vectors are filed once, with as many of their
smallest ids as an answer can hold.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.session import run_dir, write_stage
from moodlake.sources.tables import read_table

SAMPLE = 50_000       # rows the centroids are fitted on, at most
LIST_SHARE = 100      # sampled rows per list, about
COPIES = 4            # lists a vector is filed in, at most
FILE_RATIO = 1.15     # lists whose distance is within this ratio of the nearest get a copy
PROBES = 128          # lists within the ratio a search opens, at most; 48 find too few of 100,000 vectors
SEARCH_RATIO = 1.6
LINKS = 16            # neighbours of a centroid in the graph
BEAM = 96             # centroids a graph search keeps in view
BLOCK = 20_000        # vectors, or queries, of one list compared at a time


def _cluster(rows: np.ndarray, limit: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Centroids of clusters with at most ``limit`` rows; larger clusters are split again."""
    if len(rows) <= limit:
        return [rows.mean(axis=0)]
    count = min(16, -(-len(rows) // limit) + 1)
    centres = rows[rng.choice(len(rows), count, replace=False)]
    for _ in range(8):
        own = (rows @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        centres = np.array([rows[own == i].mean(axis=0) if (own == i).any() else centres[i]
                            for i in range(count)])
    sizes = np.bincount(own, minlength=count)
    if sizes.max() == len(rows):
        return [rows.mean(axis=0)]
    return [c for i in np.flatnonzero(sizes) for c in _cluster(rows[own == i], limit, rng)]


class CentroidGraph:
    """Finds the centroids nearest to a vector by walking from neighbour to neighbour."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids, count = centroids, len(centroids)
        squares = (centroids ** 2).sum(axis=1)
        near = []
        for start in range(0, count, 1000):
            apart = squares - 2 * centroids[start:start + 1000] @ centroids.T
            near.append(np.argpartition(apart, min(LINKS, count - 1), axis=1)[:, :LINKS + 1])
        # A few far links keep the graph in one piece and the walks short.
        far = np.random.default_rng(1).integers(0, count, (count, 4))
        self.links = np.hstack([np.vstack(near), far])

    def nearest(self, vector: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``count`` centroids and their distances, nearest first."""
        seen, width = np.zeros(len(self.centroids), bool), max(BEAM, count)
        entry = np.unique(np.linspace(0, len(self.centroids) - 1, 8).astype(int))
        queue: list[tuple[float, int]] = []
        best: list[tuple[float, int]] = []

        def visit(nodes: np.ndarray) -> None:
            seen[nodes] = True
            for d, node in zip(np.linalg.norm(self.centroids[nodes] - vector, axis=1), nodes):
                if len(best) < width or d < -best[0][0]:
                    heapq.heappush(queue, (d, node))
                    heapq.heappush(best, (-d, node))
                    if len(best) > width:
                        heapq.heappop(best)

        visit(entry)
        while queue:
            d, node = heapq.heappop(queue)
            if len(best) == width and d > -best[0][0]:
                break
            fresh = np.unique(self.links[node])
            visit(fresh[~seen[fresh]])
        ranked = sorted((-d, node) for d, node in best)[:count]
        return np.array([n for _, n in ranked]), np.array([d for d, _ in ranked])


def _lists(graph: object, most: int, ratio: float, held: np.ndarray | None = None, need: int = 0) -> Column:
    """The lists a unit vector belongs to: those within ``ratio`` of the nearest distance.

    If these have fewer than ``need`` vectors by ``held``, the nearest lists that have as many.
    """
    def choose(vectors: pd.Series) -> pd.Series:
        out = []
        for vector in map(np.asarray, vectors):
            nodes, apart = graph.value.nearest(vector, most)
            nodes = nodes[apart <= ratio * apart[0] + 1e-9]
            if held is not None and held[nodes].sum() < need:
                nodes = np.argsort(np.linalg.norm(graph.value.centroids - vector, axis=1), kind="stable")
                nodes = nodes[:np.searchsorted(np.cumsum(held[nodes]), need) + 1]
            out.append(nodes.tolist())
        return pd.Series(out)

    return F.pandas_udf(choose, "array<int>")("unit")


def _best_pairs(limit: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``limit`` nearest vectors of one block for each query of another."""

    def compare(_: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out, ids = [], vectors["vec_id"].to_numpy()
        if len(queries) and len(vectors):
            table = np.array(vectors["embedding"].tolist(), np.float64)
            sizes = np.sqrt((table ** 2).sum(axis=1))
            for query_id, query in zip(queries["query_id"], queries["embedding"]):
                query = np.asarray(query, np.float64)
                score = (table * query).sum(axis=1) / (sizes * np.sqrt((query ** 2).sum()))
                score[ids == query_id] = -np.inf
                top = np.lexsort((ids, -score))[:limit]
                top = top[score[top] > -np.inf]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[top], "score": score[top]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return compare


def nearest_neighbours(vectors: DataFrame, query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest vectors found for each query.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; ``query`` marks the rows to
    search for, among all rows but themselves.  Scores are cosines in double
    precision; ties go to the smaller vec_id.  Vectors that are NULL, zero, of another
    length than most or hold NULL or non-finite parts take no part.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "neighbours")
    parts = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    size = F.sqrt(F.aggregate(F.col("embedding"), F.lit(0.0), lambda total, x: total + x * x))
    usable = (vectors.withColumn("_query", query).where(F.coalesce(sound, F.lit(False)))
              .select("vec_id", "_query", parts.alias("embedding")).withColumn("size", size).where("size > 0")
              .select("vec_id", "_query", "embedding",
                      F.transform("embedding", lambda x: x / F.col("size")).alias("unit")))
    width = usable.groupBy(F.size("unit").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("unit") == width["width"])
    sample = np.array([r.unit for r in usable.select("unit").orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
                       .toLocalIterator()])
    centroids = np.array(_cluster(np.unique(sample, axis=0), LIST_SHARE, np.random.default_rng(0)))
    graph = spark.sparkContext.broadcast(CentroidGraph(centroids))

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    filed = write_stage(
        usable.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1)
        .select("vec_id", "embedding", F.posexplode(_lists(graph, COPIES, FILE_RATIO)).alias("copy", "list")),
        f"{folder}/lists")
    held = np.zeros(len(centroids), np.int64)   # each vector counts once, in its nearest list
    for row in filed.where("copy = 0").groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect():
        held[row.list] = row.n
    asked = write_stage(
        usable.where("_query").select(F.col("vec_id").alias("query_id"), "embedding",
                                      F.explode(_lists(graph, PROBES, SEARCH_RATIO, held, k + 1)).alias("list")),
        f"{folder}/queries")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    cells = F.broadcast(blocks(filed, "vector_blocks").join(blocks(asked, "query_blocks"), "list"))

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(key), F.col(f"{own}_blocks")).cast("int").alias(own)
        spread = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other)
        return rows.join(cells, "list").select("list", key, "embedding", block, spread)

    keys = ["list", "vector", "query"]
    found = (dealt(asked, "query_id", "query", "vector").groupBy(*keys)
             .cogroup(dealt(filed, "vec_id", "vector", "query").groupBy(*keys))
             .applyInPandas(_best_pairs(k), "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth row of the whole ``embeddings`` table."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)

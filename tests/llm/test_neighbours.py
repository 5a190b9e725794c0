"""Nearest neighbours against a comparison with every vector."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from moodlake.llm import neighbours
from moodlake.sources.tables import read_table
from tests.conftest import data_root


def brute_force(vectors, queries, k=5):
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids], np.float64)
    out = {}
    for q in queries:
        v = np.asarray(vectors[q], np.float64)
        score = table @ v / (np.linalg.norm(table, axis=1) * np.linalg.norm(v))
        order = [i for i in np.lexsort((ids, -score.round(12))) if ids[i] != q][:k]
        out[q] = {int(ids[i]): score[i] for i in order}
    return out


def recall(rows, truth):
    found, by_query = 0, {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == set(truth)
    for q, best in truth.items():
        got = by_query[q]
        assert [r.rank for r in got] == list(range(1, len(best) + 1))
        assert [(-r.score, r.vec_id) for r in got] == sorted((-r.score, r.vec_id) for r in got)
        found += sum(r.vec_id in best or r.score >= min(best.values()) - 1e-12 for r in got)
    return found / sum(map(len, truth.values()))


def test_odd_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = {i: rng.normal(size=8).tolist() for i in range(120)}
    vectors |= {i: vectors[0] for i in range(200, 260)}
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 3]
    rows = [(i, v, 1) for i, v in vectors.items()] + [(1000 + 50 * i, v, 1) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()
    assert recall(got, brute_force(vectors, [i for i in vectors if i % 50 == 0])) >= 0.9
    assert [r.vec_id for r in got if r.query_id == 200] == [0, 201, 202, 203, 204]


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(frame, F.lit(True)).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(0, 1, 1), (1, 1, 0)]
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def as_frame(spark, table):
    offsets = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return spark.createDataFrame(pa.table({
        "vec_id": np.arange(len(table)), "embedding": pa.ListArray.from_arrays(offsets, table.ravel())}))


def test_small_lists_still_give_whole_answers(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SHARE", 3)
    rng = np.random.default_rng(4)
    table = np.repeat(rng.normal(size=(100, 16)), 3, axis=0) + rng.normal(size=(300, 16)) * 1e-6
    rows = neighbours.nearest_neighbours(as_frame(spark, table), F.lit(True)).groupBy("query_id").count().collect()
    assert len(rows) == 300 and {r["count"] for r in rows} == {5}


def test_lists_opened_among_many_vectors():
    table = np.random.default_rng(5).normal(size=(100_000, 64))
    table /= np.linalg.norm(table, axis=1)[:, None]
    centroids = np.array(neighbours._cluster(table[:neighbours.SAMPLE], neighbours.LIST_SHARE,
                                             np.random.default_rng(0)))
    graph, found = neighbours.CentroidGraph(centroids), 0
    for query in range(0, 100_000, 500):
        score = table @ table[query]
        score[query] = -1
        opened, apart = graph.nearest(table[query], neighbours.PROBES)
        opened = set(opened[apart <= neighbours.SEARCH_RATIO * apart[0]])
        for best in np.argpartition(-score, 5)[:5]:
            filed, apart = graph.nearest(table[best], neighbours.COPIES)
            found += not opened.isdisjoint(filed[apart <= neighbours.FILE_RATIO * apart[0]])
    assert found >= 0.95 * 1000


def test_given_table_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    root = data_root("sf0.1")
    vectors = {r.vec_id: r.embedding for r in read_table(spark, root, "embeddings").collect()}
    got = neighbours.run_nearest_neighbours(spark, root).collect()
    assert recall(got, brute_force(vectors, [i for i in vectors if i % 50 == 0])) >= 0.9

"""Exact inner-product search over vectors grouped by length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.session import read_table

#: Vectors and queries that meet in one task.
CELL_VECTORS, CELL_QUERIES = 16384, 1024
BUCKET = 512
#: From this local cosine on few vectors can qualify, and a look at the query's largest coordinates pays.
COORDINATE_FROM = 0.3
FOCUS = 12


def whole_vector(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, finite), F.lit(False))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("id").to_numpy()
    rows = table.column("vector").to_pylist()
    width = max(map(len, rows), default=0)
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return ids, out


def search_cell(vector_ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best (query, vector, score) of each query; equal scores go to the smaller id.

    Vectors are taken in buckets of falling length.  A query's k-th best score
    so far, divided by its length and the bucket's greatest, is the least cosine
    that still qualifies.  Above 1 the search ends.  Near 1 the query's largest
    coordinates give an upper bound for each vector, else the vectors' lengths
    do.  Only vectors whose bound reaches the score are multiplied out.
    """
    length = np.sqrt((vectors ** 2).sum(1))
    order = np.lexsort((vector_ids, -length))
    vector_ids, vectors, length = vector_ids[order], vectors[order], length[order]
    out = []
    for query_id, query in zip(query_ids, queries):
        own = np.sqrt(query @ query)
        focus = np.argsort(-np.abs(query), kind="stable")[:FOCUS]
        rest = np.sqrt(max(own ** 2 - query[focus] @ query[focus], 0))
        ids, scores, least = np.empty(0, np.int64), np.empty(0), -np.inf
        for low in range(0, len(vectors), BUCKET):
            high = min(low + BUCKET, len(vectors))
            most = own * length[low]
            if least > most * (1 + 1e-12):
                break
            if least > 0 and least >= COORDINATE_FROM * most:
                part = vectors[low:high][:, focus]
                bound = part @ query[focus] + rest * np.sqrt(np.maximum(length[low:high] ** 2 - (part ** 2).sum(1), 0))
                found = low + np.flatnonzero(bound * (1 + 1e-9) + 1e-6 >= least)
            else:
                found = low + np.flatnonzero(own * length[low:high] * (1 + 1e-12) >= least)
            found = found[vector_ids[found] != query_id]
            product = vectors[found] @ query
            good = product >= least
            ids, scores = np.append(ids, vector_ids[found[good]]), np.append(scores, product[good])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                least = scores[-1]
        out += [(int(query_id), int(i), int(s)) for i, s in zip(ids, scores)]
    return out


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` vectors with the highest inner product.

    Both inputs have the columns ``id`` and ``vector`` (whole numbers, whose
    products must stay below 2 ** 53).  A vector with a query's id is not
    searched for it.  Missing places of shorter vectors count as 0.  Rows
    without id or vector take no part, and of queries with one id the first by value stays.

    Vectors and queries are dealt into cells by the hash of their ids.  Every
    query block meets every vector block in one task, which returns at most
    ``k`` rows a query.
    """
    vectors = vectors.filter("id is not null and vector is not null").select("id", "vector")
    queries = queries.filter("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    columns, rows = (max(1, -(-df.count() // size)) for df, size in ((vectors, CELL_VECTORS), (queries, CELL_QUERIES)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = vectors.select("id", "vector", part(columns).alias("x"), F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("y"))
    right = queries.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("x"), part(rows).alias("y"))

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        (ids, matrix), (query_ids, query_matrix) = _matrix(found), _matrix(asked)
        width = max(matrix.shape[1], query_matrix.shape[1])
        pad = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
        best = search_cell(ids, pad(matrix), query_ids, pad(query_matrix), k) if len(ids) else []
        return pa.table([pa.array([r[i] for r in best], pa.int64()) for i in range(3)], ["query_id", "vec_id", "score"])

    best = left.groupBy("x", "y").cogroup(right.groupBy("x", "y")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` nearest embeddings of each whose id is divisible by ``every``, on a grid of 1/256."""
    whole = read_table(spark, base_dir, "embeddings").filter(whole_vector(F.col("embedding")))
    grid = whole.select(F.col("vec_id").cast("long").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_inner_products(grid, grid.filter(F.col("id") % every == 0), k)

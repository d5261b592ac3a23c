"""Exact top-k search by inner product with the threshold algorithm.

Vectors are cut into blocks. In a block, each dimension has its vectors sorted by
value. A query reads all lists in step, from the end that its sign favours, and
scores each vector it meets in full. The values at the current depth bound the
score of every vector not met yet, so the search of a block ends as soon as this
bound is below the k-th best score (Fagin, Lotem and Naor, 2001). The blocks'
results are merged by Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
FIRST_DEPTH = 16
EXACT_FLOAT = 2.0**53


class SortedLists:
    """Vectors of one block with their order in each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors for a query, without those of id `own`; ties go to smaller ids."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        up = query[used] > 0
        seen = np.zeros(n, bool)
        found, scores = np.zeros(0, np.int64), np.zeros(0, query.dtype)
        depth, step = 0, FIRST_DEPTH
        while True:
            end = min(depth + step, n) if len(used) else n
            before = seen.copy()
            if end == n:
                seen[:] = True
            else:
                seen[self.lists[n - end:n - depth, used[up]]] = True
                seen[self.lists[depth:end, used[~up]]] = True
            new = np.flatnonzero(seen & ~before)
            new = new[self.ids[new] != own]
            found, scores = np.concatenate([found, new]), np.concatenate([scores, self.vectors[new] @ query])
            if len(found) > k:
                best = np.lexsort((found, -scores))[:k] if len(found) < 64 else self._best(found, scores, k)
                found, scores = found[best], scores[best]
            if end == n:
                break
            edge = np.where(up, self.lists[n - end, used], self.lists[end - 1, used])
            bound = self.vectors[edge, used] @ query[used]
            if len(found) == k and bound < scores.min():
                break
            depth, step = end, step * 4
        best = np.lexsort((found, -scores))
        return self.ids[found[best]], scores[best]

    @staticmethod
    def _best(found: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((found[near], -scores[near]))[:k]]


def valid_vectors(df: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """Rows (vec_id, v) with v = floor(scale * x) of each component; vectors with a null or non-finite one are left out."""
    numbers = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (numbers.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite)
            .withColumn("v", F.transform("v", lambda x: F.floor(x * scale))))


def top_inner_products(df: DataFrame, is_query, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
                       scale: int = 256) -> DataFrame:
    """The k best other vectors for each query: query_id, rank (from 1), vec_id, score.

    `is_query` is a condition on the id column. Scores are exact integers over the scaled, floored components. Ties go to
    the smaller vec_id. Rows with a null id or vector, or a null or non-finite component, take no part; vectors are only
    compared with those of the same length. Repeated rows count once; an id with several vectors is scored by its best.

    Of equal vectors only the k + 1 smallest ids can ever be in a result, so a very common vector is reduced to them
    before anything is compared. Queries and vectors meet in blocks of a fixed size.
    """
    rows = valid_vectors(df, vec_id, vector, scale)
    same = Window.partitionBy("v").orderBy("vec_id")
    distinct = rows.dropDuplicates(["vec_id", "v"])
    stored = distinct.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).drop("nth")
    queries = distinct.where(is_query)
    counts = df.select(F.count("*").alias("n"), F.count(F.when(is_query, 1)).alias("q")).first()
    blocks, query_blocks = counts["n"] // BLOCK_VECTORS + 1, counts["q"] // BLOCK_QUERIES + 1
    key = F.hash("vec_id", "v")
    stored = (stored.withColumn("block", F.pmod(key, F.lit(blocks)).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    queries = (queries.withColumn("part", F.pmod(key, F.lit(query_blocks)).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        for length, vectors in right.groupby(right["v"].map(len)):
            asked = left[left["v"].map(len) == length]
            if not len(asked):
                continue
            matrix, wanted = np.stack(vectors["v"].tolist()), np.stack(asked["v"].tolist())
            largest = float(np.abs(matrix.astype(float)).max(initial=0)) * float(np.abs(wanted.astype(float)).max(initial=0))
            if largest * length < EXACT_FLOAT:  # sums are then exact in floating point, which is much faster
                matrix, wanted = matrix.astype(float), wanted.astype(float)
            lists = SortedLists(vectors["vec_id"].to_numpy(), matrix)
            for own, query in zip(asked["vec_id"].to_numpy(), wanted, strict=True):
                ids, scores = lists.top(query, own, k)
                out.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    found = (queries.groupBy("block", "part").cogroup(stored.groupBy("block", "part"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

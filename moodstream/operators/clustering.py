"""k-means and bisecting k-means on 2-D points, run as Spark jobs.

Starting centroids come from ``pyspark.ml``'s k-means|| (distributed). Lloyd
iterations then run as DataFrame jobs until no point changes its centroid, so
the returned assignment is a fixed point: every centroid is the mean of its
points and every point sits with a nearest centroid. Each iteration is one
pass with a grouped mean over k groups; only the k centroids reach the
driver. Bisecting tries the splits of all clusters in the same passes. The
points are checkpointed once, so iterations never recompute the job that
produced them.
"""

from __future__ import annotations

import logging
import math

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

Point = tuple[float, float]


def _materialized(df: DataFrame) -> DataFrame:
    """Checkpoint (lineage cut to the shared folder) and cache for the iterations that re-read it.

    The cache spills to disk when memory is short; a lost cached block is
    re-read from the checkpoint, not recomputed.
    """
    return df.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)


def _squared(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def _least_index(dists: list[Column]) -> Column:
    """Index of the least distance (the first on ties)."""
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = F.lit(None).cast("int")
    for i in range(len(dists) - 1, -1, -1):
        expr = F.when(dists[i] == best, F.lit(i)).otherwise(expr)
    return expr


def _nearest(x: Column, y: Column, centroids: list[tuple[float, float]]) -> Column:
    """Index of the nearest centroid (the first on ties)."""
    return _least_index([_squared(x - F.lit(cx), y - F.lit(cy)) for cx, cy in centroids])


def _distance(centroids: dict[int, list[Point]]) -> Column:
    """Squared distance to the nearest among the centroids of the point's own cluster."""
    expr = F.lit(None).cast("double")
    for cluster, own in centroids.items():
        each = [_squared(F.col("x") - cx, F.col("y") - cy) for cx, cy in own]
        expr = F.when(F.col("cluster") == cluster, F.least(*each) if len(each) > 1 else each[0]).otherwise(expr)
    return expr


def _initial_centroids(points: DataFrame, k: int, seed: int) -> list[tuple[float, float]]:
    features = VectorAssembler(inputCols=["x", "y"], outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=20).fit(features)
    return [(float(c[0]), float(c[1])) for c in model.clusterCenters()]


def lloyd(points: DataFrame, centroids: dict[int, list[Point]]) -> dict[int, list[Point]]:
    """Iterate assignment and mean until no point changes its centroid.

    Points (cluster, x, y) only meet the centroids of their own cluster, and all clusters advance in the same pass.
    Each change lowers the total error, so this ends. Only rounding can bring centroids back that were there before:
    then the points in question are as near to one as to the other, and the assignment is a fixed point as well.
    A centroid left without points is moved onto the point of its cluster that is farthest from all of them.
    """
    before, seen = None, set()
    while True:
        found = cluster_means(points, centroids, before).collect()
        means = {(r["cluster"], r["_c"]): (float(r["mx"]), float(r["my"])) for r in found}
        full = len(means) == sum(map(len, centroids.values()))
        state = tuple(c for own in centroids.values() for c in own)
        if full and (state in seen or not any(r["moved"] for r in found)):
            return centroids
        seen.add(state)
        far = {} if full else {r["cluster"]: (r["far"]["x"], r["far"]["y"]) for r in points.groupBy("cluster").agg(
            F.max(F.struct(_distance(centroids).alias("d"), "x", "y")).alias("far")).collect()}
        before = centroids
        centroids = {cluster: [means.get((cluster, i)) or far[cluster] for i in range(len(own))]
                     for cluster, own in centroids.items()}


def cluster_means(points: DataFrame, centroids: dict[int, list[Point]], before: dict[int, list[Point]] | None) -> DataFrame:
    """The mean of the points nearest to each centroid, and whether one of them was nearest to another one ``before``.

    It only gathers numbers of fixed width, which Spark adds up in a hash table without sorting the points.
    """
    placed = _with_nearest(points, centroids, "_c")
    moved = F.lit(1)
    if before is not None:
        placed = _with_nearest(placed, before, "_before")
        moved = F.when(F.col("_c") != F.col("_before"), 1).otherwise(0)
    return placed.groupBy("cluster", "_c").agg(F.avg("x").alias("mx"), F.avg("y").alias("my"), F.max(moved).alias("moved"))


def _with_nearest(points: DataFrame, centroids: dict[int, list[Point]], name: str) -> DataFrame:
    """Add the index of the nearest among the centroids of the point's own cluster; each cluster has as many centroids.

    The centroids come from a small table, not as constants, so that Spark compiles the same code only once for all passes.
    """
    size = len(next(iter(centroids.values())))
    xs, ys, ds = ([f"{name}_{axis}{i}" for i in range(size)] for axis in "xyd")
    table = points.sparkSession.createDataFrame(
        [(cluster, *[x for x, _ in own], *[y for _, y in own]) for cluster, own in centroids.items()],
        "cluster int, " + ", ".join(f"{c} double" for c in xs + ys))
    far = points.join(F.broadcast(table), "cluster").withColumns(
        {d: _squared(F.col("x") - F.col(x), F.col("y") - F.col(y)) for d, x, y in zip(ds, xs, ys)})
    return far.withColumn(name, _least_index([F.col(d) for d in ds])).select(*points.columns, name)


def assign(points: DataFrame, centroids: list[tuple[float, float]], id_col: str,
           names: tuple[str, str, str] = ("cluster", "cx", "cy")) -> DataFrame:
    cluster = _nearest(F.col("x"), F.col("y"), centroids)
    cxs = F.array(*[F.lit(c[0]) for c in centroids])
    cys = F.array(*[F.lit(c[1]) for c in centroids])
    return (points.withColumn(names[0], cluster)
            .select(id_col, names[0], F.get(cxs, F.col(names[0])).alias(names[1]),
                    F.get(cys, F.col(names[0])).alias(names[2])))


def squared_error(points: DataFrame, centroids: list[tuple[float, float]]) -> float:
    c = _nearest(F.col("x"), F.col("y"), centroids)
    cxs = F.array(*[F.lit(p[0]) for p in centroids])
    cys = F.array(*[F.lit(p[1]) for p in centroids])
    d = (F.col("x") - F.get(cxs, c)) ** 2 + (F.col("y") - F.get(cys, c)) ** 2
    return float(points.agg(F.sum(d)).first()[0] or 0.0)


def kmeans(points: DataFrame, k: int, id_col: str = "point_id", seed: int = 1,
           names: tuple[str, str, str] = ("cluster", "cx", "cy")) -> DataFrame:
    """Cluster (id, x, y) points into min(k, distinct points) non-empty clusters."""
    ensure_checkpoint_dir(points.sparkSession)
    pts = _materialized(points.select(id_col, F.col("x").cast("double"), F.col("y").cast("double")))
    distinct = pts.select("x", "y").distinct().limit(k + 1).collect()
    if len(distinct) <= k:
        centroids = [(float(r[0]), float(r[1])) for r in sorted(distinct, key=lambda r: (r[0], r[1]))]
    else:
        centroids = lloyd(pts.withColumn("cluster", F.lit(0)), {0: _initial_centroids(pts, k, seed)})[0]
    if not centroids:
        return pts.select(id_col, F.lit(None).cast("int").alias(names[0]),
                          F.lit(None).cast("double").alias(names[1]), F.lit(None).cast("double").alias(names[2]))
    log.info("k-means total squared distance: %s", squared_error(pts, centroids))
    return assign(pts, centroids, id_col, names)


def best_splits(points: DataFrame, centers: dict[int, Point]) -> dict[int, tuple[float, list[Point]]]:
    """For each of these clusters, by how much its split in two lowers the squared error, and the two centroids.

    A cluster is first cut across the direction in which it is widest. Clusters whose points are all equal have no split.
    """
    own = points.where(F.col("cluster").isin(list(centers)))
    starts = {}
    for r in own.groupBy("cluster").agg(F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"), F.covar_pop("x", "y").alias("xy")).collect():
        angle = math.atan2(2 * r["xy"], r["vx"] - r["vy"]) / 2
        width = math.sqrt((r["vx"] + r["vy"]) / 2 + math.hypot((r["vx"] - r["vy"]) / 2, r["xy"]))
        if width > 0:
            (cx, cy), dx, dy = centers[r["cluster"]], width * math.cos(angle), width * math.sin(angle)
            starts[r["cluster"]] = [(cx - dx, cy - dy), (cx + dx, cy + dy)]
    if not starts:
        return {}
    own = own.where(F.col("cluster").isin(list(starts)))
    pairs = lloyd(own, starts)
    gain = F.sum(_distance({c: [centers[c]] for c in pairs}) - _distance(pairs)).alias("gain")
    return {r["cluster"]: (r["gain"], pairs[r["cluster"]]) for r in own.groupBy("cluster").agg(gain).collect()}


def bisecting_kmeans(points: DataFrame, k: int, id_col: str = "point_id", step_by_step: bool = False) -> DataFrame:
    """Divisive clustering: split the cluster whose 2-way split lowers total error most.

    Returns (point_id, cluster, cx, cy) for the final k clusters (fewer if there are fewer distinct points), or with
    ``step_by_step`` one such row set per step (column ``step``, 1 = one cluster).
    Each cluster's best split is computed once and reused in later steps.
    """
    ensure_checkpoint_dir(points.sparkSession)
    pts = _materialized(points.select(id_col, F.col("x").cast("double"), F.col("y").cast("double"))
                        .withColumn("cluster", F.lit(0)))
    mean = pts.agg(F.avg("x"), F.avg("y")).first()
    if mean[0] is None:
        return pts.select(id_col, "cluster", F.lit(None).cast("double").alias("cx"), F.lit(None).cast("double").alias("cy"),
                          *([F.lit(1).alias("step")] if step_by_step else []))
    centers = {0: (float(mean[0]), float(mean[1]))}
    steps = [_with_centers(pts, centers, id_col).withColumn("step", F.lit(1))]
    splits, untried = {}, [0]
    while len(centers) < k:
        splits |= best_splits(pts, {c: centers[c] for c in untried})
        if not splits:
            break
        best = max(splits, key=lambda c: (splits[c][0], -c))
        _, pair = splits.pop(best)
        new_id = max(centers) + 1
        side = _nearest(F.col("x"), F.col("y"), pair)
        previous = pts
        pts = _materialized(pts.withColumn("cluster", F.when((F.col("cluster") == best) & (side == 1),
                                                             F.lit(new_id)).otherwise(F.col("cluster"))))
        if not step_by_step:
            previous.unpersist()
        centers[best], centers[new_id] = pair[0], pair[1]
        untried = [best, new_id]
        if step_by_step:
            steps.append(_with_centers(pts, centers, id_col).withColumn("step", F.lit(len(centers))))
    if step_by_step:
        out = steps[0]
        for s in steps[1:]:
            out = out.unionByName(s)
        return out
    return _with_centers(pts, centers, id_col)


def _with_centers(pts: DataFrame, centers: dict[int, tuple[float, float]], id_col: str) -> DataFrame:
    ids = sorted(centers)
    cx = F.map_from_arrays(F.array(*[F.lit(i) for i in ids]), F.array(*[F.lit(centers[i][0]) for i in ids]))
    cy = F.map_from_arrays(F.array(*[F.lit(i) for i in ids]), F.array(*[F.lit(centers[i][1]) for i in ids]))
    return pts.select(id_col, "cluster", F.element_at(cx, F.col("cluster")).alias("cx"),
                      F.element_at(cy, F.col("cluster")).alias("cy"))

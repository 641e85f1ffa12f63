"""Nearest vectors by cosine, found through random projections to a few dimensions.

Projected on independent normal directions, the squared distance of two vectors is their true one times a
chi-square variable.  So neighbours in the projected space, taken nearest first, can stop once a nearer
vector would be that far off only with small probability.

Vectors are dealt to tasks by the upper levels of a kd-tree over the projected space; each task builds the
lower levels of its part.  A query searches its own part first.  The distance found there tells which
other parts the stopping test leaves open.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.session import checkpoint_root, read_table

DIMENSIONS = 8
#: Chance that a true neighbour passes the stopping test.
CONFIDENCE = 0.97
VECTORS_PER_TASK = 20_000
QUERIES_PER_TASK = 50_000
#: Vectors that the upper levels are laid out by, and parts at most (each needs some of them).
SAMPLE, MOST_PARTS = 40_000, 1024
LEAF = 48

FOUND_SCHEMA = "query_id long, vec_id long, score double"


def chi_square_quantile(share: float, dimensions: int) -> float:
    """The value that a chi-square variable with an even number of dimensions stays below with ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        half = (low + high) / 4
        above = math.exp(-half) * sum(half**i / math.factorial(i) for i in range(dimensions // 2))
        low, high = ((low + high) / 2, high) if 1 - above < share else (low, (low + high) / 2)
    return high


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column whose lists are of one length, as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def project(vectors: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Unit vectors on fixed random normal directions."""
    directions = np.random.Generator(np.random.PCG64(vectors.shape[1])).normal(size=(vectors.shape[1], dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ directions


def kd_boxes(points: np.ndarray, leaf: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Members, lower and upper corner of each leaf; leaves tile the space and hold about ``leaf`` points."""
    members, lows, highs = [], [], []
    edge = np.full(points.shape[1], np.inf)
    waiting = [(np.arange(len(points)), -edge, edge)]
    while waiting:
        own, low, high = waiting.pop()
        spread = np.ptp(points[own], axis=0) if len(own) else np.zeros(1)
        if len(own) <= leaf or not spread.max():
            members.append(own)
            lows.append(low)
            highs.append(high)
            continue
        axis = int(spread.argmax())
        values = points[own, axis]
        middle = np.median(values)
        if middle == values.min():
            middle = values[values > middle].min()
        for side, edge_of in ((values < middle, 1), (values >= middle, 0)):
            box = [low.copy(), high.copy()]
            box[edge_of][axis] = middle
            waiting.append((own[side], *box))
    return members, np.array(lows), np.array(highs)


def box_distances(points: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    total = np.zeros((len(points), len(lows)))
    for axis in range(points.shape[1]):
        own = points[:, axis, None]
        total += np.maximum(np.maximum(lows[:, axis] - own, own - highs[:, axis]), 0) ** 2
    return total


class ProjectedTree:
    """A kd-tree over projected vectors that verifies candidates on the original ones."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, test: float) -> None:
        self.test = test
        members, _, _ = kd_boxes(projected := project(vectors), LEAF)
        order = np.concatenate(members)
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors * self.vectors).sum(1))
        self.stops = np.cumsum([0, *map(len, members)])
        # Boxes around the members are tighter than the leaves.
        self.lows, self.highs = (np.array([f(projected[m], axis=0) for m in members]) for f in (np.min, np.max))

    def search(self, query_id: int, vector: np.ndarray, distances: np.ndarray, count: int, bound: float) -> list:
        """The ``count`` nearest (score, id) that are nearer than ``bound`` allows, by squared distance."""
        norm, order = math.sqrt((vector * vector).sum()), np.argsort(distances)
        best, at, step = [], 0, 4
        while at < len(order):
            farthest = bound if len(best) < count else min(bound, 2 - 2 * best[-1][0])
            if distances[order[at]] > self.test * farthest + 1e-9:
                break
            leaves = order[at : at + step]
            own = np.concatenate([np.arange(self.stops[i], self.stops[i + 1]) for i in leaves])
            own = own[self.ids[own] != query_id]
            scores = (self.vectors[own] * vector).sum(1) / (self.norms[own] * norm)
            first = np.lexsort((self.ids[own], -scores))[: count + 1]
            found = {(s, i) for s, i in zip(scores[first].tolist(), self.ids[own][first].tolist())}
            best = sorted(found.union(best), key=lambda x: (-x[0], x[1]))[:count]
            at, step = at + len(leaves), step * 2
        return best


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5, confidence: float = CONFIDENCE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's nearest vectors by cosine.

    Both inputs have ``vec_id`` and ``embedding``.  Ties go to the smaller ``vec_id``; a query doesn't find
    rows with its own id.  Vectors that are null, empty, zero or hold a null or non-finite component take
    no part, and vectors of different lengths don't meet.  Repeated rows count once.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    test = chi_square_quantile(confidence, DIMENSIONS)

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
            F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
        )

    # Of equal vectors only the smallest ids can be among the nearest.  Repeated rows go first: they would
    # take the places of other vectors in a search, and all meet in one task.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    stored = usable(vectors).distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= count + 1)
    stored = stored.select("vec_id", "embedding").checkpoint()
    asked = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).checkpoint()

    size = stored.count()
    picked = stored.orderBy(F.xxhash64("vec_id", "embedding")).limit(SAMPLE).select("embedding").toArrow()["embedding"]
    by_length: dict[int, list] = {}
    for vector in picked.to_pylist():
        by_length.setdefault(len(vector), []).append(vector)
    points = np.concatenate([np.zeros((0, DIMENSIONS)), *(project(np.array(v, float)) for v in by_length.values())])
    parts = min(size // VECTORS_PER_TASK + 1, MOST_PARTS)
    _, lows, highs = kd_boxes(points, -(-len(points) // parts) or 1)
    # More vectors than the parts hold, or more queries than a task holds, are dealt to several tasks.
    shares = size // (len(lows) * VECTORS_PER_TASK * 2) + 1
    rounds = asked.count() // QUERIES_PER_TASK + 1

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch["embedding"].offsets.to_numpy())
            part = np.zeros(len(lengths), np.int32)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                near = box_distances(project(matrix(batch["embedding"].take(pa.array(own)))), lows, highs)
                part[own] = near.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], names=[*batch.schema.names, "part"])

    def located(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(locate, rows.withColumn("part", F.lit(0)).schema).withColumn("length", F.size("embedding"))

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """A row's own place among ``own_parts``, repeated for each of ``other_parts``."""
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            tree = ProjectedTree(left["vec_id"].to_numpy(), matrix(left["embedding"]), test)
            wanted = matrix(right["embedding"])
            ids, bounds = right["vec_id"].to_pylist(), right["bound"].to_pylist()
            for start in range(0, len(ids), 512):
                distances = box_distances(project(wanted[start : start + 512]), tree.lows, tree.highs)
                for i, own in enumerate(distances, start):
                    found += [(ids[i], v, s) for s, v in tree.search(ids[i], wanted[i], own, count, bounds[i])]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table(
            [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
            names=["query_id", "vec_id", "score"],
        )

    key = ("length", "part", "share", "round")
    index = dealt(located(stored), "share", shares, "round", rounds).groupBy(*key)
    asked = located(asked)

    def searched(rows: DataFrame) -> DataFrame:
        return index.cogroup(dealt(rows, "round", rounds, "share", shares).groupBy(*key)).applyInArrow(search, FOUND_SCHEMA)

    at_home = searched(asked.withColumn("bound", F.lit(4.0))).checkpoint()

    def open_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeat each query for the parts that may hold a nearer vector than those found at home."""
        for batch in batches:
            lengths, bound = batch["length"].to_numpy(), batch["bound"].to_numpy()
            for length in np.unique(lengths):
                own = batch.take(pa.array(np.flatnonzero(lengths == length)))
                near = box_distances(project(matrix(own["embedding"])), lows, highs)
                near[np.arange(len(near)), own["part"].to_numpy()] = np.inf
                query, part = np.nonzero(near <= test * bound[lengths == length, None] + 1e-9)
                repeated = own.take(pa.array(query))
                at = repeated.schema.get_field_index("part")
                yield repeated.set_column(at, "part", pa.array(part.astype(np.int32)))

    farthest = at_home.groupBy("query_id").agg(F.count("*").alias("n"), F.sort_array(F.collect_list("score"), False).alias("s"))
    farthest = farthest.select(
        F.col("query_id").alias("vec_id"), F.when(F.col("n") >= count, 2 - 2 * F.get("s", F.lit(count - 1))).alias("bound")
    )
    again = asked.join(farthest, "vec_id", "left").withColumn("bound", F.coalesce("bound", F.lit(4.0)))
    elsewhere = searched(again.mapInArrow(open_parts, again.schema))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        at_home.union(elsewhere).distinct().withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))

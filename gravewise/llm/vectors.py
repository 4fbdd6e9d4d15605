"""Exact nearest vectors by inner product, with a vector-approximation file.

Each component is quantised to one of 256 cells.  A scan of the cells bounds
the score of every candidate from above and below; the exact vectors are then
read in the order of their upper bounds, until no unread one can reach the k-th
best score.  Candidates are dealt over slots and the query set visits each slot,
so every task holds one slot of candidates and returns k rows per query.  The
number of slots follows the number of vectors, so a task's share stays bounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gravewise.llm.batches import read_table
from gravewise.session import materialize, ship_package

#: Bounds held at a time, and queries that visit a slot together.
BOUNDS, QUERY_GROUP = 1 << 21, 20_000

#: Vector components that one task holds as candidates.
SLOT_VALUES = 1 << 22

_HITS = "query_id long, vec_id long, score long"


class ApproximationFile:
    """Whole-number vectors with their cells.  ``ids`` break ties between equal scores."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0, initial=np.iinfo(np.int64).max)
        width = (vectors.max(axis=0, initial=np.iinfo(np.int64).min) - self.low) // 256 + 1
        self.width = np.where(width > 0, width, 1)
        self.cells = ((vectors - self.low) // self.width).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that each candidate's cells allow for each query."""
        # Floats hold these whole numbers exactly while scores stay below 2^53.
        floor = self.low + self.cells.astype(np.float64) * self.width
        scores = queries.astype(np.float64) @ floor.T
        spread = np.maximum(queries, 0) @ (self.width - 1)
        return scores + spread[:, None]

    def top(self, own_id: int, query: np.ndarray, upper: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) other than the query's own row, given all upper bounds."""
        size, take = len(upper), 8 * k
        while True:
            order, unread = np.arange(size), None
            if take < size:
                order = np.argpartition(-upper, take)
                unread, order = upper[order[take]], order[:take]
            order = order[self.ids[order] != own_id]
            scores, ids = self.vectors[order] @ query, self.ids[order]
            best = np.lexsort((ids, -scores))[:k]
            if unread is None or (len(best) == k and scores[best[-1]] > unread):
                return list(zip(scores[best].tolist(), ids[best].tolist()))
            take *= 4


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    values = table["vector"].combine_chunks()
    values = values.flatten() if isinstance(values, (pa.ListArray, pa.ChunkedArray)) else values
    return ids, values.to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def nearest(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best candidates by inner product.

    Both tables have vec_id and vector (array<long>); a query is never its own
    answer, and only vectors of equal length meet.  Equal scores go to the
    smaller vec_id; a query with fewer candidates gets all of them.  Repeated
    rows count once.  Scores must stay below 2^53.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    candidates, queries = (t.select("vec_id", "vector") for t in (candidates, queries))
    # Of equal vectors only the first k ids can be answers, and one more where the query is among them.
    alike = Window.partitionBy("vector").orderBy("vec_id")
    first = (candidates.distinct().withColumn("_n", F.row_number().over(alike))
             .filter(F.col("_n") <= k + 1).drop("_n"))
    asked = queries.distinct().transform(materialize)
    values = candidates.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0
    slots = max(int(spark.conf.get("spark.sql.shuffle.partitions")), values // SLOT_VALUES + 1)
    groups = asked.count() // QUERY_GROUP + 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    key = ["size", "slot", "part"]
    left = first.withColumns({"size": F.size("vector"), "slot": dealt(slots)}).withColumn("part", numbers(groups))
    right = asked.withColumns({"size": F.size("vector"), "part": dealt(groups)}).withColumn("slot", numbers(slots))

    def search(held: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if held.num_rows and asking.num_rows:
            file = ApproximationFile(*_matrix(held))
            ids, vectors = _matrix(asking)
            step = max(1, BOUNDS // len(file.ids))
            for at in range(0, len(ids), step):
                upper = file.bounds(vectors[at:at + step])
                for own, query, row in zip(ids[at:at + step].tolist(), vectors[at:at + step], upper):
                    found += ((own, other, score) for score, other in file.top(own, query, row, k))
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    hits = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, _HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(table: DataFrame, scale: int, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """(vec_id, vector): components times ``scale``, rounded down.

    Rows without a key, and vectors that are null or hold null, NaN or infinite
    components, are left out.
    """
    real = F.transform(column, lambda x: x.cast("double"))
    finite = F.forall(real, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.filter(F.col(key).isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(key).alias("vec_id"), F.transform(real, lambda x: F.floor(x * scale)).alias("vector")))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, among all others."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"), scale=1024)
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=10)

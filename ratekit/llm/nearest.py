"""Exact search for the vectors with the highest inner products, as a Voronoi join.

Queries and data are grouped by their nearest pivot. Each cell of the data hands
in a summary, the vectors nearest to its pivot; a query's k-th best score among
these is a score that its k best answers reach. From that and from the cell's
radius follows which data vectors can matter to any query of a cell. Only those
are sent to the cell's group, where they are compared.

Scores are inner products of whole numbers and must fit 64 bits. Equal scores go
to the smaller id. Vectors that are null or hold null or non-finite components,
and rows without an id, take no part. Repeated rows are answers of their own; of
the rows that share a query's id one is the query, and none is its answer. An
empty table gives no rows. Vectors of different lengths are an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.llm.vectors import common_width, fixed_point, matrix
from ratekit.workspace import Workspace

#: Vectors are rounded down to multiples of one in so many.
SCALE = 1024
#: Pivots, taken from the data by a hash of the id. Their number affects speed, not results.
PIVOTS = 256
#: Bytes of the queries that one task compares with its share of the data.
GROUP_BYTES = 1 << 25
#: A task gets about so many data vectors, or more if its group has more queries.
TASK_ROWS = 8192
#: Scores worked out at once, which bounds the memory of a task.
TILE = 1 << 21


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with those of ``b``, exact: in doubles if all sums fit them."""
    peak = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if peak < 1 << 53 else a @ b.T


def nearest_pivots(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest pivot, and the distance to it."""
    cell = ((pivots ** 2).sum(axis=1) - 2 * (x @ pivots.T)).argmin(axis=1)
    return cell, np.linalg.norm(x - pivots[cell], axis=1)


@dataclass
class Groups:
    """The cells that hold queries, each with a pivot, the radius around it and the score that the answers reach; and the groups of cells."""

    pivots: np.ndarray
    radius: np.ndarray
    bound: np.ndarray
    cells: list[list[int]]

    def wanted(self, x: np.ndarray) -> np.ndarray:
        """For each vector and group, whether the vector can be an answer to one of the group's queries."""
        # A query is its pivot and a step no longer than the radius, which adds at most radius * |x| to the score.
        most = x @ self.pivots.T + np.outer(np.linalg.norm(x, axis=1), self.radius)
        near = most + 1e-9 * np.abs(most) + 1 >= self.bound  # never too few for rounding
        return np.stack([near[:, cells].any(axis=1) for cells in self.cells], axis=1)


class Best:
    """The k best answers so far to each of a group's queries."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, bound: np.ndarray, k: int):
        self.ids, self.x, self.bound, self.k = ids, x, bound.copy(), k
        self.query, self.score, self.answer = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        step = max(1, TILE // len(self.x))
        for a in range(0, len(x), step):
            scores, some = products(x[a:a + step], self.x), ids[a:a + step]
            row, query = np.nonzero((scores >= self.bound) & (some[:, None] != self.ids))
            self._keep(np.concatenate([self.query, query]), np.concatenate([self.score, scores[row, query]]), np.concatenate([self.answer, some[row]]))

    def _keep(self, query: np.ndarray, score: np.ndarray, answer: np.ndarray) -> None:
        """Keep the k best of each query, whose worst is what later answers have to reach."""
        order = np.lexsort((answer, -score, query))
        query, score, answer = query[order], score[order], answer[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.bound[query[place == self.k - 1]] = score[place == self.k - 1]
        self.query, self.score, self.answer = (part[place < self.k] for part in (query, score, answer))


def _summaries(data: DataFrame, pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the k + 1 data vectors nearest to each pivot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            cell, far = nearest_pivots(matrix(batch.column("x"), pivots.shape[1]), pivots)
            both = pa.table({"cell": pa.array(cell, pa.int64()), "far": far, "id": batch.column("id"), "x": batch.column("x")})
            both = both if held is None else pa.concat_tables([held, both])
            both = both.sort_by([("cell", "ascending"), ("far", "ascending"), ("id", "ascending")])
            cell = both.column("cell").to_numpy()
            held = both.filter(pa.array(np.arange(len(cell)) - np.searchsorted(cell, cell) <= k))
        if held is not None:
            yield from held.combine_chunks().to_batches()

    first = Window.partitionBy("cell").orderBy("far", "id", "x")
    found = data.mapInArrow(run, "cell long, far double, id long, x array<long>").withColumn("place", F.row_number().over(first))
    rows = found.where(F.col("place") <= k + 1).select("id", "x").collect()
    return np.array([r["id"] for r in rows]), np.array([r["x"] for r in rows])


def _grouped(queries: DataFrame, pivots: np.ndarray) -> tuple[Groups, DataFrame, np.ndarray]:
    """Join neighbouring cells of queries to groups that fit a task, and split cells that don't.

    Also returns the queries with their group's number, and the groups' sizes.
    """
    cells = queries.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("radius"), F.min("bound").alias("bound")).collect()
    along = np.linalg.svd(pivots - pivots.mean(axis=0), full_matrices=False)[2][0]
    cells.sort(key=lambda c: (float(pivots[c["cell"]] @ along), c["cell"]))
    limit = max(1, GROUP_BYTES // (8 * pivots.shape[1]))
    members, sizes, firsts = [], [], []
    for i, cell in enumerate(cells):
        parts = -(-cell["n"] // limit)
        if parts == 1 and sizes and sizes[-1] + cell["n"] <= limit:
            members[-1].append(i)
            sizes[-1] += cell["n"]
        else:
            members += [[i] for _ in range(parts)]
            sizes += [-(-cell["n"] // parts)] * parts
        firsts.append((cell["cell"], len(members) - parts, parts))
    lookup = queries.sparkSession.createDataFrame(firsts, "cell long, first long, parts long")
    placed = queries.join(F.broadcast(lookup), "cell").withColumn("group", F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts")))
    number = [c["cell"] for c in cells]
    return Groups(pivots[number], *(np.array([c[name] for c in cells], float) for name in ("radius", "bound")), members), placed, np.array(sizes)


def search(table: DataFrame, query: str, k: int, ws: Workspace, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k best answers, (query_id, rank, id, score), to each row for which the SQL condition ``query`` on ``id`` holds.

    Fewer than k if the table has fewer other rows. Ids are integers.
    """
    data = ws.write(fixed_point(table, SCALE, id_col, vector_col).where("id is not null").withColumn("id", F.col("id").cast("long")), "vectors")
    asked = data.where(query).groupBy("id").agg(F.min("x").alias("x"))
    count, smallest, largest = data.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    width, schema = common_width(smallest, largest), "query_id long, id long, score long"
    if not width or asked.isEmpty():
        return ws.spark.createDataFrame([], schema).select("query_id", F.lit(0).alias("rank"), "id", "score")
    pivots = np.unique([r["x"] for r in data.orderBy(F.xxhash64("id"), "id", "x").limit(PIVOTS).collect()], axis=0).astype(float)
    known, summary = _summaries(data, pivots, k)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find each query's cell, and a score that its k best answers reach."""
        for batch in batches:
            x, ids = matrix(batch.column("x"), width), batch.column("id").to_numpy()
            cell, far = nearest_pivots(x, pivots)
            scores = np.where(ids[:, None] == known, np.iinfo(np.int64).min, products(x, summary))
            bound = np.partition(scores, -k, axis=1)[:, -k] if len(known) >= k else np.full(len(x), np.iinfo(np.int64).min)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("x"), pa.array(cell), pa.array(far), pa.array(bound)], ["id", "x", "cell", "far", "bound"])

    queries = ws.write(asked.mapInArrow(judge, "id long, x array<long>, cell long, far double, bound long"), "queries")
    groups, queries, sizes = _grouped(queries, pivots)

    def count_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sizes), np.int64)
        for batch in batches:
            total += groups.wanted(matrix(batch.column("x"), width)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sizes)), pa.int64()), pa.array(total)], ["group", "n"])

    wanted = dict(data.mapInArrow(count_wanted, "group long, n long").groupBy("group").agg(F.sum("n")).collect())
    # A group's data is dealt out to several tasks, each of which gets all the group's queries.
    shares = np.array([max(1, -(-wanted[g] // max(TASK_ROWS, int(size)))) for g, size in enumerate(sizes)])
    first = np.cumsum(shares) - shares

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in batches:
            row, group = np.nonzero(groups.wanted(matrix(batch.column("x"), width)))
            task = first[group] + (turn + row) % shares[group]
            turn += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(task), batch.column("id").take(pa.array(row)), batch.column("x").take(pa.array(row))], ["task", "id", "x"])

    sent = data.mapInArrow(send, "task long, id long, x array<long>").withColumn("bound", F.lit(None).cast("long"))
    tasks = ws.spark.createDataFrame([(g, int(a), int(a + n - 1)) for g, (a, n) in enumerate(zip(first, shares))], "group long, low long, high long")
    copied = queries.join(F.broadcast(tasks), "group").select(F.explode(F.sequence("low", "high")).alias("task"), "id", "x", "bound")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come task by task, the queries first."""
        held, asked, best = None, [], None

        def answers() -> Iterator[pa.RecordBatch]:
            if best is not None:
                yield pa.RecordBatch.from_arrays([pa.array(best.ids[best.query]), pa.array(best.answer), pa.array(best.score)], ["query_id", "id", "score"])

        for batch in batches:
            task, open_ = batch.column("task").to_numpy(), batch.column("bound").is_valid().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(task) != 0) | (open_[1:] != open_[:-1])) + 1).tolist(), len(task)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                ids, x = batch.column("id")[a:b].to_numpy(), matrix(batch.column("x")[a:b], width)
                if task[a] != held:
                    yield from answers()
                    held, asked, best = task[a], [], None
                if open_[a]:
                    asked.append((ids, x, batch.column("bound")[a:b].to_numpy()))
                elif asked:  # a hash can leave one of a split cell's groups without queries
                    best = best or Best(*(np.concatenate(part) for part in zip(*asked)), k)
                    best.add(ids, x)
        yield from answers()

    dealt = (copied.unionByName(sent).repartition(int(shares.sum()), "task")
             .sortWithinPartitions("task", F.asc_nulls_last("bound")).mapInArrow(solve, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return dealt.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

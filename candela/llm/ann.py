"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample: k-means splits each node into
``BRANCHES`` until its sample is small.  Every vector is then stored under its
leaf.  A query walks the tree best bin first: a priority queue holds the open
branches by similarity, and leaves are visited in the order they come up.  How
many are visited is calibrated: sampled queries are searched exactly, and the
number is widened until the leaves hold enough of their true neighbours.  A query
whose leaves hold too few vectors goes on until they hold as many as it wants.

Leaves are compared with their queries in blocks, so a leaf that a common vector
fills is shared by many tasks.  Each block returns a query's best few only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.staging import staged
from candela.sources.tables import read_table

FIT_VECTORS = 20_000
LEAF_SAMPLE = 150
BRANCHES = 8
CALIBRATION_QUERIES = 200
RECALL = 0.97
BLOCK_ROWS = 4000

LEAVES = "vec_id long, vector array<double>, leaf int"
VISITS = "query_id long, vector array<double>, leaf int, place int"
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Node:
    centres: np.ndarray | None = None
    children: list[Node] | None = None
    leaf: int = -1


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_tree(sample: np.ndarray, seed: int = 3) -> tuple[Node, int]:
    """Split unit vectors recursively by k-means; returns the root and the number of leaves."""
    rng, leaves = np.random.default_rng(seed), 0

    def grow(rows: np.ndarray) -> Node:
        nonlocal leaves
        distinct = np.unique(rows, axis=0) if len(rows) > LEAF_SAMPLE else rows[:1]
        if len(distinct) > BRANCHES:
            centres = distinct[rng.choice(len(distinct), BRANCHES, replace=False)]
            for _ in range(8):
                nearest = (rows @ centres.T).argmax(axis=1)
                centres = np.stack([rows[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
                centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
            nearest = (rows @ centres.T).argmax(axis=1)
            if np.bincount(nearest).max() < len(rows):
                return Node(centres, [grow(rows[nearest == i]) for i in range(BRANCHES)])
        leaves += 1
        return Node(leaf=leaves - 1)

    return grow(sample), leaves


def assign(root: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each unit vector."""
    found = np.zeros(len(vectors), np.int32)
    open_nodes = [(root, np.arange(len(vectors)))]
    while open_nodes:
        node, rows = open_nodes.pop()
        if node.children is None:
            found[rows] = node.leaf
        else:
            nearest = (vectors[rows] @ node.centres.T).argmax(axis=1)
            open_nodes += [(child, rows[nearest == i]) for i, child in enumerate(node.children)]
    return found


def visit_order(root: Node, query: np.ndarray, limit: int, sizes: np.ndarray, least: int) -> list[int]:
    """The first ``limit`` leaves of a best-bin-first walk, and more until they hold ``least`` vectors."""
    queue, order, ticket, held = [(-1.0, 0, root)], [], 0, 0
    while queue and (len(order) < limit or held < least):
        node = heapq.heappop(queue)[2]
        while node.children is not None:
            near = node.centres @ query
            best = int(near.argmax())
            for i, child in enumerate(node.children):
                if i != best:
                    ticket += 1
                    heapq.heappush(queue, (-float(near[i]), ticket, child))
            node = node.children[best]
        order.append(node.leaf)
        held += sizes[node.leaf]
    return order


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _place(root: Node):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = assign(root, _unit(_matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["vec_id", "vector", "leaf"])

    return place


def _visit(root: Node, limit: int, sizes: np.ndarray, least: int):
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                orders = [visit_order(root, query, limit, sizes, least) for query in _unit(_matrix(batch.column(1)))]
                row = np.repeat(np.arange(batch.num_rows), [len(o) for o in orders])
                place = np.concatenate([np.arange(len(o), dtype=np.int32) for o in orders])
                columns = [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row))]
                leaf = pa.array(np.concatenate(orders).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*columns, leaf, pa.array(place)], names=["query_id", "vector", "leaf", "place"])

    return visit


def _nearest(k: int):
    """The ``k`` best rows of a block for each query that visits it."""

    def nearest(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if queries.num_rows and rows.num_rows:
            names, ids = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
            vectors, sought = _unit(_matrix(rows["vector"])), _unit(_matrix(queries["vector"]))
            for low in range(0, len(names), 256):
                scores = sought[low : low + 256] @ vectors.T
                for name, score in zip(names[low : low + 256], scores):
                    score = np.where(ids == name, -np.inf, score)
                    line = np.partition(score, -k)[-k] if len(score) > k else -np.inf
                    best = np.flatnonzero((score >= line - 1e-12) & (score > -np.inf))
                    best = best[np.lexsort((ids[best], -score[best].round(13)))][:k]
                    for column, value in zip(out, (np.full(len(best), name), ids[best], score[best])):
                        column.append(value)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out))))

    return nearest


def _search(queries: DataFrame, rows: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Compare queries (query_id, vector, leaf) with the blocks of their leaves and merge."""
    dealt = queries.join(blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    held = rows.join(F.broadcast(blocks), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    found = (
        dealt.select("leaf", "block", "query_id", "vector")
        .groupBy("leaf", "block")
        .cogroup(held.select("leaf", "block", "vec_id", "vector").groupBy("leaf", "block"))
        .applyInArrow(_nearest(k), FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 13)), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, k: int = 5, every: int = 50, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors of every row whose vec_id is divisible by ``every``.

    ``vectors`` has vec_id and embedding.  Nearness is the cosine in double
    precision; ties go to the smaller vec_id, and a row is no neighbour of its own.
    Rows without an id or vector, zero vectors and vectors with missing or
    non-finite components take no part, nor do those of another length than most.

    Returns query_id, rank, vec_id, score.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == usual["size"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).toArrow()
    root, leaves = build_tree(_unit(_matrix(sample["vector"])))
    placed = staged(rows.mapInArrow(_place(root), LEAVES), "vectors-by-leaf")
    blocks = placed.groupBy("leaf").count().select("leaf", "count", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = staged(blocks, "leaf-blocks")
    sizes = np.zeros(leaves, np.int64)
    # One row per leaf; the fitted sample bounds their number.
    for row in blocks.collect():
        sizes[row["leaf"]] = row["count"]
    blocks = blocks.drop("count")
    queries = placed.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "vector")
    tried = queries.orderBy(F.xxhash64("query_id")).limit(CALIBRATION_QUERIES)
    visits = staged(tried.mapInArrow(_visit(root, leaves, sizes, k + 1), VISITS), "calibration-visits")
    exact = _search(visits.drop("place"), placed, blocks, k).select("query_id", "vec_id")
    places = exact.join(placed.select("vec_id", "leaf"), "vec_id").join(visits.select("query_id", "leaf", "place"), ["query_id", "leaf"])
    needed = np.sort(places.select("place").toArrow()["place"].to_numpy())
    limit = int(needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1]) + 1 if len(needed) else 1
    chosen = queries.mapInArrow(_visit(root, limit, sizes, k + 1), VISITS).drop("place")
    return _search(chosen, placed, blocks, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector of ``embeddings``."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"))

"""Near-duplicate documents: a Jaccard join of word shingles by chosen paths.

A document is the set of its five-word shingles.  A min-hash vector of the set
stands for it; equal coordinates are the tokens that two sets share.  A run
splits all sets recursively: the path so far picks a coordinate, and its value
extends the path.  Sets of similarity s stay together with probability s at each
step, unrelated ones part at once.  Groups are split only while they are large;
small ones are compared in full.  Runs are repeated until a pair at
the threshold is missed with less than the allowed probability.

Documents with equal sets are one node, so exact copies cost nothing beyond
counting.  Each pair of sets belongs to the first run that brings it together,
so links are counted once and never leave the task as pairs: a task reports, per
set, its number of links and the smallest set it is connected to.  Large groups
of truly similar sets are compared in blocks by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.components import components
from candela.llm.staging import keep_documents, staged, text_version
from candela.llm.textbytes import chunks, mixed, shingle_hashes, token_hashes
from candela.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.995
COORDINATES = 64
MOST_RUNS = 256
FIRST_DEPTH, LAST_DEPTH = 2, 4
SMALL_GROUP = 200
BLOCK = 1024
SKETCH_MARGIN = 0.2

SETS = "doc_id long, version long, set_key long, paths array<long>, sketch binary, shingles binary"
SET_COLUMNS = ["doc_id", "version", "set_key", "paths", "sketch", "shingles"]
NEEDED = "cell long, set_key long"
LINKS = "set_key long, n_links long, linked_to long"


def missed(similarity: float, runs: int, depth: int) -> float:
    """Probability that a pair at ``similarity`` meets in none of ``runs`` runs.

    All runs draw on the same coordinates, so a pair that agrees in few of them
    is missed by every run more often than independent runs would miss it.
    """
    return sum(
        comb(COORDINATES, equal)
        * similarity**equal
        * (1 - similarity) ** (COORDINATES - equal)
        * (1 - (equal / COORDINATES) ** depth) ** runs
        for equal in range(COORDINATES + 1)
    )


def runs_needed(similarity: float, recall: float, depth: int) -> int:
    """Runs after which a pair at ``similarity`` has met with probability ``recall``."""
    if missed(similarity, MOST_RUNS, depth) > 1 - recall:
        raise ValueError(f"{COORDINATES} coordinates do not reach a recall of {recall} at similarity {similarity}")
    return next(runs for runs in range(1, MOST_RUNS + 1) if missed(similarity, runs, depth) <= 1 - recall)


def _min_hashes(shingles: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Min-hash vectors of non-empty sets, one row each."""
    vectors = np.empty((len(places) - 1, COORDINATES), np.uint64)
    factors = np.random.default_rng(5).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
    for i, factor in enumerate(factors):
        turned = shingles * factor
        turned ^= turned >> np.uint64(32)
        vectors[:, i] = np.minimum.reduceat(turned * factor, places[:-1])
    return vectors


def _paths(vectors: np.ndarray, runs: int) -> np.ndarray:
    """Keys of the groups a set passes in each run, from the first depth to the last."""
    rows = np.arange(len(vectors))[:, None]
    key = np.repeat(mixed(np.arange(1, runs + 1, dtype=np.uint64))[None, :], len(vectors), axis=0)
    keys = []
    for depth in range(1, LAST_DEPTH + 1):
        key = mixed(key ^ vectors[rows, (key % np.uint64(COORDINATES)).astype(np.int64)])
        if depth >= FIRST_DEPTH:
            keys.append(key)
    return np.stack(keys, axis=2)


def _sets(runs: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch.column(2)):
                hashes, places = shingle_hashes(*token_hashes(data, offsets), SHINGLE)
                filled, bare = np.flatnonzero(np.diff(places)), np.flatnonzero(np.diff(places) == 0)
                if len(bare):
                    named = [batch.column(i).take(pa.array(row + bare)) for i in (0, 1)]
                    nothing = [pa.nulls(len(bare), t) for t in (pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary())]
                    yield pa.RecordBatch.from_arrays(named + nothing, names=SET_COLUMNS)
                if not len(filled):
                    continue
                starts = np.append(places[:-1][filled], places[-1])
                vectors = _min_hashes(hashes, starts)
                own = [np.unique(hashes[a:b]) for a, b in zip(starts, starts[1:])]
                keys = np.array([int(np.bitwise_xor.reduce(mixed(s + np.uint64(len(s))))) for s in own], np.uint64)
                paths = _paths(vectors, runs).reshape(len(filled), -1)
                sketches = (vectors & np.uint64(255)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + filled)),
                        batch.column(1).take(pa.array(row + filled)),
                        pa.array(keys.view(np.int64)),
                        pa.array(list(paths.view(np.int64)), pa.list_(pa.int64())),
                        pa.array([s.tobytes() for s in sketches], pa.binary()),
                        pa.array([np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in own], pa.binary()),
                    ],
                    names=SET_COLUMNS,
                )

    return sets


def _groups(nodes: DataFrame, runs: int) -> DataFrame:
    """The final groups of every run: run, bucket, size, set_key.

    Groups of more than ``SMALL_GROUP`` sets are split further, down to the last
    depth.  A set alone in its group has no partner in that run.
    """
    levels = LAST_DEPTH - FIRST_DEPTH + 1
    every = F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")
    rest = nodes.select("set_key", "paths", every)
    done = None
    for level in range(levels):
        at = rest.withColumn("bucket", F.get("paths", F.col("run") * levels + level))
        sizes = at.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        at = at.select("set_key", "run", "bucket").join(sizes, "bucket")
        at = staged(at, "path-groups")
        small = at if level == levels - 1 else at.where(F.col("size") <= SMALL_GROUP)
        done = small if done is None else done.union(small)
        rest = at.where(F.col("size") > SMALL_GROUP).select("set_key", "run").join(nodes.select("set_key", "paths"), "set_key")
    return done


def _cells(groups: DataFrame) -> DataFrame:
    """Deal groups out to tasks: a small group is one cell, a large one a cell per two blocks.

    ``side`` is 0 or 1 for the two blocks of a cell, 2 where both are the same block.
    """
    blocks = F.ceil(F.col("size") / F.lit(BLOCK)).cast("int")
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    side = F.when(F.col("other") == F.col("own"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    return (
        groups.withColumn("blocks", blocks)
        .withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
        .withColumns({"cell": F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")), "side": side})
        .drop("blocks", "own", "other", "bucket", "size")
    )


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell at a time, from sorted batches."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table["cell"].to_numpy()
        bounds = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist() + [len(keys)]
        if held and held[-1]["cell"][0].as_py() != keys[0]:
            yield pa.concat_tables(held).combine_chunks()
            held = []
        for first, end in zip(bounds, bounds[1:]):
            held.append(table.slice(first, end - first))
            if end < len(keys):
                yield pa.concat_tables(held).combine_chunks()
                held = []
    if held:
        yield pa.concat_tables(held).combine_chunks()


def _own_pairs(table: pa.Table) -> np.ndarray:
    """Which pairs of a cell's sets meet here for the first time."""
    run, side = table["run"][0].as_py(), table["side"].to_numpy()
    pairs = np.triu(np.ones((len(side), len(side)), bool), 1)
    if (side != 2).any():
        pairs &= side[:, None] != side[None, :]
    met = table["met"].to_pylist()
    for earlier in range(run):
        at = np.array([m[earlier] if m[earlier] is not None else -i for i, m in enumerate(met)])
        pairs &= at[:, None] != at[None, :]
    return pairs


def _promising(similarity: float):
    """Sets of a cell with a partner whose sketch is similar enough to compare them in full."""

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            pairs = _own_pairs(table)
            a, b = np.nonzero(pairs)
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
            needed = np.zeros(len(sketches), bool)
            for low in range(0, len(a), 1 << 16):
                i, j = a[low : low + (1 << 16)], b[low : low + (1 << 16)]
                alike = (sketches[i] == sketches[j]).mean(axis=1) >= similarity - SKETCH_MARGIN
                needed[i[alike]] = needed[j[alike]] = True
            yield from table.select(["cell", "set_key"]).filter(pa.array(needed)).to_batches()

    return promising


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of ``sets``."""
    tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, len(tokens), 4096):
        first, end = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((len(sets), min(4096, len(tokens) - low)), np.float32)
        held[row[first:end], column[first:end] - low] = 1
        shared += held @ held.T
    return shared


def _compare(similarity: float):
    """Links between the sets of each cell: how many a set has, and the smallest it is connected to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            sets = [np.frombuffer(s, np.uint32) for s in table["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in sets])
            shared = shared_counts(sets)
            linked = _own_pairs(table) & (shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-3)
            linked |= linked.T
            keys = table["set_key"].to_numpy()
            some = linked.any(axis=1)
            smallest = keys
            while True:
                nearer = np.minimum(smallest, np.where(linked, smallest[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (nearer == smallest).all():
                    break
                smallest = nearer
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[some]), pa.array(linked.sum(axis=1)[some]), pa.array(smallest[some])],
                names=["set_key", "n_links", "linked_to"],
            )

    return compare


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Classes of near-duplicate documents of ``docs`` (doc_id, text).

    Two documents are linked when the Jaccard similarity of their sets of
    five-word shingles is at least ``similarity``; classes are the connected
    components.  Pairs are checked on the whole sets, in 32-bit hashes.

    Returns one row per input row: doc_id, class_id (the smallest doc_id of the
    class), n_links (other texts linked to this one, equal sets counted once),
    n_copies (rows with an equal set), version.  Texts without a word, null ones
    among them, are linked to nothing and form classes of their own.
    """
    runs = runs_needed(similarity, recall, LAST_DEPTH)
    rows = docs.select(F.col("doc_id").cast("long"), text_version(F.col("text")).alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    sets = staged(rows.mapInArrow(_sets(runs), SETS), "shingle-sets")
    worded = sets.where("set_key is not null")
    nodes = staged(worded.select("set_key", "paths", "sketch").dropDuplicates(["set_key"]), "distinct-sets")
    groups = _groups(nodes, runs)
    entries = F.map_from_entries(F.collect_list(F.struct("run", "bucket")))
    met = groups.groupBy("set_key").agg(entries.alias("by_run"))
    met = met.select("set_key", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.try_element_at("by_run", r)).alias("met"))
    cells = staged(_cells(groups).join(met, "set_key"), "path-cells")
    needed = (
        cells.join(nodes.select("set_key", "sketch"), "set_key")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_promising(similarity), NEEDED)
    )
    needed = staged(needed, "promising-sets")
    # Both sides grow with the corpus, so the plan is a sorted join at every size.
    compared = needed.select("set_key").distinct().hint("merge")
    own = worded.select("set_key", "shingles").join(compared, "set_key", "left_semi").dropDuplicates(["set_key"])
    links = staged(
        cells.join(needed, ["cell", "set_key"])
        .join(own, "set_key")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_compare(similarity), LINKS),
        "set-links",
    )
    counts = links.groupBy("set_key").agg(F.sum("n_links").alias("n_links"))
    roots = components(links.select(F.col("set_key").alias("a"), F.col("linked_to").alias("b")))
    copies = worded.groupBy("set_key").agg(F.count("*").alias("n_copies"), F.min("doc_id").alias("first_id"))
    per_set = copies.join(counts, "set_key", "left").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    per_set = per_set.withColumn("root", F.coalesce("root", "set_key"))
    classes = per_set.groupBy("root").agg(F.min("first_id").alias("class_id"))
    per_set = per_set.join(classes, "root").select("set_key", "class_id", "n_links", "n_copies")
    return sets.select("doc_id", "version", "set_key").join(per_set, "set_key", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        "version",
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every class, the one with the smallest doc_id."""
    return keep_documents(docs, near_duplicates(docs).where("doc_id <=> class_id"), once=True)


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("version")

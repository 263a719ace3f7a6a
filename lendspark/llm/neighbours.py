"""Nearest neighbours by inner product: a neighbour graph built by NN-descent, and greedy search along it.

A first graph comes from random trees: vectors that end in one leaf are
compared with each other. Then neighbours of neighbours are introduced to each
other, round by round, until the graph hardly changes. A search starts from
the query's own neighbours and moves on to theirs as long as nearer ones turn
up. All comparisons use the original vectors in double precision, in groups of
bounded size, so the work of a round grows in proportion to the vectors. Large
leaves leave few rounds to do, and a vector is sent no more often in a round
than there are cores, as long as these can hold the vectors they need.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.llm.arrow import groups
from lendspark.llm.scratch import Scratch
from lendspark.llm.vectors import distinct_vectors, equally_long, rows_of, usable_vectors
from lendspark.sources.tables import read_table

DEGREE = 40  # neighbours that the graph keeps for each vector
BEAM = 200  # nearest vectors that a search keeps for each query
TREES = 8
LEAF = 4000  # vectors of a leaf, compared with each other
BLOCK = 500  # rows of such a comparison that are held at once
SAMPLE = 20_000  # vectors that the trees are fitted on; all are indexed
CIRCLE = 100  # about so many neighbours of one vector are introduced to each other at once
CHUNK = 20_000  # at most about so many circles go to a task together, with each vector in them once
SETTLED = 0.03  # share of new entries below which a round is the last
ROUNDS = 12
_seed = 5
_edges = "id long, other long, score double, fresh boolean"


def _batch(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _fitted(sample: list[np.ndarray], depth: int) -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
    """Per vector length and tree: a direction for each level, and where each node of the tree is cut (its median)."""
    trees = {}
    for length in {len(v) for v in sample}:
        vectors = np.stack([v for v in sample if len(v) == length]).astype(np.float64)
        rng = np.random.default_rng(_seed)
        trees[length] = []
        for _ in range(TREES if depth else 1):
            directions = rng.standard_normal((depth, length))
            cuts, node = np.zeros(2 ** depth), np.ones(len(vectors), np.int64)
            for level in range(depth):
                along = vectors @ directions[level]
                order = np.lexsort((along, node))
                nodes, first, size = np.unique(node[order], return_index=True, return_counts=True)
                cuts[nodes] = along[order][first + size // 2]
                node = 2 * node + (along >= cuts[node])
            trees[length].append((directions, cuts))
    return trees


def _leaves(trees: dict[int, list[tuple[np.ndarray, np.ndarray]]], depth: int):
    """(center, id, vector): every vector once for each tree, with a number for its leaf there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in equally_long(whole)):
            vectors = rows_of(batch.column("vector")).astype(np.float64)
            length = vectors.shape[1]
            unknown = [(np.zeros((0, length)), np.zeros(1))]  # of a length that the sample lacks
            for tree, (directions, cuts) in enumerate(trees.get(length, unknown)):
                node = np.ones(len(vectors), np.int64)
                for direction in directions:
                    node = 2 * node + (vectors @ direction >= cuts[node])
                center = ((length * TREES + tree) << (depth + 1)) + node
                yield pa.RecordBatch.from_arrays([pa.array(center), batch.column("id"), batch.column("vector")],
                                                 ["center", "id", "vector"])
    return run


def _best(columns: list[np.ndarray], keep: int) -> pa.RecordBatch:
    """The `keep` best edges of each id, repeated ones once, in order of the ids."""
    ids, others, scores, fresh = columns
    order = np.lexsort((fresh, others, ids))
    ids, others, scores, fresh = (c[order] for c in columns)
    once = np.ones(len(ids), bool)
    once[1:] = (ids[1:] != ids[:-1]) | (others[1:] != others[:-1])
    ids, others, scores, fresh = (c[once] for c in (ids, others, scores, fresh))
    order = np.lexsort((others, -scores, ids))
    first = order[np.arange(len(ids)) - np.searchsorted(ids, ids) < keep]  # ids are in order already
    return _batch([c[first] for c in (ids, others, scores, fresh)], ["id", "other", "score", "fresh"])


def _introduced(keep: int):
    """Edges from rows that ask to rows that are held in the same circle, where these are nearer than `worst`."""
    def edges(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, others, scores = (np.concatenate(c) for c in zip(*found))
        return _best([ids, others, scores, np.ones(len(ids), bool)], keep)

    def meetings(circles: list[np.ndarray], asks: np.ndarray, held: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for circle in circles:
            asking, known = circle[asks[circle]], circle[held[circle]]
            for start in range(0, len(asking), BLOCK):
                yield asking[start:start + BLOCK], known

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["length", "chunk"]):
            ids, worst, asks, held = (group[c].to_numpy() for c in ("id", "worst", "asks", "held"))
            vectors = rows_of(group["vector"])
            circles = group["circles"].combine_chunks()
            row = np.repeat(np.arange(len(ids)), circles.value_lengths().to_numpy())
            center, part = (c.to_numpy() for c in circles.flatten().flatten())
            order = np.lexsort((part, center))
            row, center, part = row[order], center[order], part[order]
            cuts = np.flatnonzero((center[1:] != center[:-1]) | (part[1:] != part[:-1])) + 1
            found, waiting = [], 0
            for a, h in meetings(np.split(row, cuts), asks, held):
                near = vectors[a].astype(np.float64) @ vectors[h].astype(np.float64).T
                near[ids[a][:, None] == ids[h]] = -np.inf
                better = near > worst[a][:, None]
                if better.sum(axis=1).max(initial=0) > keep:
                    chosen = np.zeros_like(better)
                    np.put_along_axis(chosen, np.argpartition(-near, keep - 1, axis=1)[:, :keep], True, axis=1)
                    better &= chosen
                x, y = np.nonzero(better)
                found.append((ids[a[x]], ids[h[y]], near[x, y]))
                waiting += len(x)
                if waiting > 1_000_000:
                    yield edges(found)
                    found, waiting = [], 0
            if waiting:
                yield edges(found)
    return run


def _nearest(keep: int):
    """The `keep` best edges of each id; rows come sorted by id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = columns if held is None else [np.concatenate(pair) for pair in zip(held, columns)]
            last = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
            if last:
                yield _best([c[:last] for c in held], keep)
                held = [c[last:] for c in held]
        if held is not None and len(held[0]):
            yield _best(held, keep)
    return run


def _compared(rows: DataFrame, keep: int) -> DataFrame:
    """Edges found among `rows` (chunk, id, vector, worst, asks, held, circles), at most `keep` for a row in each circle."""
    keys = ["length", "chunk"]
    return (rows.select(F.size("vector").alias("length"), "chunk", "id", "vector", "worst", "asks", "held", "circles")
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_introduced(keep), _edges))


def _chunked(circles: DataFrame, vectors: DataFrame, chunks: int, asks: bool, held: bool) -> DataFrame:
    """Rows for `_compared`: each vector (id, vector, worst) once for all its `circles` (center, part, id) in a chunk."""
    chunk = F.pmod(F.xxhash64("center", "part"), F.lit(chunks))
    return (circles.withColumn("chunk", chunk).repartition("id").groupBy("id", "chunk")
            .agg(F.collect_list(F.struct("center", F.col("part").cast("long").alias("part"))).alias("circles"))
            .join(vectors, "id").withColumns({"asks": F.lit(asks), "held": F.lit(held)})
            .select("chunk", "id", "vector", "worst", "asks", "held", "circles"))


def _chunks(vectors: DataFrame, count: int) -> int:
    """Into how many chunks the circles of `count` vectors go: one for each core, more only where these would be too large.

    A vector is sent to every chunk that has one of its circles, so further
    chunks would multiply the rows sent and not speed up the comparisons.
    """
    return max(vectors.sparkSession.sparkContext.defaultParallelism, -(-count // CHUNK))


def _merged(edges: DataFrame, keep: int) -> DataFrame:
    return edges.select("id", "other", "score", "fresh").repartition("id").sortWithinPartitions("id").mapInArrow(
        _nearest(keep), _edges)


def _worst(edges: DataFrame, keep: int) -> DataFrame:
    """(id, worst): the score that another vector has to pass to enter the edges of `id`."""
    return edges.groupBy("id").agg(F.when(F.count("*") >= keep, F.min("score")).otherwise(float("-inf")).alias("worst"))


def _settled(edges: DataFrame) -> bool:
    return (edges.agg(F.avg(F.col("fresh").cast("int"))).first()[0] or 0) < SETTLED


def _both_ways(edges: DataFrame) -> DataFrame:
    """(center, id, fresh): the neighbours of each vector and the vectors that it is a neighbour of."""
    back = edges.select(F.col("other").alias("center"), "id", "fresh")
    return edges.select(F.col("id").alias("center"), F.col("other").alias("id"), "fresh").union(back).repartition(
        "center").groupBy("center", "id").agg(F.max("fresh").alias("fresh"))


def neighbour_graph(vectors: DataFrame, degree: int, scratch: Scratch) -> DataFrame:
    """(id, other, score, fresh): about the `degree` nearest others of each of the distinct `vectors` (id, vector).

    A vector that is a neighbour of very many has its circle dealt into parts
    anew in every round, so no task gathers it whole.
    """
    count = vectors.count()
    depth = max(0, math.ceil(math.log2(max(count, 1) / LEAF)))
    depth = min(depth, int(math.log2(SAMPLE / 16)))
    sample = vectors.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()["vector"] if depth else []
    trees = _fitted([v.values.to_numpy() for v in sample], depth)
    leaves = vectors.select("id", "vector").mapInArrow(_leaves(trees, depth), "center long, id long, vector array<float>")
    parts = leaves.groupBy("center").agg(F.ceil(F.count("*") / (2 * LEAF)).alias("parts"))
    met = leaves.join(parts, "center").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).select(
        F.xxhash64("center", "part").alias("chunk"), "id", "vector", F.lit(float("-inf")).alias("worst"),
        F.lit(True).alias("asks"), F.lit(True).alias("held"), F.array(F.struct("center", "part")).alias("circles"))
    graph = scratch.save(_merged(_compared(met, degree // 2 if depth else degree), degree))
    for turn in range(ROUNDS if depth else 0):
        circles = _both_ways(graph)
        parts = circles.groupBy("center").agg(
            F.ceil(F.count("*") / CIRCLE).alias("parts"), F.max("fresh").alias("changed")).where("changed")
        dealt = circles.join(parts, "center").select(
            "center", F.pmod(F.xxhash64("id", F.lit(turn)), "parts").alias("part"), "id")
        members = _chunked(dealt, vectors.join(_worst(graph, degree), "id"), _chunks(vectors, count), True, True)
        better = scratch.save(_merged(
            _compared(members, degree).union(graph.withColumn("fresh", F.lit(False))), degree))
        scratch.discard(graph)
        graph = better
        if _settled(graph):
            break
    return graph


def nearest_vectors(vectors: DataFrame, queries: DataFrame, keep: int, scratch: Scratch) -> DataFrame:
    """(query, id): for each id of `queries` about the `keep` nearest of the distinct `vectors` (id, vector), and itself."""
    graph = neighbour_graph(vectors, max(DEGREE, keep), scratch)
    beam_size = max(BEAM, keep)
    circles = scratch.save(_both_ways(graph))
    chunks = _chunks(vectors, vectors.count())
    parts = circles.groupBy("center").agg(F.ceil(F.count("*") / LEAF).alias("parts"))
    beam = scratch.save(graph.join(queries, "id").withColumn("fresh", F.lit(True)).select("id", "other", "score", "fresh"))
    for _ in range(ROUNDS):
        ahead = beam.where("fresh").select(F.col("other").alias("center"), "id").join(parts, "center")
        everywhere = ahead.select("center", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "id")
        asking = _chunked(everywhere, vectors.join(_worst(beam, beam_size), "id"), chunks, True, False)
        dealt = circles.join(ahead.select("center", "parts").distinct(), "center").select(
            "center", F.pmod(F.xxhash64("id"), "parts").alias("part"), "id")
        known = _chunked(dealt, vectors.withColumn("worst", F.lit(0.0)), chunks, False, True)
        nearer = scratch.save(_merged(
            _compared(asking.union(known), beam_size).union(beam.withColumn("fresh", F.lit(False))), beam_size))
        scratch.discard(beam)
        beam = nearer
        if _settled(beam):
            break
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "other"))
    found = beam.withColumn("place", place).where(F.col("place") <= keep)
    return found.select(F.col("id").alias("query"), F.col("other").alias("id")).union(
        queries.select(F.col("id").alias("query"), "id"))


def nearest_neighbours(rows: DataFrame, queries: Column, count: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score: the `count` nearest others found for the rows that `queries` selects.

    `rows` has vec_id and embedding; other columns can only be used in `queries`.
    Nearness is the inner product of the original vectors in double precision,
    ties go to the smaller vec_id. The search is approximate above about `LEAF`
    distinct vectors and complete below. Equal vectors are compared once and all
    found. Vectors that cannot be compared (see `usable_vectors`) are neither
    queries nor results.
    """
    scratch = Scratch(rows.sparkSession, "neighbours")
    valid = usable_vectors(rows)
    classes = scratch.save(distinct_vectors(valid, count + 1))
    asked = scratch.save(usable_vectors(rows.where(queries)).distinct().join(
        classes.select("vector", F.col("id").alias("query")), "vector").select("query", F.col("id").alias("query_id")))
    pairs = nearest_vectors(classes.select("id", "vector"), asked.select(F.col("query").alias("id")).distinct(), count, scratch)
    vectors = classes.select("id", F.col("vector").cast("array<double>").alias("b"), "members")
    wanted = classes.select(F.col("id").alias("query"), F.col("vector").cast("array<double>").alias("a"))
    product = F.aggregate(F.zip_with("a", "b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    scored = pairs.join(vectors, "id").join(wanted, "query").select("query", product.alias("score"), "members")
    found = (asked.join(scored, "query").select("query_id", "score", F.explode("members").alias("vec_id"))
             .where("vec_id != query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)

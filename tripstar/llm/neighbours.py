"""Nearest neighbours of vectors by inner product, through learned partitions.

The neighbour graph of a bounded sample is cut into parts of equal size with few edges between them.
A small classifier learns the parts, then puts every vector of the table into its most likely
one. A query is compared with the vectors of its most likely parts only; how many parts that
takes is read off held-out vectors of the sample. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.frames import Scratch
from tripstar.llm.vectors import matrix_of, usable_vectors

#: Distinct vectors that the parts are learned from, at most.
SAMPLE = 8192
#: Parts, and the sampled vectors that a part must have.
MOST_PARTS = 16
LEAST_IN_PART = 256
#: Neighbours of each vector in the sample's graph.
GRAPH_DEGREE = 10
#: Share of the held-out vectors' neighbours that the chosen number of parts must hold.
AIMED_RECALL = 0.94
#: Queries, and indexed vectors, that one task compares at once.
TILE = 20_000


def best_by_product(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and products of each query's `count` largest products, ties to the smaller id.

    A matrix product finds candidates. Their products are then summed one by one in the same order,
    so that equal pairs have equal results wherever they stand.
    """
    length = np.linalg.norm(vectors, axis=1).max(initial=0)
    for start in range(0, len(queries), 512):
        block = queries[start : start + 512]
        rough = block @ vectors.T
        if rough.shape[1] > count:
            limits = np.partition(rough, -count, axis=1)[:, -count]
        else:
            limits = np.full(len(block), -np.inf)
        limits = limits - 1e-12 * np.linalg.norm(block, axis=1) * length
        for query, products, limit in zip(block, rough, limits):
            near = np.flatnonzero(products >= limit)
            exact = (vectors[near] * query).sum(1)
            order = np.lexsort((ids[near], -exact))[:count]
            yield near[order], exact[order]


def balanced_parts(graph: np.ndarray, levels: int) -> np.ndarray:
    """Parts of equal size, numbered from 0, that cut few edges of a graph given as rows of neighbours.

    Every level halves each part. Numbers start at random and spread along the edges within the
    part, so that neighbours come to have like numbers; the part is then cut at its median.
    """
    size, degree = graph.shape
    a, b = np.repeat(np.arange(size), degree), graph.ravel()
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    part, draw = np.zeros(size, int), np.random.default_rng(0)
    for _ in range(levels):
        inside = part[a] == part[b]
        x, y = a[inside], b[inside]
        edges = np.bincount(x, minlength=size) + 1
        members = np.bincount(part)
        value = draw.normal(size=size)
        for _ in range(60):
            value = (value + np.bincount(x, value[y], minlength=size) / edges) / 2
            value -= (np.bincount(part, value) / members)[part]
            value /= np.sqrt(np.bincount(part, value**2) / members)[part] + 1e-300
        order = np.lexsort((value, part))
        place = np.empty(size, int)
        place[order] = np.arange(size)
        place -= (np.cumsum(members) - members)[part]
        part = part * 2 + (place >= members[part] // 2)
    return part


def fit_classifier(vectors: np.ndarray, wanted: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a softmax over the parts; `wanted` holds each vector's share of neighbours in every part."""
    x = np.hstack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones((len(vectors), 1))])
    weights = np.zeros((x.shape[1], wanted.shape[1]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = x.T @ (likelihoods(vectors, weights) - wanted) / len(x)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def likelihoods(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The classifier's probability of every part, for each vector."""
    x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = x @ weights[:-1] + weights[-1]
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def learn_parts(sample: DataFrame, count: int) -> tuple[np.ndarray, int]:
    """The classifier, and how many of the likeliest parts a query must see to find its `count` nearest."""
    rows = sample.collect()
    vectors = np.array([r["vector"] for r in rows], float)
    levels = int(np.log2(max(1, min(MOST_PARTS, len(rows) // LEAST_IN_PART))))
    if levels == 0:
        return np.zeros((vectors.shape[1] + 1 if len(rows) else 1, 1)), 1

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.arange(len(vectors))
        for batch in batches:
            own = batch.column("id").to_numpy()
            found = best_by_product(vectors[own], vectors, ids, count + 1)
            near = [places[places != i][:count].tolist() for i, (places, _) in zip(own, found)]
            yield pa.record_batch([batch.column("id"), pa.array(near, pa.list_(pa.int64()))], ["id", "near"])

    places = sample.sparkSession.range(len(rows)).repartition(8)
    found = {r["id"]: r["near"] for r in places.mapInArrow(nearest, "id long, near array<long>").collect()}
    graph = np.array([found[i] for i in range(len(rows))])
    part = balanced_parts(graph[:, :GRAPH_DEGREE], levels)
    wanted = np.stack([(part[graph] == k).mean(1) for k in range(2**levels)], axis=1)
    held_out = np.arange(len(rows)) % 4 == 0
    weights = fit_classifier(vectors[~held_out], wanted[~held_out])

    chance = likelihoods(vectors, weights)
    rank = np.argsort(np.argsort(-chance[held_out], axis=1), axis=1)
    needed = np.take_along_axis(rank, chance.argmax(1)[graph[held_out]], axis=1)
    share = np.cumsum(np.bincount(needed.ravel(), minlength=2**levels)) / needed.size
    return weights, int(np.argmax(share >= AIMED_RECALL)) + 1


def nearest_neighbours(
    table: DataFrame, is_query: Column, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the `count` nearest other rows found for each query row.

    `is_query` is a condition on the table's columns. The score is the inner product in double
    precision; of equal scores the smaller id comes first. Every usable row is indexed, and where there are
    fewer than `count` other rows, all are returned. Rows whose vector is null, empty, zero, not finite
    or of another length than most take no part. Ids are taken to be unique; an empty table
    gives no rows.
    """
    scratch = Scratch(table.sparkSession)
    element = table.schema[vector_col].dataType.elementType.simpleString()
    kind = "float" if element == "float" else "double"
    marked = table.select(table[id_col].alias("vec_id"), table[vector_col].alias("vector"), is_query.alias("is_query"))
    usable = usable_vectors(marked, "vec_id", "vector").where(F.exists("vector", lambda c: c != 0))
    rows = usable.withColumn("vector", F.col("vector").cast(f"array<{kind}>"))

    # of equal vectors, only so many can be among the nearest of anything
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    kept = rows.withColumn("copy", copy).where(F.col("copy") <= count + 1)
    classes = scratch.write(
        kept.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("class_id", F.col("ids")[0])
    )
    asked = marked.where("is_query").select("vec_id").join(rows, "vec_id")
    queries = scratch.write(asked.join(classes.select("vector", "class_id"), "vector").select("vec_id", "class_id"))
    weights, seen = learn_parts(classes.orderBy(F.xxhash64("class_id"), "class_id").limit(SAMPLE).select("vector"), count)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = likelihoods(matrix_of(batch.column("vector")).astype(float), weights).argmax(1)
            yield batch.append_column("part", pa.array(part, pa.int32()))

    index = scratch.write(classes.mapInArrow(placed, f"vector array<{kind}>, ids array<long>, class_id long, part int"))
    sizes = {r["part"]: r["count"] for r in index.groupBy("part").count().collect()}
    held = np.array([sizes.get(k, 0) for k in range(weights.shape[1])])

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(-likelihoods(matrix_of(batch.column("vector")).astype(float), weights), axis=1, kind="stable")
            # enough parts for the aimed recall, and for `count` other vectors
            enough = (np.cumsum(held[order], axis=1) <= count).sum(1) + 1
            parts = [line[: max(seen, least)].tolist() for line, least in zip(order, enough)]
            yield batch.append_column("parts", pa.array(parts, pa.list_(pa.int32())))

    # a tile compares one slice of the queries with one slice of a part
    query_classes = classes.join(queries.select("class_id").distinct(), "class_id").select("class_id", "vector")
    slices = queries.count() // TILE + 1
    blocks = F.element_at(F.array(*[F.lit(int(n) // TILE + 1) for n in held]), F.col("part") + 1)
    number = F.xxhash64("class_id")
    asking = (
        query_classes.mapInArrow(routed, f"class_id long, vector array<{kind}>, parts array<int>")
        .select("class_id", "vector", F.explode("parts").alias("part"), F.pmod(number, F.lit(slices)).alias("slice"))
        .select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    )
    answering = index.select(
        "ids", "vector", "part", F.pmod(number, blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"),
    )

    def compared(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and given.num_rows:
            vectors = matrix_of(given["vector"].combine_chunks()).astype(float)
            first = np.array([ids[0] for ids in given["ids"].to_pylist()])
            of_queries = matrix_of(asked["vector"].combine_chunks()).astype(float)
            found = list(best_by_product(of_queries, vectors, first, count + 1))
        places = np.concatenate([p for p, _ in found]) if found else np.zeros(0, int)
        scores = np.concatenate([s for _, s in found]) if found else np.zeros(0)
        owners = np.repeat(np.arange(len(found)), [len(p) for p, _ in found])
        return pa.table({
            "class_id": asked["class_id"].take(pa.array(owners)), "score": scores, "ids": given["ids"].take(pa.array(places)),
        })

    key = ["part", "block", "slice"]
    tiles = asking.groupBy(*key).cogroup(answering.groupBy(*key)).applyInArrow(compared, "class_id long, score double, ids array<long>")
    best = Window.partitionBy("class_id").orderBy(F.desc("score"), F.col("ids")[0])
    nearest = tiles.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)
    pairs = queries.withColumnRenamed("vec_id", "query_id").join(nearest, "class_id")
    pairs = pairs.select("query_id", "score", F.explode("ids").alias("vec_id")).where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th embedding among all others."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(table, table["vec_id"] % 20 == 0)

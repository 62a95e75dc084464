"""Whitened vectors: coordinates along the main directions of a table, at equal variance.

The scatter of the distinct vectors is summed in exact integers, so its characteristic polynomial is
exact as well. Tasks reduce it modulo one set of primes each. The polynomial's roots are the
variances, however close to each other, and give the directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.frames import Scratch
from tripstar.llm.polynomial import (
    ROOT_BITS,
    coefficient_bits,
    combined,
    eigenvectors,
    largest_roots,
    polynomials_modulo,
    primes_below,
)
from tripstar.llm.vectors import matrix_of, usable_vectors

#: Steps of the integer grid in one unit of an entry, and the components returned.
GRID = 64
COMPONENTS = 16

#: Up to here, doubles add integers without rounding.
EXACT = 1 << 53
PRIMES_PER_TASK = 64
WHITENED = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"


def exact_products(rows: np.ndarray) -> np.ndarray:
    """Sums of products of every two columns of an integer matrix, in Python's integers."""
    bound = len(rows) * int(np.abs(rows).max(initial=0)) ** 2
    if bound < EXACT:
        return (rows.astype(float).T @ rows).astype(np.int64).astype(object)
    return rows.astype(object).T @ rows.astype(object)


def _entries(total: np.ndarray, kind: pa.DataType, convert) -> pa.RecordBatch:
    """The upper half of a symmetric matrix, one row per entry."""
    i, j = np.triu_indices(len(total))
    values = pa.array([convert(v) for v in total[i, j]], kind)
    return pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "value"])


def _summed(entries: DataFrame, size: int, dtype: type) -> np.ndarray:
    """The sum over all tasks' matrices; as many rows as the matrix has entries reach the driver."""
    out = np.zeros((size, size), dtype)
    for r in entries.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = int(r["value"]) if dtype is object else r["value"]
    return out


def scatter(fit: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Count n, sums S and n times the sum of products less S S', all exact, of the vectors `x`."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = matrix_of(batch.column("x"))
            # a column of ones makes the sums and the count part of the products
            products = exact_products(np.hstack([np.ones((len(x), 1), np.int64), x]))
            total = products if total is None else total + products
        if total is not None:
            yield _entries(total, pa.decimal128(38, 0), int)

    all_sums = _summed(fit.mapInArrow(partial, "i int, j int, value decimal(38,0)"), size + 1, object)
    n, sums = all_sums[0, 0], all_sums[0, 1:]
    return n, sums, n * all_sums[1:, 1:] - np.outer(sums, sums)


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact polynomial of an integer matrix without negative eigenvalues, lowest power first."""
    primes = primes_below(1 << 31, coefficient_bits(matrix) // 30 + 2)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("prime").to_pylist()
            if own:
                residues = polynomials_modulo(matrix, own).tolist()
                yield pa.record_batch([pa.array(own), pa.array(residues, pa.list_(pa.int64()))], ["prime", "residues"])

    tasks = -(-len(primes) // PRIMES_PER_TASK)
    given = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    rows = given.mapInArrow(reduced, "prime long, residues array<long>").collect()
    return combined(np.array([r["residues"] for r in rows], object), [r["prime"] for r in rows])


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinates along the components of largest variance, one row per component.

    Entries count in steps of 1/64, rounded down. Means and variances are those of the distinct
    vectors, so copies don't pull them. `deviation` is the exact squared distance from the mean, in
    grid steps times n. `explained` is the component's share of all variance, and
    `identity_error` how far the whitened vectors' covariance is from the identity.

    Vectors that are null, empty, not finite or of another length than most are left out.
    Repeated rows each have their result. A direction without any variance can't be whitened
    and gives no rows, so an empty table or one distinct vector gives none at all. A deviation
    beyond the range of long fails the job.
    """
    spark = table.sparkSession
    scratch = Scratch(spark)
    # the origin of the grid cancels out of every result
    grid = F.transform("vector", lambda c: F.floor(c * GRID))
    rows = usable_vectors(table, id_col, vector_col).select("vec_id", grid.alias("x"))
    schema = WHITENED.format(rows.schema["vec_id"].dataType.simpleString())
    fit = scratch.write(rows.select("x").distinct())
    first = fit.first()
    if first is None:
        return spark.createDataFrame([], schema)

    n, sums, matrix = scatter(fit, len(first["x"]))
    roots = largest_roots(characteristic_polynomial(spark, matrix), components) if n > 1 else []
    if not roots:
        return spark.createDataFrame([], schema)
    deviations = np.array([r / (1 << ROOT_BITS) for r in roots]) ** 0.5
    # a variance is a root over n squared, and so is the square of a centred entry times n
    directions = (eigenvectors(matrix, roots) / deviations[:, None]).T
    explained = [r / (int(np.trace(matrix)) << ROOT_BITS) for r in roots]

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix_of(batch.column("x"))
        wide = int(np.abs(x).max(initial=0)) * n * 2 >= EXACT
        return (x.astype(object) if wide else x) * n - sums.astype(object if wide else np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            w = centred(batch).astype(float) @ directions
            w = np.hstack([np.ones((len(w), 1)), w])
            total = total + w.T @ w
        if not np.isscalar(total):
            yield _entries(total, pa.float64(), float)

    moments = _summed(fit.mapInArrow(spread, "i int, j int, value double"), len(roots) + 1, float) / n
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    error = float(np.abs(covariance - np.eye(len(roots))).max())

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(roots)
        for batch in batches:
            c = centred(batch)
            small = int(np.abs(c).max(initial=0)) ** 2 * c.shape[1] < 1 << 63
            squares = ((c if small else c.astype(object)) ** 2).sum(1)
            rows = len(c)
            yield pa.record_batch(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, n, np.int64)),
                    pa.array([int(s) for s in squares], pa.int64()).take(pa.array(np.repeat(np.arange(rows), count))),
                    pa.array((c.astype(float) @ directions).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * count, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(whitened, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of a data folder, whitened."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

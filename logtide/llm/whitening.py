"""Whitening of embeddings on their leading components.

Sums and centred products of all vectors are added up by the tasks, so the
driver handles one small matrix.  Its eigenvectors come from spectral
divide-and-conquer and are sent to every task, which projects its vectors.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus
from .spectral import EPS, leading_eigenvectors

COMPONENTS = 8

# Entries become whole numbers: so many steps to 1, counted from so far below 0.
STEPS = 1024
SHIFT = 100_000
# Entries from here on would not be exact as whole numbers.
_LARGEST = 2.0**42

_RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _grid(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors of a batch as whole numbers, one row each."""
    values = np.asarray(column.flatten(), dtype=np.float64).reshape(-1, dims)
    if len(values) and np.abs(values).max() >= _LARGEST:
        raise OverflowError(f"embedding entries must be below {_LARGEST:.0f}")
    return np.floor(STEPS * values).astype(np.int64) + SHIFT


def _cells(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(values.size), pa.int32()), pa.array(values.ravel())], ["cell", "value"])


def _add_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], dims: int, shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum over all batches of ``part``, an array of ``shape`` made from a batch's vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype=np.int64 if kind == "long" else np.float64)
        for batch in batches:
            total += part(_grid(batch.column("embedding"), dims))
        yield _cells(total)

    added = vectors.select("embedding").mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(shape, dtype=np.int64 if kind == "long" else np.float64)
    for row in added.collect():  # as many as ``shape`` has cells
        out.flat[row["cell"]] = row["value"]
    return out


def _square_sums(deviations: np.ndarray) -> list[int]:
    """Exact sums of squares of each row."""
    most = int(np.abs(deviations).max(initial=0))
    if most * most * deviations.shape[1] >= 1 << 63:
        deviations = deviations.astype(object)
    return (deviations * deviations).sum(axis=1).tolist()


def _project(n: int, sums: np.ndarray, scaled: np.ndarray) -> Callable:
    """Per vector: its squared deviation, and its place along each column of ``scaled``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations = n * _grid(batch.column("embedding"), len(sums)) - sums
            whitened = deviations / n @ scaled
            squares = [decimal.Decimal(x) for x in _square_sums(deviations)]
            ends = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array(squares, pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel(), pa.float64())),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    return run


def _identity_error(projected: DataFrame, scaled: int) -> float:
    """The largest entry by which the first ``scaled`` columns' covariance differs from the identity."""
    own = [F.col("whitened")[i] for i in range(scaled)]
    errors = [F.abs(F.covar_pop(own[i], own[j]) - float(i == j)) for i in range(scaled) for j in range(i + 1)]
    return projected.agg(F.array_max(F.array(*errors)).alias("error")).first()["error"] if errors else 0.0


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector on the leading components of all, each with variance 1.

    Takes rows (vec_id, embedding) and returns one row for each vector and
    each of up to ``components`` components: vec_id, component (from 1, by
    falling variance), n (vectors in all), deviation (the sum over dimensions
    of (n x - S)^2, exact, where S sums all x), whitened, explained (the
    component's share of the variance) and identity_error (the largest entry
    by which the covariance of ``whitened`` differs from the identity).  An
    entry c counts as x = floor(1024 c) + 100000.

    Vectors that are null, empty, or hold null, infinite or NaN entries are
    left out, and so are those whose length is not the most frequent one (of
    equally frequent ones, the longest).  Null ids and repeated rows are
    vectors like others.  Along a component without any variance ``whitened``
    is 0, and ``identity_error`` leaves it out.  No vectors give no rows.
    Other columns are ignored.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    usable = vectors.select("vec_id", "embedding").where(finite & (F.size("embedding") > 0))
    sizes = usable.groupBy(F.size("embedding").alias("dims")).agg(F.count(F.lit(1)).alias("n"))
    size = sizes.orderBy(F.desc("n"), F.desc("dims")).first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], _RESULT)
    dims, n = size["dims"], size["n"]
    usable = usable.where(F.size("embedding") == dims)

    sums = _add_up(usable, lambda x: x.sum(axis=0), dims, (dims,), "long")

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    covariance = _add_up(usable, products, dims, (dims, dims), "double") / n
    variances, axes = leading_eigenvectors((covariance + covariance.T) / 2, components)
    real = variances > dims * EPS * max(np.trace(covariance), 0)
    scaled = np.where(real, axes / np.sqrt(np.where(real, variances, 1)), 0)
    explained = np.where(real, variances / (np.trace(covariance) or 1), 0)

    projected = usable.mapInArrow(
        _project(n, sums, scaled), "vec_id long, deviation decimal(38,0), whitened array<double>"
    ).checkpoint()
    error = _identity_error(projected, int(real.sum()))
    shares = F.array(*[F.lit(float(x)) for x in explained])
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their eight leading components."""
    return whiten(read_corpus(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))

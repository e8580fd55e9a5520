"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation of the centred rows.

With X the centred rows, each step multiplies Xv and X'u in one pass over the
data, and X becomes a small bidiagonal matrix between two orthonormal bases.
The singular vectors of that matrix give the principal components, its
singular values their deviations.  Only vectors of one embedding's size leave
the tasks: a left vector u, one number per row, is kept as the w with u = Xw.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text_arrays import with_fields
from rivulet.session import run_folder

COMPONENTS = 4
#: Entries are whole multiples of 1 / SCALE, so that sums over all rows are exact.
SCALE = 256
#: A component is done when its error, as a share of the largest deviation, is below this.
TOLERANCE = 1e-14
BLOCK_BYTES = 4 << 20


class Whitening(NamedTuple):
    """Number and sums of the distinct vectors; components (rows), their variances, and the variance of all dimensions."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def whole_vectors(embedding: Column, scale: int = SCALE) -> Column:
    """Entries as whole numbers of 1 / ``scale``, rounded down; null if any is null or not finite, or if there are none."""
    finite = F.forall(embedding, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(finite & (F.size(embedding) > 0), F.transform(embedding, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column, all of one length."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def write_blocks(vectors: DataFrame, path: str) -> DataFrame:
    """Store ``vectors(x)``, many to a row, as 64-bit floats."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("x")).astype("<f8")
                step = max(1, BLOCK_BYTES // rows[0].nbytes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows[at:at + step].tobytes() for at in range(0, len(rows), step)], pa.binary())], ["rows"])

    vectors.mapInArrow(pack, "rows binary").write.option("compression", "zstd").parquet(path)
    return vectors.sparkSession.read.schema("rows binary").parquet(path)


def _summed(blocks: DataFrame, size: int, of_rows) -> np.ndarray:
    """The sum over all blocks of the vector that ``of_rows`` makes of a block's rows; tasks send one vector each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column("rows"):
                total = total + of_rows(np.frombuffer(block.as_buffer(), "<f8").reshape(-1, size))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total)], ["place", "part"])

    rows = blocks.mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).collect()
    return np.array([row["part"] for row in sorted(rows)])


def bidiagonalise(product, size: int, total: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` first right singular vectors (rows) and squared singular values of X, largest first.

    ``product(w)`` is X'(Xw) for the centred rows X, and ``total`` the sum of
    their squares.  Both bases are orthogonalised against all earlier vectors.
    Steps end when the wanted vectors are exact to ``TOLERANCE`` and what
    ``total`` leaves for directions not seen yet is less than the last of them,
    or when there are as many steps as dimensions.
    """
    draw = np.random.default_rng(5)
    rights, lefts, images, diagonal, above = np.zeros((0, size)), [], [], [], []
    small = np.sqrt(total) * TOLERANCE

    def across(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - rights.T @ (rights @ vector)
        return vector

    step, length = draw.standard_normal(size), 0.0
    while True:
        right = across(step / np.linalg.norm(step))
        right /= np.linalg.norm(right)
        rights = np.vstack([rights, right])
        left = right - length * lefts[-1] if lefts else right
        image = product(left)
        for other, its_image in zip(lefts, images):
            share = other @ image
            left, image = left - share * other, image - share * its_image
        alpha = np.sqrt(max(left @ image, 0.0))
        if alpha <= small:
            alpha, left, image = 0.0, np.zeros(size), np.zeros(size)
        else:
            left, image = left / alpha, image / alpha
        lefts.append(left)
        images.append(image)
        diagonal.append(alpha)
        step = across(image - alpha * right)
        length = float(np.linalg.norm(step))
        ours, deviations, theirs = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        done = (length * np.abs(ours[-1, :wanted]) <= small).all() and len(deviations) >= wanted
        if len(rights) == size or (done and total - (deviations ** 2).sum() < deviations[wanted - 1] ** 2):
            return (theirs @ rights)[:wanted], deviations[:wanted] ** 2
        if length <= small:  # All that the start vector reaches is found; go on in a new direction.
            step, length = across(draw.standard_normal(size)), 0.0
        above.append(length)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors in ``vectors(x)``, whole numbers of one length; null rows are ignored.

    Directions without variance are no components, so there may be fewer than
    asked for.  Without any vector the result is None.
    """
    folder = run_folder(vectors.sparkSession, "whitening")
    known = vectors.where("x is not null").select("x")
    first = known.first()
    if first is None:
        return None
    size = len(first["x"])
    blocks = write_blocks(known.distinct(), f"{folder}/blocks")
    moments = _summed(blocks, size, lambda rows: np.concatenate([[len(rows)], rows.sum(0)]))
    n, sums = int(moments[0]), moments[1:]
    mean = sums / n

    def product(w: np.ndarray) -> np.ndarray:
        def both(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return (centred @ w) @ centred
        return _summed(blocks, size, both)

    total = float(_summed(blocks, size, lambda rows: np.array([((rows - mean) ** 2).sum()]))[0])
    axes, squares = np.zeros((0, size)), np.zeros(0)
    if total:
        axes, squares = bidiagonalise(product, size, total, min(components, size))
        axes, squares = axes[squares > total * 1e-12], squares[squares > total * 1e-12]
    variances = squares / n
    scaled = axes / np.sqrt(variances)[:, None]

    def spread(rows: np.ndarray) -> np.ndarray:
        white = (rows - mean) @ scaled.T
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    error = 0.0
    if len(axes):
        measured = _summed(blocks, size, spread) / n
        centre, products = measured[:len(axes)], measured[len(axes):].reshape(len(axes), -1)
        error = float(np.abs(products - np.outer(centre, centre) - np.eye(len(axes))).max())
    return Whitening(n, sums.astype(np.int64), axes, variances, total / n, error)


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``, one number per component, and ``deviation``, the squared distance from the mean times ``n`` squared.

    ``rows`` has whole vectors ``x``, none null.  ``deviation`` is exact, and
    null where it does not fit 64 bits.
    """
    n, sums, scaled = model.n, model.sums, model.components / np.sqrt(model.variances)[:, None]
    kept = rows.drop("whitened", "deviation")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            centred = x - sums / n
            white = centred @ scaled.T
            # Whole numbers wrap around, which leaves a sum right if it fits.
            apart = x * n - sums
            fits = (centred ** 2).sum(1) * float(n) ** 2 < 2.0 ** 63
            lists = pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), white.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array((apart * apart).sum(1), mask=~fits)],
                                             [*batch.schema.names, "whitened", "deviation"])

    return kept.mapInArrow(run, with_fields(kept, whitened="array<double>", deviation="long"))


def whitened_embeddings(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding",
                        components: int = COMPONENTS) -> DataFrame:
    """One row per embedding and component: its whitened value, and how much of all variance the component explains.

    Rows whose vector is null, empty, or holds null or non-finite entries are
    left out, and so are vectors of another length than most (the longest of
    equally frequent lengths counts).  Equal vectors count once in the fit, but
    every row is returned.  If all vectors are equal there is no component and no row.
    """
    schema = f"{key} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = embeddings.select(F.col(key).cast("long").alias(key), whole_vectors(F.col(vector)).alias("x")).where("x is not null")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("x") == (lengths["size"] if lengths else 0))
    model = fit(rows, components)
    if model is None or not len(model.components):
        return embeddings.sparkSession.createDataFrame([], schema)
    explained = F.array(*[F.lit(float(variance / model.total_variance)) for variance in model.variances])
    each = whiten(rows, model).select(key, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(key, (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def document_embeddings_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``embeddings`` in the space of their first four components."""
    return whitened_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

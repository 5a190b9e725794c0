"""Whitening of embeddings: uncorrelated components of equal spread.

Golub-Kahan-Lanczos bidiagonalisation finds the components of the centred rows X
without a covariance matrix.  It alternates Xv and Xᵀu: each step turns one direction v
into a left vector u and that into the next direction, until X = U B Vᵀ with a small
upper bidiagonal B, whose SVD gives components and deviations.  Rounding would bend the
vectors towards earlier ones, so each is made orthogonal to all of them again.

Left vectors are as long as the table, so they are never stored.  Each is Xw for a short
w, and a task multiplies its rows by w and their result by the rows again in one pass.

Entries are rounded down to a grid of 1/64, which makes sums and distances exact, and
every distinct vector counts once, so copies do not bend the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.session import run_dir, write_stage
from moodlake.sources.tables import read_table

COMPONENTS = 16
GRID = 64             # steps per unit
ORIGIN = 1_000_000    # keeps grid values of ordinary vectors positive
NOTHING = 1e-7        # deviations below this share of the largest are rounding errors
LARGEST = 2.0 ** 63


@dataclass
class Whitening:
    """Components of ``count`` distinct vectors: unit ``directions`` as rows, by falling
    ``variances``, with each one's share ``explained`` of the total variance."""

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0  # largest error of the whitened vectors' covariance

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their exact mean."""
        whole, rest = np.array([divmod(s, self.count) for s in self.sums], np.int64).reshape(-1, 2).T
        return (vectors - whole) - rest / self.count

    def scaled(self) -> np.ndarray:
        """Columns that turn centred vectors into whitened ones."""
        return self.directions.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distance of ``count`` times each vector from the sum of all: exact, or
        None where no long holds it."""
        whole, rest = np.array([divmod(s, self.count) for s in self.sums], np.int64).reshape(-1, 2).T
        about = ((self.count * self.centred(vectors)) ** 2).sum(axis=1)
        apart = (vectors - whole) * self.count - rest
        return [int(d) if a < 0.999 * LARGEST else None for a, d in zip(about, (apart * apart).sum(axis=1))]


def on_grid(vector: str) -> Column:
    """Entries as whole steps of the grid; NULL for NULL, empty and incomplete vectors
    and those with entries that are not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * GRID) + ORIGIN)
    return F.when(finite & (F.size(vector) > 0), steps)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over the vectors of all blocks, added up in each task first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch["vectors"]:
                total = total + part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    kind = "long" if part(np.zeros((1, width), np.int64)).dtype.kind == "i" else "double"
    rows = (blocks.mapInArrow(add, f"place long, value {kind}")
            .groupBy("place").agg(F.sum("value").alias("value")).collect())
    return np.array([r.value for r in sorted(rows)])


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int, steps: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """(B, V) of at most ``steps`` steps, V with its vectors as rows.

    ``product(w)`` gives Xᵀ(Xw), followed by the squared length of Xw.
    """
    chance = np.random.default_rng(0)
    right, left, back = (np.zeros((0, width)) for _ in range(3))  # v, w and Xᵀu of each step
    small, beta, largest = np.zeros((steps, steps + 1)), 0.0, 0.0
    following = chance.normal(size=width)
    for step in range(steps):
        if beta == 0.0:  # the first step, or no direction is left that earlier ones lead to
            following = chance.normal(size=width)
        for _ in range(2):
            following = following - right.T @ (right @ following)
        v = following / np.linalg.norm(following)
        right = np.vstack([right, v])
        w = v - beta * left[-1] if step else v
        *through, length = product(w)
        through, length = np.array(through), float(length)
        for _ in range(2):
            overlap = left @ through
            w, through, length = w - overlap @ left, through - overlap @ back, length - overlap @ overlap
        alpha = np.sqrt(max(length, 0.0))
        largest = max(largest, alpha)
        if alpha <= NOTHING * largest:
            alpha, w, through = 0.0, np.zeros(width), np.zeros(width)
        else:
            w, through = w / alpha, through / alpha
        left, back = np.vstack([left, w]), np.vstack([back, through])
        following = through - alpha * v
        following = following - right.T @ (right @ following)
        beta = float(np.linalg.norm(following))
        if beta <= NOTHING * largest:
            beta = 0.0
        small[step, step:step + 2] = alpha, beta
    return small[:, :steps], right


def fit(vectors: DataFrame, components: int = COMPONENTS, steps: int | None = None) -> Whitening | None:
    """Components of the distinct ``x`` (arrays of longs, all of one length) in ``vectors``.

    By default there are as many ``steps`` as dimensions, which is exact; fewer serve
    very wide vectors, whose leading components settle long before.  Directions without
    deviation are no components.  None for an empty table.
    """
    first = vectors.select(F.size("x").alias("width")).first()
    if first is None:
        return None
    width = first.width

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"vectors": [_matrix(batch["x"], width).tobytes()]})

    blocks = write_stage(vectors.select("x").distinct().mapInArrow(pack, "vectors binary"),
                         run_dir(vectors.sparkSession, "whitening"))
    count, *sums = map(int, _sums(blocks, width, lambda x: np.array([len(x), *x.sum(axis=0)])))
    found = Whitening(count, sums, np.zeros((0, width)), np.zeros(0), np.zeros(0))
    centred = found.centred

    def product(w: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = centred(x)
            u = rows @ w
            return np.append(u @ rows, u @ u)
        return _sums(blocks, width, part)

    small, right = bidiagonalise(product, width, min(width, steps or width))
    _, deviations, turns = np.linalg.svd(small)
    kept = (deviations > NOTHING * max(deviations[0], 1e-300))[:components]
    total = _sums(blocks, width, lambda x: np.array([(centred(x) ** 2).sum()]))[0] / count
    found.directions = (turns @ right)[:components][kept]
    found.variances = deviations[:components][kept] ** 2 / count
    found.explained = found.variances / max(total, 1e-300)
    if kept.any():
        scaled = found.scaled()

        def spread(x: np.ndarray) -> np.ndarray:
            white = centred(x) @ scaled
            return (white.T @ white).ravel()

        size = len(found.variances)
        covariance = _sums(blocks, width, spread).reshape(size, size) / count
        found.identity_error = float(np.abs(covariance - np.eye(size)).max())
    return found


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``deviation`` and ``whitened``, an array of one value per component,
    in place of ``x``.  Other columns of these names are replaced."""
    kept = [f for f in vectors.schema if f.name not in ("x", "deviation", "whitened")]
    width = len(model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], width)
            white = model.centred(x) @ model.scaled()
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), pa.array(model.deviations(x), pa.int64()),
                 pa.array(list(white), pa.list_(pa.float64()))], [*(f.name for f in kept), "deviation", "whitened"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return vectors.select(*(f.name for f in kept), "x").mapInArrow(
        project, f"{schema}deviation long, whitened array<double>")


def whiten_embeddings(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """One row per vector and component, from the largest on, numbered from 1.

    NULL, empty and incomplete vectors and those with entries that are not finite are
    left out, and so are those of another length than most.
    """
    vectors = rows.select(key, on_grid(vector).alias("x")).where("x IS NOT NULL")
    lengths = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is not None:
        vectors = vectors.where(F.size("x") == lengths.width)
    model = fit(vectors)
    if model is None:
        model = Whitening(1, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (whiten(vectors, model)
            .select(key, "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(key, (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``embeddings`` table, whitened."""
    return whiten_embeddings(read_table(spark, root, "embeddings"), "vec_id", "embedding")

"""Triangular factors of tables of numbers: what least squares needs of the rows, found in one pass.

Every task reduces its rows to the triangular factor of a QR decomposition, and
stacked factors reduce to the factor of all their rows. Unlike a matrix of cross
products, a factor doesn't square the numbers, so it still tells features apart
that differ by a part in a billion. Its size is set by the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A column counts as dependent if the part that others don't explain is below this share of its own variation.
TOLERANCE = 1e-9
# Numbers decomposed at once, and tasks that stack the factors of all others.
BLOCK_NUMBERS, STACKS = 1 << 22, 16

_PARTS = "fold int, rows bigint, low array<double>, high array<double>, r array<double>"


@dataclass
class Factor:
    """A table of ``rows`` rows with a column of ones and further columns, as the triangular matrix ``r``.

    r'r holds the cross products of the ones and the columns less their ``shift``.
    """

    rows: int
    low: np.ndarray
    high: np.ndarray
    r: np.ndarray
    shift: np.ndarray

    @property
    def constant(self) -> np.ndarray:
        """Which columns hold a single value."""
        return self.low >= self.high

    def __add__(self, other: Factor) -> Factor:
        """The factor of both tables' rows."""
        low, high = np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        return Factor(self.rows + other.rows, low, high, np.linalg.qr(np.vstack([self.r, other.r]), mode="r"), self.shift)


def _reduced(held: dict, fold: int, rows: int, low: np.ndarray, high: np.ndarray, block: np.ndarray) -> None:
    if fold in held:
        n, a, b, r = held[fold]
        rows, low, high, block = n + rows, np.minimum(a, low), np.maximum(b, high), np.vstack([r, block])
    held[fold] = rows, low, high, np.linalg.qr(block, mode="r")


def _written(held: dict) -> pa.RecordBatch:
    folds, parts = list(held), list(zip(*held.values())) or [(), (), (), ()]
    numbers = [pa.array([x.ravel() for x in column], pa.list_(pa.float64())) for column in parts[1:]]
    return pa.RecordBatch.from_arrays([pa.array(folds, pa.int32()), pa.array(parts[0], pa.int64()), *numbers], ["fold", "rows", "low", "high", "r"])


def _table(columns: Sequence[np.ndarray], dummies: Sequence[int | None]) -> np.ndarray:
    """A column of ones and the ``columns``; one with a number of dummies holds the place, from 1, of the dummy that is one."""
    table, at = np.zeros((len(columns[0]), 1 + sum(1 if n is None else n for n in dummies))), 1
    table[:, 0] = 1
    for column, n in zip(columns, dummies):
        if n is None:
            table[:, at] = column
        else:
            rows = np.flatnonzero(column > 0)
            table[rows, at - 1 + column[rows].astype(np.int64)] = 1
        at += 1 if n is None else n
    return table


def _factor_rows(shift: np.ndarray, dummies: Sequence[int | None]):
    def factor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            folds = batch.column(0).to_numpy(zero_copy_only=False)
            table = _table([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], dummies) - shift
            step = max(len(shift), BLOCK_NUMBERS // len(shift))
            for fold in np.unique(folds):
                own = table[folds == fold]
                for at in range(0, len(own), step):
                    block = own[at : at + step]
                    _reduced(held, int(fold), len(block), block.min(axis=0), block.max(axis=0), block)
        yield _written(held)

    return factor_rows


def _stacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict = {}
    for batch in batches:
        for row in batch.to_pylist():
            low = np.array(row["low"])
            _reduced(held, row["fold"], row["rows"], low, np.array(row["high"]), np.array(row["r"]).reshape(-1, len(low)))
    yield _written(held)


def factors(df: DataFrame, columns: Sequence[str], fold: str | None = None, dummies: Mapping[str, int] | None = None) -> dict[int, Factor]:
    """The factor of the numeric ``columns`` for every value of the column ``fold``; a single one, 0, without it.

    A column in ``dummies`` stands for that many dummies: it holds the place, from
    1, of the one that is one, or 0. So a row stays short however many levels
    there are. No column may hold a NULL. An empty table has no factor. At most
    ``STACKS`` small matrices per fold reach the driver.
    """
    dummies = [(dummies or {}).get(c) for c in columns]
    numbers = df.select((F.col(fold) if fold else F.lit(0)).cast("int"), *(F.col(c).cast("double") for c in columns))
    first = numbers.first()
    if first is None:
        return {}
    # Measured from a row of the table, large numbers that vary little lose no digits.
    shift = _table([np.array([v]) for v in first[1:]], dummies)[0]
    shift[0] = 0
    parts = numbers.mapInArrow(_factor_rows(shift, dummies), _PARTS).withColumn("stack", F.spark_partition_id() % STACKS)
    parts = parts.repartition(STACKS, "stack").drop("stack").mapInArrow(_stacked, _PARTS)
    held: dict = {}
    for row in parts.collect():
        low = np.array(row["low"])
        _reduced(held, row["fold"], row["rows"], low, np.array(row["high"]), np.array(row["r"]).reshape(-1, len(low)))
    return {k: Factor(*found, shift) for k, found in held.items()}


def independent_columns(factor: Factor, columns: int, tolerance: float = TOLERANCE, lengths: np.ndarray | None = None) -> tuple[list[int], np.ndarray]:
    """Which of the first ``columns`` columns aren't linear combinations of kept earlier ones, and an orthonormal basis of them.

    The ones come first and are always kept; constant columns never are.
    ``lengths`` replaces the columns' own variation as what a share is taken of.
    """
    basis = np.zeros((len(factor.r), min(factor.r.shape)))
    basis[:, 0] = factor.r[:, 0] / np.linalg.norm(factor.r[:, 0])
    kept = [0]
    for j in range(1, columns):
        if factor.constant[j] or len(kept) == basis.shape[1]:
            continue
        rest = factor.r[:, j] - basis[:, 0] * (basis[:, 0] @ factor.r[:, j])
        own = np.linalg.norm(rest) if lengths is None else lengths[j]
        for _ in range(2):  # the second time removes what rounding left
            rest = rest - basis[:, : len(kept)] @ (basis[:, : len(kept)].T @ rest)
        if np.linalg.norm(rest) > tolerance * own:
            basis[:, len(kept)] = rest / np.linalg.norm(rest)
            kept.append(j)
    return kept, basis[:, : len(kept)]

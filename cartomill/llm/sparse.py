"""Compressed sparse row (CSR) matrices and row-wise multiplication (Gustavson 1978)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cartomill.llm.corpus import slice_by_size, run_starts

# Products are computed in row bands of about this many terms, so each band fits in the CPU cache.
BAND_TERMS = 1 << 15


class CooMatrix(NamedTuple):
    """The nonzero entries of a matrix in coordinate (COO) format, sorted by row and column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class CsrMatrix:
    """A CSR matrix. Row i is the slice ``starts[i]:starts[i + 1]`` of ``columns`` and ``values``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> CsrMatrix:
        """Build an incidence matrix where row i has ones in the next ``lengths[i]`` columns."""
        starts = _lengths_to_offsets(lengths)
        n_columns = int(starts[-1])
        return cls(
            starts, np.arange(n_columns), np.ones(n_columns, np.int32), n_columns
        )

    def entry_rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> CsrMatrix:
        """Return the transpose of this matrix."""
        order = np.argsort(self.columns, kind="stable")
        starts = _lengths_to_offsets(
            np.bincount(self.columns, minlength=self.n_columns)
        )
        return CsrMatrix(
            starts, self.entry_rows()[order], self.values[order], len(self.starts) - 1
        )


def multiply_in_bands(left: CsrMatrix, right: CsrMatrix) -> Iterator[CooMatrix]:
    """Yield the product of two matrices, one band of rows at a time.

    Each entry (i, k) of ``left`` scales row k of ``right``, and the scaled rows are summed into
    output row i. The cost depends on the number of terms, not on the matrix dimensions.
    """
    rows = left.entry_rows()
    n_terms = np.diff(right.starts)[left.columns]
    term_offsets = _lengths_to_offsets(n_terms)
    for band in slice_by_size(np.diff(term_offsets[left.starts]), BAND_TERMS):
        start = left.starts[band.start]
        end = left.starts[band.stop]
        left_idx = np.repeat(np.arange(start, end), n_terms[start:end])
        offset_in_row = (
            np.arange(term_offsets[start], term_offsets[end]) - term_offsets[left_idx]
        )
        right_idx = right.starts[left.columns[left_idx]] + offset_in_row

        flat_idx = rows[left_idx] * right.n_columns + right.columns[right_idx]
        order = np.argsort(flat_idx, kind="stable")
        left_idx = left_idx[order]
        right_idx = right_idx[order]
        starts = run_starts(flat_idx[order])
        sums = np.add.reduceat(left.values[left_idx] * right.values[right_idx], starts)
        yield CooMatrix(rows[left_idx[starts]], right.columns[right_idx[starts]], sums)


def multiply(left: CsrMatrix, right: CsrMatrix) -> CooMatrix:
    """Return the full product of two matrices. Use only when the result is known to be sparse."""
    empty = CooMatrix(*np.empty((3, 0), np.int64))
    return CooMatrix(
        *map(np.concatenate, zip(empty, *multiply_in_bands(left, right), strict=True))
    )


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])

"""A kernel that joins sparse matrix entries to vectors by key and sums the resulting terms per row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations_with_replacement

import numpy as np

from tastemill.kernels.product import Columns, Tile

# Maps the entry values and the components of their vectors to one array of terms per total.
Terms = Callable[[np.ndarray, list[np.ndarray]], Iterable[np.ndarray]]


def row_totals(tile: Tile, terms: Terms, n_axes: int) -> Iterator[Columns]:
    """Yield totals for each row that matches a vector, or per consecutive run of ``owner`` if that column exists."""
    for start, stop in tile.runs():
        left, right = tile.partners(
            np.arange(tile.row_starts[start], tile.row_starts[stop])
        )
        if len(left):
            owners = tile.left.get("owner", tile.left["id"])[left]
            offsets = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            summands = terms(
                tile.left["value"][left],
                [tile.right[f"axis_{axis}"][right] for axis in range(n_axes)],
            )
            totals = {
                f"total_{index}": np.add.reduceat(term, offsets)
                for index, term in enumerate(summands)
            }
            yield {
                "id": owners[offsets],
                "n_terms": np.diff(offsets, append=len(left)),
                **totals,
            }


def scaled(weights: np.ndarray, axes: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Scale each axis by ``weights`` to produce the terms of a matrix product."""
    return (weights * axis for axis in axes)


def normal_equation_terms(
    ratings: np.ndarray, axes: list[np.ndarray], centred: bool
) -> Iterator[np.ndarray]:
    """Yield the normal equation terms for ``operators.fold_in``. The first axis is the other side's mean or bias."""
    target = ratings - axes[0]
    for first, second in combinations_with_replacement(
        [*axes[1:], target, np.ones(len(target))], 2
    ):
        yield first * second
    yield target if centred else ratings

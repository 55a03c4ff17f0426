"""NumPy helpers that run inside tasks, on the rate matrix of one run.

A matrix has one row per quoted pair. Codes are numbered, and ``base`` and ``target`` hold each
row's two numbers.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# These functions travel with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_CELLS_PER_BATCH = 1 << 22


def encode_currency_codes(
    matrix: pa.Table, first: Sequence[str] = ()
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct codes, starting with ``first``, and then ``base`` and ``target``."""
    bases = matrix["base_currency"]
    targets = matrix["target_currency"]
    mentions = pa.concat_arrays(
        [pa.array(first, bases.type), *bases.chunks, *targets.chunks]
    )
    numbered = mentions.dictionary_encode()
    base, target = numbered.indices.to_numpy()[len(first) :].reshape(2, -1)
    return numbered.dictionary, base, target


def median_cross_rates(
    base: np.ndarray, target: np.ndarray, rate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each quote, the median and the number of its rates through a third code."""
    size = max(base.max(), target.max()) + 1
    between = np.intersect1d(base, target)
    # Codes that cannot stand between two others share a last column, which is left empty.
    column = np.full(size, len(between))
    column[between] = np.arange(len(between))
    first_leg, second_leg = np.full((2, size, len(between) + 1), np.nan)
    first_leg[base, column[target]] = second_leg[target, column[base]] = rate
    first_leg[:, -1] = np.nan

    medians = np.empty(len(rate))
    counts = np.empty(len(rate), dtype=np.int64)
    chunks = 1 + len(rate) * len(between) // _MAX_CELLS_PER_BATCH
    for rows in np.array_split(np.arange(len(rate)), chunks):
        crosses = np.sort(first_leg[base[rows]] * second_leg[target[rows]], axis=1)
        counts[rows] = found = np.isfinite(crosses).sum(axis=1)
        middle = np.column_stack([(found - 1) // 2, found // 2])
        medians[rows] = np.take_along_axis(crosses, middle, axis=1).mean(axis=1)
    return medians, counts


def is_connected_to_first(base: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each code, whether a chain of quotes in either direction leads to code 0."""
    linked = np.arange(max(base.max(), target.max()) + 1) == 0
    while (crossing := linked[base] != linked[target]).any():
        linked[base[crossing]] = linked[target[crossing]] = True
    return linked


def fit_differences(
    base: np.ndarray, target: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """The ``x`` with ``x[0] = 0`` for which ``x[base] - x[target]`` comes closest to ``gaps``.

    Preconditioned conjugate gradients on the graph's Laplacian, in memory linear in the quotes.
    """
    degree = np.bincount(np.concatenate([base, target]))
    size = len(degree)
    scale = 1.0 / np.maximum(degree, 1)

    def net_flow(flows: np.ndarray) -> np.ndarray:
        net = np.bincount(base, flows, size) - np.bincount(target, flows, size)
        net[0] = 0.0
        return net

    x, residual = np.zeros(size), net_flow(gaps)
    direction = scale * residual
    error = residual @ direction
    for _ in range(10 * size):
        if error < 1e-28:
            break
        response = net_flow(direction[base] - direction[target])
        step = error / (direction @ response)
        x += step * direction
        residual -= step * response
        error, previous = residual @ (scale * residual), error
        direction = scale * residual + error / previous * direction
    if error > 1e-18:
        raise ArithmeticError(f"the fit of {size} currencies did not converge")
    return x

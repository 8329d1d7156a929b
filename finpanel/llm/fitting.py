"""Training utilities shared by the small models: bounded row sampling and an Adam optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(df: DataFrame, hash_cols: Sequence[str], limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``hash_cols``, so the result is independent of partitioning.

    A pre-filter keeps about twice the limit, so the final top-k stays small regardless of the number of tasks.
    """
    row_hash = pmod(xxhash64(*hash_cols), lit(1 << 62))
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.filter(row_hash <= int(fraction * (1 << 62))).orderBy(row_hash).limit(limit)
    )


def minimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam, decaying the learning rate linearly from ``rate`` to zero."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, num_steps + 1):
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradient_fn(), moments, strict=True
        ):
            first_moment += 0.1 / (1 - 0.9**step) * (gradient - first_moment)
            second_moment += (
                0.02 / (1 - 0.98**step) * (gradient * gradient - second_moment)
            )
            param -= (
                rate
                * (1 - (step - 1) / num_steps)
                * first_moment
                / (np.sqrt(second_moment) + 1e-12)
            )

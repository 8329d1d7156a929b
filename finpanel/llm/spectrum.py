"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing (Parlett, 1980).

By Sylvester's law of inertia, the number of positive pivots in the LDLᵀ factorisation of ``covariance - shift * I``
equals the number of eigenvalues above the shift. Bisection on that count isolates each eigenvalue, Rayleigh quotient
iteration converges to it cubically, and two final counts verify that it has the expected rank.
"""

from __future__ import annotations

import math
from contextlib import suppress
from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_ITERATIONS = 200


class Inertia(NamedTuple):
    """The tridiagonal form of a symmetric matrix, for which LDLᵀ is stable and takes linear time."""

    diagonal: list[float]
    below: list[float]

    @classmethod
    def of(cls, matrix: np.ndarray) -> Inertia:
        """Tridiagonalise ``matrix`` with Householder reflections, which preserve the inertia at every shift."""
        submatrix = matrix.copy()
        diagonal = []
        subdiagonal = [0.0]
        while len(submatrix) > 1:
            diagonal.append(float(submatrix[0, 0]))
            reflector = submatrix[1:, 0]
            submatrix = submatrix[1:, 1:]
            subdiagonal.append(float(np.linalg.norm(reflector)))
            if subdiagonal[-1] > _EPSILON**2:
                reflector[0] += math.copysign(subdiagonal[-1], reflector[0])
                reflector /= np.linalg.norm(reflector)
                matvec = submatrix @ reflector
                update_vectors = np.stack(
                    [reflector, 2 * (matvec - (reflector @ matvec) * reflector)]
                )
                submatrix -= update_vectors.T @ update_vectors[::-1].copy()
        return cls([*diagonal, float(submatrix[0, 0])], subdiagonal)

    def above(self, shift: float) -> int:
        """Count the eigenvalues greater than ``shift``, i.e. the positive pivots of the shifted matrix."""
        count, pivot = 0, 1.0
        for diag, subdiag in zip(self.diagonal, self.below):
            pivot = (diag - shift - subdiag * subdiag / pivot) or -(_EPSILON**2)
            count += pivot > 0
        return count


class _EigenvalueInterval(NamedTuple):
    """An interval containing the eigenvalues ranked ``first`` to ``last``, where rank 1 is the largest."""

    low: float
    high: float
    first: int
    last: int

    @property
    def centre(self) -> float:
        return (self.low + self.high) / 2

    def halved(self, inertia: Inertia, rank: int) -> _EigenvalueInterval:
        """Bisect the interval and return the half containing the eigenvalue of the given rank."""
        count = inertia.above(self.centre)
        if count >= rank:
            return self._replace(low=self.centre, last=count)
        return self._replace(high=self.centre, first=count + 1)


def leading_eigenpairs(
    covariance: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_pairs`` eigenvalues in descending order, and their unit eigenvectors as rows.

    Numerically zero eigenvalues are omitted. Repeated eigenvalues get orthogonal eigenvectors. The
    largest-magnitude entry of each eigenvector is positive.
    """
    dim = len(covariance)
    trace = float(np.trace(covariance))
    eigenvalues, eigenvectors = [], np.empty((0, dim))
    if trace > 0:
        scaled = covariance / trace
        tolerance = 8 * math.sqrt(dim) * _EPSILON
        inertia = Inertia.of(scaled)
        for rank in range(1, min(max_pairs, inertia.above(4 * tolerance)) + 1):
            interval = _EigenvalueInterval(-1.0, 2.0, 1, dim)
            while (
                interval.first < interval.last
                and interval.high - interval.low > tolerance
            ):
                interval = interval.halved(inertia, rank)
            # Each vector is orthogonalised against the previous ones, so it inherits their rounding errors.
            value, vector = _rayleigh_quotient_iteration(
                scaled, inertia, interval, eigenvectors, rank * tolerance
            )
            eigenvalues.append(trace * value)
            eigenvectors = np.vstack(
                [eigenvectors, vector * np.sign(vector[np.abs(vector).argmax()])]
            )
    return np.minimum.accumulate(np.array(eigenvalues)), eigenvectors


def _rayleigh_quotient_iteration(
    matrix: np.ndarray,
    inertia: Inertia,
    interval: _EigenvalueInterval,
    prev_vectors: np.ndarray,
    tolerance: float,
) -> tuple[float, np.ndarray]:
    """Find the next eigenpair after ``prev_vectors`` by Rayleigh quotient iteration.

    A quotient outside the interval would converge to a different eigenvalue, so the shift falls back to the midpoint
    of the bisected interval. Iteration continues while the residual decreases, leaving only rounding error.
    """
    rank = len(prev_vectors) + 1
    vector = np.random.default_rng(rank).normal(size=len(matrix))
    shift = interval.centre
    residual = math.inf
    for _ in range(_MAX_ITERATIONS):
        vector = _solve_shifted(matrix, shift, vector)
        for _ in range(2):
            vector -= prev_vectors.T @ (prev_vectors @ vector)
            vector /= np.linalg.norm(vector)
        matvec = matrix @ vector
        quotient = float(vector @ matvec)
        prev_residual = residual
        residual = float(np.linalg.norm(matvec - quotient * vector))
        is_improving = residual < prev_residual / 2
        if residual <= tolerance and not is_improving:
            if (
                inertia.above(quotient + 2 * tolerance)
                < rank
                <= inertia.above(quotient - 2 * tolerance)
            ):
                return quotient, vector
        if (
            is_improving
            and interval.low - tolerance <= quotient <= interval.high + tolerance
        ):
            shift = quotient
        else:
            interval = interval.halved(inertia, rank)
            shift = interval.centre
    raise ArithmeticError(f"Eigenvalue {rank} could not be certified")


def _solve_shifted(matrix: np.ndarray, shift: float, vector: np.ndarray) -> np.ndarray:
    """Solve ``(matrix - shift * I) x = vector``, perturbing the shift slightly if it is exactly an eigenvalue."""
    while True:
        with suppress(np.linalg.LinAlgError):
            return np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        shift += 2 * _EPSILON

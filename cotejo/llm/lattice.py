"""Locality-sensitive hashing on the E8 lattice (Jégou et al., 2008), with multi-probing."""

from dataclasses import dataclass, replace
from itertools import product
from math import ceil, log, sqrt

import numpy as np

_DIMENSIONS = 8
# Per-coordinate standard deviation between two vectors at the threshold, in lattice units.
_SPREAD = 0.1
_MAX_COSINE = 1 - 1e-9
_TRIAL_PAIRS = 4000


def _find_nearest_d8(points: np.ndarray) -> np.ndarray:
    """Return the nearest D8 points (integer coordinates with an even sum).

    If the rounded sum is odd, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.abs(error).argmax(-1)[..., None] == np.arange(_DIMENSIONS)
    parity = rounded.sum(-1, keepdims=True) % 2
    return rounded + is_max_error * parity * np.where(error < 0, -1, 1)


def find_nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest points of E8, the union of D8 and D8 shifted by 0.5 on every axis."""
    integer = _find_nearest_d8(points)
    half_integer = _find_nearest_d8(points - 0.5) + 0.5
    use_integer = np.square(points - integer).sum(-1) <= np.square(
        points - half_integer
    ).sum(-1)
    return np.where(use_integer[..., None], integer, half_integer)


def build_e8_neighbours() -> np.ndarray:
    """Return the 240 shortest E8 vectors, the offsets from a cell to its face-adjacent cells."""
    offsets = np.array(
        [
            *product((-1, 0, 1), repeat=_DIMENSIONS),
            *product((-0.5, 0.5), repeat=_DIMENSIONS),
        ]
    )
    return offsets[(np.square(offsets).sum(1) == 2) & (offsets.sum(1) % 2 == 0)]


_NEIGHBOURS = build_e8_neighbours()


@dataclass(frozen=True)
class LatticeHash:
    """LSH with ``tables`` hash tables, each projecting a unit vector into ``lattices`` E8 lattices.

    Each table assigns a vector to ``probes`` cells: its own and the nearest neighbouring ones.
    """

    threshold: float
    tables: int
    lattices: int
    probes: int = 4
    seed: int = 0

    @classmethod
    def sized(
        cls,
        threshold: float,
        recall: float,
        n_vectors: int,
        unrelated: float = 0,
        seed: int = 0,
    ) -> "LatticeHash":
        """Choose lattice and table counts to separate unrelated pairs and reach ``recall``.

        ``unrelated`` is the typical cosine similarity of non-duplicates. With Gaussian projections,
        a pair's collision probability depends only on its angle, so an estimate from simulated
        pairs holds for any data.
        """
        unrelated_spread = _SPREAD * sqrt(
            (1 - unrelated) / (1 - min(threshold, _MAX_COSINE))
        )
        false_positive_rate = cls(threshold, 1, 1, 1, seed)._meeting_rate(
            unrelated_spread
        )
        lattices = max(
            2, ceil(log(max(n_vectors, 1) * cls.probes**2) / -log(false_positive_rate))
        )
        single_table = cls(threshold, 1, lattices, seed=seed)
        miss_rate = 1 - single_table._meeting_rate(_SPREAD)
        return replace(single_table, tables=ceil(log(1 - recall) / log(miss_rate)))

    def _meeting_rate(self, spread: float) -> float:
        """Estimate one table's collision rate at per-coordinate standard deviation ``spread``."""
        rng = np.random.default_rng(self.seed)
        points = rng.uniform(0, 2, (_TRIAL_PAIRS, self.lattices, _DIMENSIONS))
        perturbed = points + rng.normal(0, spread, points.shape)
        collisions = (
            self._probe(points, 0)[:, :, None] == self._probe(perturbed, 0)[:, None, :]
        )
        return (collisions.any((1, 2)).sum() + 0.5) / (_TRIAL_PAIRS + 1)

    def _probe(self, points: np.ndarray, table: int) -> np.ndarray:
        """Hash the cells to probe. The hash is linear, so each neighbour costs one addition."""
        rng = np.random.default_rng([self.seed, table])
        coefficients = rng.integers(-(2**63), 2**63, (self.lattices, _DIMENSIONS))
        centres = find_nearest_e8(points)
        hashes = ((2 * centres).astype(np.int64) * coefficients).sum((1, 2))
        hash_deltas = (coefficients @ (2 * _NEIGHBOURS).astype(np.int64).T).ravel()
        scores = ((centres - points).reshape(-1, _DIMENSIONS) @ _NEIGHBOURS.T).reshape(
            len(hashes), -1
        )
        nearest = np.argpartition(scores, self.probes - 1, axis=1)[:, : self.probes - 1]
        return np.c_[hashes, hashes[:, None] + hash_deltas[nearest]]

    def cells(self, unit_vectors: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return ``tables * probes`` cell ids per vector, with the table index in the high bits.

        Vectors with different ``salts`` are assigned to different cells.
        """
        scale = _SPREAD / sqrt(2 - 2 * min(self.threshold, _MAX_COSINE))
        table_bits = self.tables.bit_length() + 1
        cells = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, table, unit_vectors.shape[1]])
            projection = rng.normal(
                0, scale, (unit_vectors.shape[1], self.lattices * _DIMENSIONS)
            )
            points = unit_vectors @ projection + rng.uniform(0, 2, projection.shape[1])
            hashes = self._probe(
                points.reshape(len(unit_vectors), -1, _DIMENSIONS), table
            )
            salted = (hashes + salts[:, None]).view(np.uint64) >> table_bits
            cells.append(salted.view(np.int64) | table << (64 - table_bits))
        return np.hstack(cells)

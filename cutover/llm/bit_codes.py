"""One-bit codes of vectors, and the interval in which they place an inner product.

A code is the signs of a randomly rotated vector, stored with its *alignment*: the inner product
of the vector and the unit vector that the signs stand for (Gao and Long, "RaBitQ", SIGMOD 2024).
What the code leaves unexplained is the *residual*, and by the Cauchy-Schwarz inequality it moves
a product by no more than its length times the query's. That bound never fails, but one code leaves
three fifths of the length. So each further code, with its own rotation, encodes the residual.
"""

import math
from typing import NamedTuple

import numpy as np

from cutover.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# A query's rotated components are rounded to this many bits, each of which takes one popcount.
QUERY_BITS = 6

_BITS_PER_WORD = 64
_BIT_PLANE_WEIGHTS = 1 << np.arange(QUERY_BITS, dtype=np.uint16)
# Relative to the lengths of the two vectors, this covers all floating-point rounding.
_EPSILON = 1e-9


class BinaryCodes(NamedTuple):
    """``signs[code, word, vector]``, ``alignments[code, vector]`` and ``residuals[vector]``."""

    signs: np.ndarray
    alignments: np.ndarray
    residuals: np.ndarray


class QuantisedQuery(NamedTuple):
    """A query under each rotation, as ``lows + steps * levels`` with the levels in bit ``planes``.

    ``totals`` are the sums of those components, ``errors`` the sums of their rounding errors.
    """

    planes: np.ndarray
    lows: np.ndarray
    steps: np.ndarray
    totals: np.ndarray
    errors: np.ndarray
    length: float

    def intervals(self, codes: BinaryCodes) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product that each coded vector can have with this."""
        estimates = 0.0
        margins = codes.residuals * self.length
        for no, (signs, alignments) in enumerate(zip(codes.signs, codes.alignments)):
            where_positive = 0.0
            for word, planes in zip(signs, self.planes[no]):
                shared = np.bitwise_count(planes[:, None] & word)
                levels = (shared * _BIT_PLANE_WEIGHTS[:, None]).sum(
                    axis=0, dtype=np.uint16
                )
                where_positive += self.steps[no] * levels + self.lows[
                    no
                ] * np.bitwise_count(word)
            weights = alignments / math.sqrt(_BITS_PER_WORD * len(signs))
            estimates += weights * (2 * where_positive - self.totals[no])
            margins += weights * self.errors[no]
        return estimates - margins, estimates + margins


class BinaryQuantiser:
    """The rotations for vectors of one length, which are the same in every task.

    Each shuffles the components and then turns every 64 of them, which takes linear time.
    """

    def __init__(self, dim: int, n_codes: int):
        chance = np.random.RandomState(0)
        self._width = _BITS_PER_WORD * max(math.ceil(dim / _BITS_PER_WORD), 1)
        self._rotations = [
            (
                chance.permutation(self._width),
                np.linalg.qr(chance.normal(size=(_BITS_PER_WORD, _BITS_PER_WORD))).Q,
            )
            for _ in range(n_codes)
        ]

    def encode(self, vectors: np.ndarray) -> BinaryCodes:
        """The codes of the rows of a matrix."""
        rest = self._padded(vectors)
        signs = []
        alignments = []
        slack = _EPSILON * np.linalg.norm(rest, axis=1)
        for rotation in self._rotations:
            rest = _rotate(rest, *rotation)
            units = np.where(rest > 0, 1, -1) / math.sqrt(self._width)
            signs.append(_packed(rest > 0).T)
            alignments.append((rest * units).sum(axis=1))
            rest -= alignments[-1][:, None] * units
        return BinaryCodes(
            np.array(signs), np.array(alignments), np.linalg.norm(rest, axis=1) + slack
        )

    def probe(self, query: np.ndarray) -> QuantisedQuery:
        """A vector, prepared to be held against codes."""
        views = [self._padded(query[None])]
        for rotation in self._rotations:
            views.append(_rotate(views[-1], *rotation))
        rotated = np.concatenate(views[1:])
        lows = rotated.min(axis=1)
        spans = np.ptp(rotated, axis=1)
        steps = np.where(spans > 0, spans, 1) / _BIT_PLANE_WEIGHTS.sum()
        levels = np.rint((rotated - lows[:, None]) / steps[:, None]).astype(np.uint16)
        rounded = lows[:, None] + steps[:, None] * levels
        planes = _packed(levels[:, None] & _BIT_PLANE_WEIGHTS[:, None] > 0).transpose(
            0, 2, 1
        )
        errors = np.abs(rotated - rounded).sum(axis=1)
        return QuantisedQuery(
            planes, lows, steps, rounded.sum(axis=1), errors, np.linalg.norm(views[0])
        )

    def _padded(self, vectors: np.ndarray) -> np.ndarray:
        return np.pad(
            vectors.astype(np.float64), [(0, 0), (0, self._width - vectors.shape[1])]
        )


def _rotate(vectors: np.ndarray, order: np.ndarray, turn: np.ndarray) -> np.ndarray:
    return (vectors[:, order].reshape(-1, _BITS_PER_WORD) @ turn).reshape(vectors.shape)


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1)).view(np.uint64)

"""SetSketch (Ertl, 2021): compact, mergeable and locality-sensitive sketches of sets.

Every element has an exponentially distributed value for each register. A register stores the
minimum over all elements, quantized to the geometric grid ``BASE ** -k``. The sketch of a union is
the register-wise maximum, and the probability that two sketches match in a register approximates
the Jaccard similarity of their sets.
"""

import numpy as np

from tillstar.llm.arrays import GOLDEN_RATIO_64, Packed, mix64

# With these parameters, 16-bit registers support sets of up to 10^18 elements.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")

_CHOICE_BITS = np.uint64(24)


def compute_sketches(sets: Packed, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. Empty sets produce all zeros.

    Each element's values are drawn in ascending order, with exponential spacings, and assigned to
    random registers. Sampling stops once the element can no longer lower any minimum of its set, so
    a large set costs about one draw per element rather than one per register.
    """
    minima = np.full((len(sets.lengths), n_registers), np.inf)
    elements, set_idx = sets.values, sets.owners()
    last_values = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 4, dtype=np.uint64)
        bits = mix64(elements[:, None] + GOLDEN_RATIO_64 * draws)
        uniform = ((bits >> _CHOICE_BITS) + 0.5) / 2.0 ** (64 - int(_CHOICE_BITS))
        values = last_values[:, None] - np.log(uniform).cumsum(axis=1)
        registers = (
            bits % (np.uint64(1) << _CHOICE_BITS) * n_registers
        ) >> _CHOICE_BITS
        flat_idx = set_idx[:, None] * n_registers + registers.view(np.int64)
        np.minimum.at(minima.reshape(-1), flat_idx.ravel(), values.ravel())

        is_active = values[:, -1] < minima.max(axis=1)[set_idx]
        elements = elements[is_active]
        set_idx = set_idx[is_active]
        last_values = values[is_active, -1]
        n_drawn += len(draws)
    quantized = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return quantized.clip(0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union for each pair of sketches."""
    return np.maximum(left, right)


class JointEstimate:
    """Estimates Jaccard similarity from pairs of sketches and the cardinalities of their sets.

    A register is greater on the left, greater on the right or equal, depending on which sets contain
    the union's minimum-valued element. The three counts are multinomial. The formulas assume a fine
    grid; quantization adds less than 0.0003 to the probability of a tie.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ):
        self._greater = np.count_nonzero(left > right, axis=1)
        self._less = np.count_nonzero(left < right, axis=1)
        self._equal = left.shape[1] - self._greater - self._less
        self._share = n_left / (n_left + n_right)

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        u, v = self._share, 1 - self._share
        probabilities = np.broadcast_arrays(u - v * jaccard, v - u * jaccard, jaccard)
        counts = [self._greater, self._less, self._equal]
        return (counts * np.log(np.maximum(probabilities, np.finfo(float).tiny))).sum(
            axis=0
        )

    def most_likely(self) -> np.ndarray:
        """Return the maximum likelihood estimate, the root of the quadratic likelihood equation."""
        u, v = self._share, 1 - self._share
        u_term = u * u * (self._equal + self._less)
        v_term = v * v * (self._equal + self._greater)
        root = np.sqrt(
            (u_term - v_term) ** 2 + 4 * self._less * self._greater * (u * v) ** 2
        )
        return (u_term + v_term - root) / (
            2 * (self._equal + self._less + self._greater) * u * v
        )

    def allows(self, threshold: float, log_odds: float) -> np.ndarray:
        """Check whether a similarity >= ``threshold`` is within ``log_odds`` of the maximum log-likelihood."""
        estimate = self.most_likely()
        log_likelihood_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            threshold
        )
        return (estimate >= threshold) | (log_likelihood_ratio <= log_odds)

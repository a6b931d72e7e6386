"""A second-order factorization machine (Rendle, 2010) for binary features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from chartroom.llm.batches import lengths_to_parent_indices, find_run_starts

TRAINING_STEPS = 1_500
BATCH_SIZE = 128
LEARNING_RATE = 0.05
FACTOR_INIT_SCALE = 0.02
DROPOUT_RATE = 0.25

# After the last step, pending updates are applied in chunks of this many features to limit memory.
CATCH_UP_FEATURES = 1 << 16

# Adam's first- and second-moment decay rates (beta1, beta2) and its epsilon.
MOMENTUM = 0.9
SCALE_MOMENTUM = 0.99
SCALE_FLOOR = 1e-4

# Lasso penalty on weights and group-lasso penalty on factors. Like gradient noise, both scale with
# the square root of the number of rows containing the feature, smoothed by adding ``PRIOR_ROWS``.
WEIGHT_PENALTY = 0.03
FACTOR_PENALTY = 0.3
PRIOR_ROWS = 300

# Factor gradients vanish near zero, so their penalty ramps up over this fraction of the steps.
WARM_UP = 0.3

# Each factor's gradient scales with the sum of all factors in the row, so thousands of features
# can overshoot together and outweigh any penalty. Clip the gradient by capping that sum's norm.
MAX_GRADIENT_SUM = 1.0


class FactorizationMachine(NamedTuple):
    """A model of log odds as a bias plus feature weights plus pairwise dot products of factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Score sparse input, in which row ``rows[i]`` has the feature ``features[i]``."""
        return self.forward(rows, features, n_rows)[0]

    def forward(self, rows: np.ndarray, features: np.ndarray, n_rows: int) -> tuple:
        """Return each row's probability and the sum of its features' factors.

        The pairwise interaction term is half the difference between that sum's squared norm and
        the factors' own squared norms, so the cost is linear in the number of features per row.
        """
        linear_terms = _scatter_add(
            self.weights - _squared_norms(self.factors) / 2, features, rows, n_rows
        )
        factor_sums = _scatter_add(self.factors, features, rows, n_rows)
        return (
            _sigmoid(self.bias + linear_terms + _squared_norms(factor_sums) / 2)[:, 0],
            factor_sums,
        )


def fit_factorization_machine(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    n_features: int,
    rank: int,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimize the regularized logistic loss using Adam with proximal updates.

    For each label, ``examples`` holds the row's distinct features and ``sample_weights`` its loss
    weight. Each step updates only the features in its batch, regardless of the total feature
    count. Features that appear in no row get zero parameters.

    Dropout masks a random quarter of the features at each step, so the model learns every
    informative feature, not just enough to fit the labels. With ``rank`` 0 the model is linear.
    """
    rng = np.random.default_rng(seed)
    prior_log_odds = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    feature_counts = np.zeros(n_features, np.int32)
    for features in examples:
        feature_counts[features] += 1
    if not feature_counts.any():
        return FactorizationMachine(
            prior_log_odds, np.zeros((n_features, 1)), np.zeros((n_features, rank))
        )

    noise_scale = np.sqrt(feature_counts + PRIOR_ROWS, dtype=np.float32) / len(labels)
    initial_factors = rng.standard_normal((n_features, rank), np.float32)
    initial_factors *= FACTOR_INIT_SCALE * (feature_counts > 0)[:, None]
    bias = _LazyProximalAdam(np.full((1, 1), prior_log_odds), np.zeros(1))
    bias_index = np.arange(1)
    weights = _LazyProximalAdam(
        np.zeros((n_features, 1), np.float32), WEIGHT_PENALTY * noise_scale
    )
    factors = _LazyProximalAdam(initial_factors, FACTOR_PENALTY * noise_scale, WARM_UP)
    index_buffer = np.zeros(n_features, np.int32)
    for step in range(TRAINING_STEPS):
        batch = rng.integers(len(labels), size=BATCH_SIZE)
        batch_examples = [examples[index] for index in batch]
        rows = lengths_to_parent_indices(
            np.array([len(features) for features in batch_examples])
        )
        keep_indices = np.flatnonzero(rng.random(len(rows), np.float32) >= DROPOUT_RATE)
        rows = rows[keep_indices]
        active_features, features = _reindex_features(
            np.concatenate(batch_examples)[keep_indices], index_buffer
        )
        model = FactorizationMachine(
            bias.advance(bias_index, step).item(),
            weights.advance(active_features, step),
            factors.advance(active_features, step),
        )
        predictions, factor_sums = model.forward(rows, features, BATCH_SIZE)
        errors = ((predictions - labels[batch]) * sample_weights[batch])[
            :, None
        ] / BATCH_SIZE
        clipped = errors / np.maximum(
            1, np.sqrt(_squared_norms(factor_sums)) / MAX_GRADIENT_SUM
        )
        grad_terms = _scatter_add(
            np.hstack([errors, clipped, clipped * factor_sums]),
            rows,
            features,
            len(active_features),
        )
        weight_grad, self_term_coef, sum_term = np.hsplit(
            grad_terms.astype(np.float32, order="C"), [1, 2]
        )
        factors.push(active_features, sum_term - model.factors * self_term_coef)
        weights.push(active_features, weight_grad)
        bias.push(bias_index, errors.sum(keepdims=True))
    for chunk in np.array_split(
        np.flatnonzero(feature_counts), n_features // CATCH_UP_FEATURES + 1
    ):
        weights.advance(chunk, TRAINING_STEPS)
        factors.advance(chunk, TRAINING_STEPS)
    return FactorizationMachine(
        bias.advance(bias_index, TRAINING_STEPS).item(), weights.values, factors.values
    )


class _LazyProximalAdam:
    """Proximal Adam optimizer with a per-row step size and row-wise soft thresholding.

    Updates are lazy: all of a row's pending steps are applied at once when it is next accessed.
    """

    def __init__(self, values: np.ndarray, penalties: np.ndarray, warm_up: float = 0):
        self.values, self.penalties = values, penalties
        self.mean = np.zeros_like(values)
        self.square = np.zeros(len(values), values.dtype)
        self.steps_taken = np.zeros(len(values), np.int32)
        steps = np.arange(TRAINING_STEPS + 2, dtype=values.dtype)
        self.mean_decay = MOMENTUM**steps
        self.square_decay = SCALE_MOMENTUM**steps
        self.rates = LEARNING_RATE * (1 - steps / TRAINING_STEPS)
        self.onset = (
            np.minimum(1, steps / TRAINING_STEPS / warm_up) ** 2
            if warm_up
            else np.ones_like(steps)
        )

    def push(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Update the moments with the gradient at the values :meth:`advance` just returned."""
        _assign_rows(
            self.mean, rows, self.mean.take(rows, axis=0) + (1 - MOMENTUM) * gradient
        )
        self.square[rows] += (1 - SCALE_MOMENTUM) * _squared_norms(gradient)[:, 0]

    def advance(self, rows: np.ndarray, target_step: int) -> np.ndarray:
        """Update ``rows``, which must be distinct, to ``target_step`` and return their values.

        A single pending step is exact. Multiple steps are approximated: the decaying momentum
        uses the first step's step size, and the penalty uses the middle step's.
        """
        first_step = self.steps_taken[rows].astype(np.intp)
        second_moment = self.square[rows]
        n_pending = target_step - first_step
        mid_step = (first_step + target_step) // 2
        first_moment = self.mean.take(rows, axis=0)

        def get_step_size(step: np.ndarray) -> np.ndarray:
            bias_corrected = (
                second_moment
                * self.square_decay[step - first_step]
                / (1 - self.square_decay[step + 1])
            )
            return self.rates[step] / (np.sqrt(bias_corrected) + SCALE_FLOOR)

        momentum_decay = self.mean_decay[n_pending]
        updated = self.values.take(rows, axis=0)
        updated -= (get_step_size(first_step) * (1 - momentum_decay) / (1 - MOMENTUM))[
            :, None
        ] * first_moment
        shrinkage = (
            n_pending.astype(updated.dtype)
            * get_step_size(mid_step)
            * self.onset[mid_step]
        )
        norms = np.maximum(np.sqrt(_squared_norms(updated)), 1e-12)
        updated *= np.maximum(
            0, 1 - (shrinkage * self.penalties[rows])[:, None] / norms
        )
        _assign_rows(self.values, rows, updated)
        _assign_rows(self.mean, rows, first_moment * momentum_decay[:, None])
        self.square[rows], self.steps_taken[rows] = (
            second_moment * self.square_decay[n_pending],
            target_step,
        )
        return updated


def _assign_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Perform ``matrix[rows] = values`` faster by copying each row as a single item."""
    if matrix.size:
        row_dtype = f"V{matrix[0].nbytes}"
        matrix.view(row_dtype).put(
            rows, np.ascontiguousarray(values, matrix.dtype).view(row_dtype)
        )


def _reindex_features(
    features: np.ndarray, index_buffer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique features and their inverse indices. ``index_buffer`` is scratch space."""
    sorted_features = np.sort(features)
    unique_features = sorted_features[find_run_starts(sorted_features)].astype(np.intp)
    index_buffer[unique_features] = np.arange(len(unique_features))
    return unique_features, index_buffer.take(features).astype(np.intp)


def _scatter_add(
    matrix: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum each ``matrix[sources[i]]`` into row ``targets[i]`` of a new ``n_rows``-row matrix."""
    sums = [np.bincount(targets, column[sources], n_rows) for column in matrix.T]
    return np.reshape(sums, (matrix.shape[1], n_rows)).T


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)[:, None]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))

"""A second-order factorization machine (Rendle, 2010) for binary classification on binary features."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from tallyweave.llm.arrays import sizes_to_offsets

_BATCH_ROWS = 512
_STEPS = 600
_LEARNING_RATE = 0.1
_FACTOR_RATE = 0.02
_INIT_SCALE = 0.01

# Regularization per standard deviation of a feature's count. Keeps a feature at zero unless its signal exceeds noise.
_WEIGHT_PENALTY = 0.02
_FACTOR_PENALTY = 1.0

# With far more features than rows, the model could overfit on rare features. Weights therefore also get a constant
# L1 penalty, and one that decays over the first half of training so interactions are learned before noise is fitted.
# The constant penalty is roughly the residual error of a row explained only by features unique to it.
_FLAT_PENALTY = 0.2
_EARLY_PENALTY = 1.0

# Decay rates of Adam's first and second moments (beta1 and beta2).
_MOMENTUM, _MEMORY = 0.9, 0.99

# Added to Adam's denominator for the factors, so updates to small factors follow the gradient rather than its noise.
_DAMPING = 0.05


class SparseRows(NamedTuple):
    """A binary matrix in CSR format. Row `i` has the distinct features `features[offsets[i] : offsets[i + 1]]`."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> Self:
        """Build the matrix by concatenating one or more arrays of distinct feature indices."""
        return cls(
            np.concatenate(rows, dtype=np.int64),
            sizes_to_offsets(np.array([len(row) for row in rows])),
        )

    def sums(self, feature_values: np.ndarray) -> np.ndarray:
        """Sum `feature_values` over the features of each row."""
        is_nonempty = np.diff(self.offsets) > 0
        sums = np.zeros(len(is_nonempty), feature_values.dtype)
        if feature_values.any():
            sums[is_nonempty] = np.add.reduceat(
                feature_values.take(self.features), self.offsets[:-1][is_nonempty]
            )
        return sums


class FactorizationMachine(NamedTuple):
    """Model a row's log-odds as the sum of the `bias`, the `weights` of its features,
    and the pairwise dot products of their `factors`."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: Sequence[np.ndarray],
        labels: np.ndarray,
        num_features: int,
        rank: int,
        seed: int = 0,
    ) -> Self:
        """Minimize the regularized logistic loss with Adam. Each of the `rows` lists its distinct features.

        Training runs for whole epochs, and each mini-batch updates the weights and factors of the features it contains.
        The initial bias uses add-one smoothing, so an empty training set gives a probability of 0.5 for every row.
        """
        rng = np.random.default_rng(seed)
        num_rows = len(labels)
        num_positives = labels.sum()
        model = cls(
            np.log([(num_positives + 1) / (num_rows - num_positives + 1)]).astype(
                np.float32
            ),
            np.zeros(num_features, np.float32),
            np.zeros((num_features, rank), np.float32, order="F"),
        )
        if not 0 < num_positives < num_rows:
            return model
        feature_counts = np.zeros(num_features, np.float32)
        for row in rows:
            feature_counts[row] += 1
        for column in model.factors.T:
            column[:] = (
                rng.normal(0, _INIT_SCALE, num_features) * feature_counts / num_rows
            )
        batches: list[np.ndarray] = []
        while len(batches) < _STEPS:
            batches += np.array_split(
                rng.permutation(num_rows), -(-num_rows // _BATCH_ROWS)
            )
        trainer = _Trainer(model, feature_counts, num_rows)
        for step, batch in enumerate(batches):
            trainer.step(
                SparseRows.of([rows[row] for row in batch]),
                labels[batch],
                step / len(batches),
            )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        features, rows = _reindex_features(rows, len(self.weights))
        return self._make(
            values.astype(float) for values in self._part(features)
        )._forward(rows)[0]

    def __reduce__(self) -> tuple:
        """Pickle only the features with nonzero parameters, since the model is mostly zeros."""
        features = np.flatnonzero((self.weights != 0) | self.factors.any(axis=1))
        return _build_zero_filled_model, (
            len(self.weights),
            features,
            *self._part(features),
        )

    def _part(self, features: np.ndarray) -> Self:
        return self._replace(
            weights=self.weights[features],
            factors=self.factors.T.take(features, axis=1).T,
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted probability and the per-row sums of each factor column."""
        # The pairwise interaction term equals (square of the sum - sum of the squares) / 2.
        linear_terms = rows.sums(self.weights - np.square(self.factors).sum(axis=1) / 2)
        factor_sums = np.array(
            [rows.sums(column) for column in self.factors.T], linear_terms.dtype
        )
        log_odds = self.bias + linear_terms + np.square(factor_sums).sum(axis=0) / 2
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums


class _Trainer:
    """Update `model` in place. Each feature's gradients and penalties are averaged over the rows that contain it."""

    def __init__(
        self, model: FactorizationMachine, feature_counts: np.ndarray, num_rows: int
    ):
        self._model = model
        self._counts = feature_counts
        self._num_rows = num_rows
        self._of_bias = _AdamMoments(1, 1)
        self._of_weights = _AdamMoments(len(feature_counts), 1)
        # Factor gradients scale with the factors themselves, so a slowly decaying second moment would be stale.
        self._of_factors = _AdamMoments(*model.factors.shape, memory=_MOMENTUM)

    def step(self, rows: SparseRows, labels: np.ndarray, progress: float) -> None:
        features, rows = _reindex_features(rows, len(self._counts))
        submodel = self._model._part(features)
        counts = self._counts[features]
        batch_counts = np.bincount(rows.features).astype(np.float32)
        noise = np.sqrt(counts + 1) / counts
        lr_decay = min(1.0, 2 * (1 - progress))
        probabilities, factor_sums = submodel._forward(rows)
        errors = probabilities - labels.astype(np.float32)

        def average_by_feature(row_values: np.ndarray) -> np.ndarray:
            totals = np.zeros(len(features), np.float32)
            np.add.at(
                totals, rows.features, np.repeat(row_values, np.diff(rows.offsets))
            )
            return totals / batch_counts

        bias_grad = errors.mean(keepdims=True)
        (mean,), rms = self._of_bias.update(
            np.arange(1), [bias_grad], np.square(bias_grad)
        )
        self._model.bias[:] -= _LEARNING_RATE * lr_decay * mean / rms

        weight_grad = average_by_feature(errors)
        (mean,), rms = self._of_weights.update(
            features, [weight_grad], np.square(weight_grad)
        )
        step_sizes = _LEARNING_RATE * lr_decay / rms
        weights = submodel.weights - step_sizes * mean
        penalties = (
            _WEIGHT_PENALTY + _EARLY_PENALTY * max(0.0, 1 - 2 * progress)
        ) * noise + _FLAT_PENALTY / counts
        self._model.weights[features] = np.copysign(
            np.maximum(np.abs(weights) - step_sizes * penalties, 0), weights
        )

        if not factor_sums.any():
            return
        factor_grads = [
            average_by_feature(errors * total) - weight_grad * factor
            for total, factor in zip(factor_sums, submodel.factors.T)
        ]
        squared_grads = average_by_feature(np.square(errors * factor_sums).sum(axis=0))
        mean, rms = self._of_factors.update(features, factor_grads, squared_grads)
        frequencies = counts / self._num_rows
        # A factor is updated at the full learning rate when its batch gradient is three standard errors from zero.
        step_sizes = (
            _FACTOR_RATE
            * lr_decay
            * np.sqrt(_BATCH_ROWS * frequencies)
            / 3
            / (rms + _DAMPING)
        )
        factors = submodel.factors.T - step_sizes * mean
        # Rarer features need a higher threshold: there are more of them, so some reach large z-scores by chance.
        threshold = -np.log(frequencies) / 2 * rms / np.sqrt(counts)
        shrinkage = np.maximum(
            1
            - step_sizes
            * threshold
            / (np.sqrt(np.square(factors).sum(axis=0)) + 1e-12),
            0,
        )
        for column, values in zip(
            self._model.factors.T,
            factors * (shrinkage / (1 + step_sizes * _FACTOR_PENALTY * noise)),
        ):
            column[features] = values


class _AdamMoments:
    """Adam's first and second moment estimates, updated only for the features present in each batch."""

    def __init__(self, num_features: int, dim: int, memory: float = _MEMORY):
        self._memory = memory
        self._means = np.zeros((dim, num_features), np.float32)
        self._squares = np.zeros(num_features, np.float32)
        self._steps = np.zeros(num_features, np.int32)

    def update(
        self, features: np.ndarray, gradients: Sequence[np.ndarray], squares: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the moments of `features` from `gradients` and their `squares`; return the bias-corrected mean and RMS."""
        self._steps[features] = steps = self._steps[features] + 1
        self._squares[features] = squares = (
            self._memory * self._squares[features] + (1 - self._memory) * squares
        )
        means = self._means.take(features, axis=1)
        for stored_mean, mean, gradient in zip(self._means, means, gradients):
            mean += (1 - _MOMENTUM) * (gradient - mean)
            stored_mean[features] = mean
        timesteps = np.arange(steps.max(initial=0) + 1)
        mean_correction, square_correction = (
            (1 - beta**timesteps).astype(np.float32).take(steps)
            for beta in (_MOMENTUM, self._memory)
        )
        return means / mean_correction, np.sqrt(squares / square_correction) + 1e-8


def _reindex_features(
    rows: SparseRows, num_features: int
) -> tuple[np.ndarray, SparseRows]:
    """Return the sorted distinct features of `rows`, and the rows remapped to indices into that array."""
    is_present = np.zeros(num_features, bool)
    index_map = np.empty(num_features, np.int32)
    is_present[rows.features] = True
    features = np.flatnonzero(is_present)
    index_map[features] = np.arange(len(features), dtype=np.int32)
    return features, rows._replace(
        features=index_map.take(rows.features).astype(np.int64)
    )


def _build_zero_filled_model(
    num_features: int,
    features: np.ndarray,
    bias: np.ndarray,
    weights: np.ndarray,
    factors: np.ndarray,
) -> FactorizationMachine:
    """Build a model with `weights` and `factors` for the given `features`, and zeros for all others."""
    all_weights = np.zeros(num_features, weights.dtype)
    all_factors = np.zeros((num_features, factors.shape[1]), factors.dtype, order="F")
    all_weights[features], all_factors[features] = weights, factors
    return FactorizationMachine(bias, all_weights, all_factors)

"""A factorization machine over binary features (Rendle, 2010).

Each feature has a linear weight and a short vector of latent factors, and each pair of active features adds the
dot product of their vectors. The sum over all pairs is half of (sum of vectors)² - (sum of squared vectors), so
the interaction term is also computed in linear time.
"""

from typing import NamedTuple, Self

import numpy as np

# Factors use a lower learning rate and stronger regularization, so interactions fit only what linear weights cannot.
_FACTOR_LR_SCALE = 0.1
_FACTOR_PENALTY_SCALE = 4


class TrainingConfig(NamedTuple):
    """Hyperparameters for ``steps`` Adam updates on mini-batches of ``batch`` rows.

    ``penalty`` is the regularization strength relative to the summed loss.
    """

    factors: int = 8
    steps: int = 1000
    batch: int = 512
    rate: float = 0.05
    penalty: float = 0.3
    seed: int = 0


class FactorizationMachine(NamedTuple):
    """Model parameters: ``bias`` has one entry, ``weights`` one per feature, and ``factors`` one row per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a binary feature matrix."""
        linear_weights = self.weights - (self.factors**2).sum(axis=1) / 2
        logits = (
            self.bias
            + features @ linear_weights
            + ((features @ self.factors) ** 2).sum(axis=1) / 2
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)

    def gradient(self, features: np.ndarray, labels: np.ndarray) -> Self:
        """Compute the gradient of the mean cross-entropy with respect to each parameter."""
        errors = (self.probabilities(features) - labels) / len(labels)
        grad_weights = errors @ features
        grad_factors = (
            features.T @ (errors[:, None] * (features @ self.factors))
            - grad_weights[:, None] * self.factors
        )
        return self._make([errors.sum(keepdims=True), grad_weights, grad_factors])


def fit_factorization_machine(
    packed_features: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit a model to bit-packed feature rows. With no rows, all parameters are zero and every probability is 0.5.

    Regularization applies to each weight and to the norm of each factor vector, which suppresses uninformative
    features; otherwise a row with many features would accumulate noise from all their interactions. Weights are
    non-negative, so only a learned interaction can offset a feature; padding a row with benign features does not.
    """
    rng = np.random.default_rng(config.seed)
    model = FactorizationMachine(
        *(
            np.zeros(shape, np.float32)
            for shape in (1, num_features, (num_features, config.factors))
        )
    )
    if not len(labels):
        return model
    model.bias[:] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)

    penalty = config.penalty / len(labels)
    batch_size = min(config.batch, len(labels))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        rows = rng.choice(len(labels), batch_size, replace=False)
        grads = model.gradient(
            np.unpackbits(packed_features[rows], axis=1, count=num_features).astype(
                np.float32
            ),
            labels[rows],
        )
        grads.weights[:] += penalty
        norms = np.linalg.norm(model.factors, axis=1, keepdims=True)
        grads.factors[:] += (
            _FACTOR_PENALTY_SCALE * penalty * model.factors / (norms + 1e-3)
        )
        step_size = (
            config.rate
            * (1 - step / config.steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v, lr_scale in zip(
            model,
            grads,
            first_moments,
            second_moments,
            (1, 1, _FACTOR_LR_SCALE),
            strict=True,
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= lr_scale * step_size * m / (np.sqrt(v) + 1e-8)
        model.weights.clip(0, out=model.weights)
    return model

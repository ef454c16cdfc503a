"""Two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 1500
_BATCH = 128
_RATE = 3e-3
_DECAY = 1e-3
_CALIBRATION_EVERY = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 97)


@dataclass(frozen=True)
class Network:
    """Model parameters: feature standardisation statistics, both layers' weights and biases, and the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class."""
        w1, b1, w2, b2 = self.layers
        return np.maximum((features - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit(features: np.ndarray, labels: np.ndarray, n_hidden: int, seed: int) -> Network:
    """Train the network, holding out every fifth example to calibrate the temperature.

    With no examples, the model always predicts 0.5.
    """
    is_holdout = np.arange(len(labels)) % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1
    network = _train(
        features[~is_holdout],
        labels[~is_holdout],
        n_hidden,
        np.random.default_rng(seed),
    )
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature by grid search, or 1 if either class is missing.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on a small, well-separated sample.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not n_positive or not n_negative:
        return 1.0
    smoothed_labels = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled) - smoothed_labels * scaled).mean(axis=1).argmin()
        ]
    )


def _train(
    features: np.ndarray, labels: np.ndarray, n_hidden: int, rng: np.random.Generator
) -> Network:
    """Minimise the cross-entropy with Adam."""
    n_rows, n_features = features.shape
    params = (
        rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
        np.zeros(n_hidden),
        np.zeros(n_hidden),
        np.zeros(1),
    )
    if not n_rows:
        return Network(np.zeros(n_features), np.ones(n_features), params)
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float).clip(1e-2)
    w1, b1, w2, b2 = params
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(n_rows, size=_BATCH)
        inputs = (features[batch_indices] - mean) / scale
        hidden = np.maximum(inputs @ w1 + b1, 0)
        error = (_sigmoid(hidden @ w2 + b2) - labels[batch_indices]) / _BATCH
        hidden_error = np.outer(error, w2) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ error,
            error.sum(),
        )
        learning_rate = (
            _RATE * (1 - step / _STEPS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            gradient = gradient + _DECAY * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(mean, scale, params)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

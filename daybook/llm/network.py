"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.001
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 241)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardised inputs, hidden activations and uncalibrated logits."""
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.layers(features)[-1] / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden: int, steps: int
) -> Network:
    """Train the network, holding out every fifth example to calibrate the temperature.

    With no examples, the network always predicts 0.5.
    """
    held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    network = _train_weights(features[~held_out], labels[~held_out], hidden, steps)
    temperature = fit_temperature(
        network.layers(features[held_out])[-1], labels[held_out]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss, or return 1 if either class is missing.

    Labels are Laplace-smoothed to avoid overconfidence on a small, separable sample.
    """
    num_pos = np.count_nonzero(labels)
    num_neg = np.count_nonzero(labels == 0)
    if not num_pos or not num_neg:
        return 1.0
    targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _train_weights(
    features: np.ndarray, labels: np.ndarray, hidden: int, steps: int
) -> Network:
    """Minimise L2-regularised log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.RandomState(0)
    input_dim = features.shape[1]
    samples = features if len(features) else np.zeros((1, input_dim))
    params = [
        rng.normal(0, input_dim**-0.5, (input_dim, hidden)),
        *map(np.zeros, (hidden, hidden, 1)),
    ]
    network = Network(samples.mean(axis=0), samples.std(axis=0) + 1e-3, *params)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]

    for step in range(1, steps + 1 if len(labels) else 0):
        batch = rng.randint(len(labels), size=_BATCH_SIZE)
        inputs, activations, logits = network.layers(features[batch])
        logit_grad = (_sigmoid(logits) - labels[batch]) / _BATCH_SIZE
        hidden_grad = np.outer(logit_grad, network.output_weights) * (activations > 0)
        gradients = [
            inputs.T @ hidden_grad + _WEIGHT_DECAY * network.hidden_weights,
            hidden_grad.sum(axis=0),
            activations.T @ logit_grad + _WEIGHT_DECAY * network.output_weights,
            logit_grad.sum(keepdims=True),
        ]
        lr = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network

"""A two-layer MLP for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.002
_INPUT_CLIP = 6
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss. Label smoothing limits overconfidence on small samples."""
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


@dataclass(frozen=True)
class MultilayerPerceptron:
    """An MLP with standardized inputs, one ReLU hidden layer and one output. ``layers`` holds the weights and biases."""

    centre: np.ndarray
    scale: np.ndarray
    layers: Sequence[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden: int = 32,
        steps: int = 2000,
        seed: int = 0,
    ) -> Self:
        """Train on a stratified 80% split and calibrate the temperature on the holdout.

        Unless both classes are present, training is skipped and the model always predicts the smoothed positive rate.
        """
        rng = np.random.default_rng(seed)
        n_features = inputs.shape[1]
        prior_logit = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        layers = [
            rng.normal(0, n_features**-0.5, (n_features, hidden)),
            np.zeros(hidden),
            np.zeros(hidden),
            prior_logit,
        ]
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(n_features), np.ones(n_features), layers)

        is_holdout = np.zeros(len(labels), bool)
        is_holdout[
            np.argsort(labels, kind="stable")[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, layers)
        network._train(
            network._standardized(inputs[~is_holdout]), labels[~is_holdout], steps, rng
        )
        temperature = fit_temperature(
            network.logits(inputs[is_holdout]), labels[is_holdout]
        )
        return replace(network, temperature=temperature)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._forward(self._standardized(inputs))[1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)

    def _standardized(self, inputs: np.ndarray) -> np.ndarray:
        return ((inputs - self.centre) / self.scale).clip(-_INPUT_CLIP, _INPUT_CLIP)

    def _forward(self, standardized: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(standardized @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _train(
        self,
        standardized: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimize log loss with Adam and linear learning rate decay, updating the layers in place."""
        first_moments, second_moments = (
            [np.zeros_like(layer) for layer in self.layers] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            hidden, logits = self._forward(standardized[batch_indices])
            errors = (sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
            hidden_errors = np.outer(errors, self.layers[2]) * (hidden > 0)
            gradients = (
                standardized[batch_indices].T @ hidden_errors
                + _WEIGHT_DECAY * self.layers[0],
                hidden_errors.sum(axis=0),
                hidden.T @ errors + _WEIGHT_DECAY * self.layers[2],
                errors.sum(),
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for layer, gradient, first_moment, second_moment in zip(
                self.layers, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

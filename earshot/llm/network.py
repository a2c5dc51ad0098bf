"""A small two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from earshot.functions.matrices import logistic

_FOLDS = 4
# Minimum epochs and optimiser steps. Small datasets train for extra epochs to reach the minimum step count.
_EPOCHS, _LEAST_STEPS = 8, 1200
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(0.1, 20, 200)


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, a ReLU hidden layer and one logit. Each layer's last row holds its biases."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        return _forward((inputs - self.centre) / self.spread, self.hidden, self.output)[
            -1
        ]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return logistic(self.logits(inputs) / self.temperature)


def fit_network(
    inputs: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> Network:
    """Train on all rows and fit the temperature on out-of-fold logits (Guo et al., 2017).

    If either class is missing, the network predicts (positives + 1) / (examples + 2) for every input.
    """
    n_features = inputs.shape[1]
    n_positive = int(labels.sum())
    if n_positive in (0, len(labels)):
        prior_logit = np.log([(n_positive + 1) / (len(labels) - n_positive + 1)])
        return Network(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((n_features + 1, 0)),
            prior_logit,
        )
    folds = np.empty(len(labels), int)
    oof_logits = np.empty(len(labels))
    folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _FOLDS
    for fold in np.unique(folds):
        is_train = folds != fold
        oof_logits[~is_train] = _train(
            inputs[is_train], labels[is_train], hidden_units, seed
        ).logits(inputs[~is_train])
    return replace(
        _train(inputs, labels, hidden_units, seed),
        temperature=best_temperature(oof_logits, labels),
    )


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss. Platt's soft targets prevent collapse to 0 on separable data."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _with_bias(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def _forward(
    inputs: np.ndarray, hidden_weights: np.ndarray, output_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    features = _with_bias(inputs)
    activations = _with_bias(np.maximum(features @ hidden_weights, 0))
    return features, activations, activations @ output_weights


def _train(
    inputs: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> Network:
    """Minimise log loss with Adam on shuffled mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    n_dims = inputs.shape[1]
    mean = inputs.mean(axis=0)
    std = inputs.std(axis=0) + 1e-3
    layers = [
        rng.normal(0, 0.1 * n_dims**-0.5, (n_dims + 1, hidden_units)),
        rng.normal(0, 0.1, hidden_units + 1),
    ]
    moments1 = [np.zeros_like(layer) for layer in layers]
    moments2 = [np.zeros_like(layer) for layer in layers]
    epochs = max(_EPOCHS, -(-_LEAST_STEPS * _BATCH_ROWS // len(labels)))
    order = rng.permuted(np.tile(np.arange(len(labels)), (epochs, 1)), axis=1).ravel()
    batches = np.array_split(order, len(order) // _BATCH_ROWS)
    for step, batch in enumerate(batches, 1):
        features, activations, logits = _forward((inputs[batch] - mean) / std, *layers)
        errors = (logistic(logits) - labels[batch]) / len(batch)
        gradients = (
            features.T @ (np.outer(errors, layers[1][:-1]) * (activations[:, :-1] > 0)),
            activations.T @ errors,
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / len(batches))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for layer, gradient, moment1, moment2 in zip(
            layers, gradients, moments1, moments2
        ):
            gradient += _WEIGHT_DECAY * layer
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.001 * (gradient**2 - moment2)
            layer -= step_size * moment1 / (np.sqrt(moment2) + 1e-8)
    return Network(mean, std, *layers)

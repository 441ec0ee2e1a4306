"""Classifier chains of sparse logistic models (Read et al., 2011), trained on out-of-fold predictions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from reelyard.llm.network import sigmoid
from reelyard.llm.ragged import RaggedArray, sizes_to_offsets

_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 0.02
_MAX_STEP_SIZE = 2.0

# A feature gets a nonzero weight only if the summed residual of the examples containing it exceeds the L1 penalty.
_L1_PENALTY = 0.5
_L2_PENALTY = 0.01
_CHAIN_L2_PENALTY = 1.0


@dataclass(frozen=True)
class ChainClassifier:
    """A logistic regression over sparse binary features and the predicted probabilities of earlier labels in the chain."""

    weights: np.ndarray
    earlier_weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: RaggedArray,
        num_features: int,
        earlier_probs: np.ndarray,
        labels: np.ndarray,
        train_mask: np.ndarray,
    ) -> Self:
        """Fit to the examples selected by ``train_mask``, using coordinate descent with Newton steps.

        Feature weights are non-negative, so adding benign text cannot cancel out positive evidence.
        Each iteration updates only the active set (features that have or would gain a weight), most promising first.
        """
        num_positives = labels[train_mask].sum()
        model = cls(
            np.zeros(num_features),
            np.zeros(earlier_probs.shape[1]),
            np.log([(num_positives + 0.5) / (train_mask.sum() - num_positives + 1)]),
        )
        train_examples = examples.where(train_mask[examples.owners])
        feature_order = np.argsort(train_examples.values, kind="stable")
        rows_by_feature = RaggedArray(
            train_examples.owners[feature_order],
            sizes_to_offsets(
                np.bincount(train_examples.values, minlength=num_features)
            ),
        )
        dense_features = np.column_stack([earlier_probs, np.ones(len(labels))])
        l2_penalties = np.append(
            np.full(earlier_probs.shape[1], _CHAIN_L2_PENALTY), _L2_PENALTY
        )
        logits = np.repeat(model.bias, len(labels))
        for _ in range(_MAX_ITERATIONS if num_positives else 0):
            start_probs = sigmoid(logits)
            gradients = rows_by_feature.reduce(
                np.add, (labels - start_probs)[rows_by_feature.values]
            )
            active = np.flatnonzero((gradients > _L1_PENALTY) | (model.weights > 0))
            for feature in active[
                np.argsort(
                    -gradients[active] / np.sqrt(rows_by_feature.sizes[active]),
                    kind="stable",
                )
            ]:
                rows = rows_by_feature[feature]
                weight = model.weights[feature]
                probs = sigmoid(logits[rows])
                gradient = (
                    (labels[rows] - probs).sum() - _L1_PENALTY - _L2_PENALTY * weight
                )
                step = max(
                    min(gradient / (probs @ (1 - probs) + _L2_PENALTY), _MAX_STEP_SIZE),
                    -_MAX_STEP_SIZE,
                    -weight,
                )
                model.weights[feature] += step
                logits[rows] += step

            probs = sigmoid(logits)
            gradients = (
                (labels - probs) * train_mask
            ) @ dense_features - l2_penalties * np.append(
                model.earlier_weights, model.bias
            )
            steps = np.linalg.solve(
                dense_features.T * (probs * (1 - probs) * train_mask) @ dense_features
                + np.diag(l2_penalties),
                gradients,
            )
            steps /= max(np.abs(steps).max() / _MAX_STEP_SIZE, 1)
            model.earlier_weights[:] += steps[:-1]
            model.bias[:] += steps[-1]
            logits += dense_features @ steps
            if (
                np.abs(sigmoid(logits) - start_probs)[train_mask].max()
                < _CONVERGENCE_TOLERANCE
            ):
                break
        return model

    def probabilities(
        self, examples: RaggedArray, earlier_probs: np.ndarray
    ) -> np.ndarray:
        feature_logits = examples.reduce(np.add, self.weights[examples.values])
        return sigmoid(
            feature_logits + earlier_probs @ self.earlier_weights + self.bias
        )


def predict_out_of_fold(
    examples: RaggedArray,
    num_features: int,
    earlier_probs: np.ndarray,
    labels: np.ndarray,
    folds: int,
) -> np.ndarray:
    """Predict each example's probability with a model trained on the other folds."""
    predictions = np.empty(len(labels))
    fold_ids = np.arange(len(labels)) % folds
    for fold in range(folds):
        model = ChainClassifier.fit(
            examples, num_features, earlier_probs, labels, fold_ids != fold
        )
        predictions[fold_ids == fold] = model.probabilities(examples, earlier_probs)[
            fold_ids == fold
        ]
    return predictions


def fit_chain(
    examples: RaggedArray, num_features: int, labels: np.ndarray, folds: int
) -> list[ChainClassifier]:
    """Fit one classifier per column of ``labels``. Each example is a list of feature indices below ``num_features``.

    Each classifier trains on the out-of-fold probabilities of the earlier ones, which are as noisy as its inference inputs.
    """
    models = []
    earlier_probs = np.empty((len(labels), 0))
    for category_labels in labels.T:
        models.append(
            ChainClassifier.fit(
                examples,
                num_features,
                earlier_probs,
                category_labels,
                np.ones(len(labels), bool),
            )
        )
        if len(models) < labels.shape[1]:
            earlier_probs = np.column_stack(
                [
                    earlier_probs,
                    predict_out_of_fold(
                        examples, num_features, earlier_probs, category_labels, folds
                    ),
                ]
            )
    return models


def predict_chain(
    models: Sequence[ChainClassifier], examples: RaggedArray
) -> np.ndarray:
    """Return one column of probabilities per classifier, feeding each the outputs of the earlier ones."""
    probabilities = np.empty((len(examples), 0))
    for model in models:
        probabilities = np.column_stack(
            [probabilities, model.probabilities(examples, probabilities)]
        )
    return probabilities

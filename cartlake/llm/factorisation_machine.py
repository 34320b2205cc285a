"""A second-order factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cartlake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: feature indices (unique within each row), values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[row_indices]
        entries = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )


@dataclass
class FactorisationMachine:
    """A binary classifier with pairwise feature interactions, trained with AdaGrad.

    `parameters` has one column per feature: its linear weight followed by its latent factors. A constant feature
    serves as the bias. The interaction weight of two features is the dot product of their factors.
    `effort` is the AdaGrad accumulator (the sum of squared gradients).
    """

    parameters: np.ndarray
    effort: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rank: int) -> "FactorisationMachine":
        parameters = (
            np.random.default_rng(0)
            .normal(0, 0.01, (rank + 1, num_features))
            .astype(np.float32)
        )
        parameters[0] = 0
        return cls(parameters, np.full_like(parameters, 0.01))

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.logits(rows))

    def learn(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        learning_rate: float,
        weight_decay: float,
    ) -> None:
        """Run one AdaGrad step on the mean log loss. Only features present in `rows` are updated or regularised."""
        logits, factor_sums = self._forward(rows)
        row_indices = parent_indices(rows.offsets)
        entry_grads = ((_sigmoid(logits) - labels) / len(labels))[
            row_indices
        ] * rows.values
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        active_params = self.parameters[:, active_features]
        gradient = np.stack(
            [
                np.bincount(inverse, entry_grads),
                *(
                    np.bincount(inverse, entry_grads * sums[row_indices])
                    for sums in factor_sums
                ),
            ]
        )
        gradient[1:] -= active_params[1:] * np.bincount(
            inverse, entry_grads * rows.values
        )
        gradient += weight_decay * active_params
        self.effort[:, active_features] = grad_sq_sum = (
            self.effort[:, active_features] + gradient**2
        )
        self.parameters[:, active_features] = (
            active_params - learning_rate * gradient / np.sqrt(grad_sq_sum)
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and per-row factor sums. The pairwise term is (square of the sum - sum of squares) / 2."""
        weighted = (
            param_row[rows.features] * rows.values for param_row in self.parameters
        )
        linear = segment_sums(next(weighted), rows.offsets)
        factor_sums = []
        squares = 0
        for factor in weighted:
            factor_sums.append(segment_sums(factor, rows.offsets))
            squares += factor**2
        return linear + (
            np.square(factor_sums).sum(axis=0) - segment_sums(squares, rows.offsets)
        ) / 2, np.array(factor_sums)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

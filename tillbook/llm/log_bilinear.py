"""A log-bilinear model that predicts a symbol from the previous two (Mnih and Hinton, 2007), trained with
noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The prediction vector is the sum of the context embeddings, each multiplied by its position matrix. A symbol's
score is the sum of its unigram log probability, its bias, and the dot product of its embedding with the prediction.
"""

from __future__ import annotations

import numpy as np

BATCH_TOKENS = 4096
LEARNING_RATE = 0.2

# Each group of _GROUP_TOKENS tokens in a batch shares the same _NOISE_SAMPLES noise samples.
_GROUP_TOKENS = 64
_NOISE_SAMPLES = 16
_CONTEXT_BATCH_SIZE = 512


class LogBilinear:
    """Log-bilinear model backed by ``state``, which stacks the weights and their AdaGrad squared-gradient sums.

    The weights are a single matrix with rows for the target embeddings, the context embeddings and both position
    matrices. Its last column holds the biases, so the last element of a prediction is always 1.
    """

    def __init__(self, state: np.ndarray, unigram: np.ndarray) -> None:
        self.state = state
        self._weights, self._squares = state
        num_symbols = len(unigram)
        self._width = state.shape[2]
        self._targets, self._contexts, self._positions = np.split(
            self._weights, [num_symbols, 2 * num_symbols]
        )
        self._log_unigram = np.log(unigram).astype(np.float32)
        self._cumulative = np.cumsum(unigram)[:-1]

    @staticmethod
    def initial_state(num_symbols: int, dimensions: int, seed: int) -> np.ndarray:
        """Return a state with zero target embeddings, so the model initially predicts the unigram distribution."""
        width = dimensions + 1
        rng = np.random.default_rng(seed)
        blocks = [
            np.zeros((num_symbols, width)),
            rng.normal(0, 0.1, (num_symbols, width)),
            np.eye(width),
            np.eye(width),
        ]
        weights = np.concatenate(blocks)
        return np.array([weights, np.ones_like(weights)], np.float32)

    def train(
        self, contexts: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Shuffle the examples and take one AdaGrad step per mini-batch. ``contexts`` has two columns."""
        order = rng.permutation(len(symbols))
        order = np.resize(order, -(-len(order) // _GROUP_TOKENS) * _GROUP_TOKENS)
        for start in range(0, len(order), BATCH_TOKENS):
            batch = order[start : start + BATCH_TOKENS]
            noise = np.searchsorted(
                self._cumulative,
                rng.random((len(batch) // _GROUP_TOKENS, _NOISE_SAMPLES)),
            )
            gradient = self.gradient(
                contexts.take(batch, axis=0), symbols[batch], noise
            )
            self._squares += gradient * gradient
            gradient /= np.sqrt(self._squares)
            gradient *= LEARNING_RATE
            self._weights -= gradient

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the logistic loss for classifying each symbol against its group's noise samples.

        Noise is sampled from the unigram distribution, so the unigram term cancels out of the odds.
        """
        inputs, predictions = self._predict(contexts)
        grouped_predictions = predictions.reshape(len(noise), -1, self._width)
        true_vectors = self._targets.take(symbols, axis=0)
        noise_vectors = self._targets.take(noise, axis=0)
        true_errors = (
            _nce_posterior(
                np.einsum("nd,nd->n", predictions, true_vectors), noise.shape[1]
            )[:, None]
            - 1
        )
        noise_errors = _nce_posterior(
            grouped_predictions @ noise_vectors.mT, noise.shape[1]
        )
        prediction_grad = true_errors * true_vectors + (
            noise_errors @ noise_vectors
        ).reshape(true_vectors.shape)
        prediction_grad[:, -1] = 0

        gradient = np.zeros_like(self._weights)
        target_grad, context_grad, position_grad = np.split(
            gradient, [len(self._targets), 2 * len(self._targets)]
        )
        _scatter_add_rows(target_grad, symbols, true_errors * predictions)
        _scatter_add_rows(target_grad, noise, noise_errors.mT @ grouped_predictions)
        _scatter_add_rows(context_grad, contexts, prediction_grad @ self._positions.T)
        position_grad += inputs.T @ prediction_grad
        return gradient

    def log_normalisers(self, num_far_symbols: int) -> np.ndarray:
        """Return the log partition function for each (near, far) context, i.e. the symbols one and two positions back.

        Only the first ``num_far_symbols`` symbols are covered in the far position. A score has one term per
        position, so its exponential factorises, and the sums over all symbols for all contexts reduce to one
        matrix product.
        """
        near_matrix, far_matrix = np.split(self._positions[:, :-1], 2)
        embeddings = self._targets[:, :-1].T
        biases = self._targets[:, -1] + self._log_unigram
        far_factors, far_max = _stable_exp(
            self._contexts[:num_far_symbols] @ far_matrix @ embeddings
        )
        blocks = []
        for start in range(0, len(self._contexts), _CONTEXT_BATCH_SIZE):
            scores = (
                self._contexts[start : start + _CONTEXT_BATCH_SIZE]
                @ near_matrix
                @ embeddings
                + biases
            )
            near_factors, near_max = _stable_exp(scores)
            blocks.append(np.log(near_factors @ far_factors.T) + near_max + far_max.T)
        return np.concatenate(blocks)

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray, normalisers: np.ndarray
    ) -> np.ndarray:
        _, predictions = self._predict(contexts)
        scores = (
            np.einsum("nd,nd->n", predictions, self._targets.take(symbols, axis=0))
            + self._log_unigram[symbols]
        )
        return np.minimum(scores - normalisers[contexts[:, 0], contexts[:, 1]], 0)

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self._contexts.take(contexts, axis=0).reshape(
            len(contexts), 2 * self._width
        )
        predictions = inputs @ self._positions
        predictions[:, -1] = 1
        return inputs, predictions


def _nce_posterior(scores: np.ndarray, num_noise_samples: int) -> np.ndarray:
    return 1 / (1 + num_noise_samples * np.exp(-np.maximum(scores, -30)))


def _stable_exp(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row_max = scores.max(axis=1, keepdims=True)
    return np.exp(scores - row_max), row_max


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to the given rows, accumulating duplicates. Flattens first, as ``np.add.at`` is only fast in 1-D."""
    width = matrix.shape[1]
    np.add.at(
        matrix.reshape(-1),
        np.add.outer(row_indices.ravel() * width, np.arange(width)).ravel(),
        values.ravel(),
    )

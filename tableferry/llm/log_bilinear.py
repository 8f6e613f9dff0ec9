"""A log-bilinear trigram model over a bounded symbol vocabulary (Mnih and Hinton, 2007).

The embeddings of the two preceding symbols are summed into a prediction vector. A symbol's score is
the dot product of its embedding with that vector, plus a bias. Training uses noise-contrastive
estimation (Mnih and Teh, 2012) to avoid summing over the vocabulary; scoring normalises exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tableferry.llm.batches import logistic

_SYMBOLS_PER_MATMUL = 1024


@dataclass(frozen=True)
class LogBilinear:
    """Model parameters. ``vectors`` stacks the embeddings for positions t-2, t-1 and t, in order.

    The last column is the bias. It is fixed at 0.5 in context rows, so it sums to 1 in predictions.
    Scores are relative to ``noise``, the unigram distribution, which an untrained model follows.
    """

    vectors: np.ndarray
    noise: np.ndarray

    @classmethod
    def untrained(
        cls, n_contexts: int, noise: np.ndarray, dimensions: int
    ) -> LogBilinear:
        """Initialise a model with small random embeddings from a fixed seed."""
        shape = (2 * n_contexts + len(noise), dimensions + 1)
        vectors = np.random.default_rng(0).normal(0, 0.05, shape).astype(np.float32)
        vectors[:, -1] = np.where(np.arange(len(vectors)) < 2 * n_contexts, 0.5, 0)
        return cls(vectors, noise)

    @property
    def n_contexts(self) -> int:
        """The vocabulary size at each context position."""
        return (len(self.vectors) - len(self.noise)) // 2

    def rows_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Map a (3, n) array of symbols to row indices in ``vectors``."""
        return trigrams + self.n_contexts * np.arange(3)[:, None]

    def log_normalisers(self) -> np.ndarray:
        """Return the log-sum-exp of all symbol scores for every context.

        exp(score) factorises into one term per context position, so the sums for all contexts
        reduce to a single matrix product, computed in batches of symbols.
        """
        prev2, prev1, target = np.split(
            self.vectors, [self.n_contexts, 2 * self.n_contexts]
        )
        sums = np.zeros((self.n_contexts, self.n_contexts), np.float32)
        for start in range(0, len(target), _SYMBOLS_PER_MATMUL):
            batch = slice(start, start + _SYMBOLS_PER_MATMUL)
            weighted = np.exp(prev2 @ target[batch].T) * self.noise[batch].astype(
                np.float32
            )
            sums += weighted @ np.exp(target[batch] @ prev1.T)
        return np.log(sums)

    def log_probabilities(
        self, trigrams: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of P(third symbol | first two) for each trigram."""
        prev2, prev1, target = self.vectors.take(self.rows_of(trigrams), axis=0)
        scores = np.einsum("nd,nd->n", prev2 + prev1, target)
        return (
            np.log(self.noise)[trigrams[2]]
            + scores
            - log_normalisers[trigrams[0], trigrams[1]]
        )


class NoiseContrastiveTrainer:
    """Trains a copy of a model using noise-contrastive estimation and row-wise AdaGrad."""

    def __init__(
        self, model: LogBilinear, noise_samples: int, learning_rate: float, seed: int
    ):
        self.model = LogBilinear(model.vectors.copy(), model.noise)
        self._noise_samples = noise_samples
        self._learning_rate = learning_rate
        self._noise_bounds = np.cumsum(model.noise)[:-1]
        self._random = np.random.default_rng(seed)
        self._squared_slopes = np.ones(len(model.vectors))

    def learn(
        self, trigrams: np.ndarray, batch_size: int, group_size: int = 32
    ) -> None:
        """Train for one pass in random order. Trigrams in the same group share noise samples."""
        order = self._random.permutation(trigrams.shape[1])
        groups = np.resize(order, (-(-len(order) // group_size), group_size))
        rows = self.model.rows_of(trigrams)
        for start in range(0, len(groups), batch_size // group_size):
            self._step(rows[:, groups[start : start + batch_size // group_size]])

    def _step(self, rows: np.ndarray) -> None:
        vectors, logit_offset = self.model.vectors, np.float32(
            np.log(self._noise_samples)
        )
        draws = self._random.random((rows.shape[1], self._noise_samples))
        noise_rows = 2 * self.model.n_contexts + np.searchsorted(
            self._noise_bounds, draws
        )
        (prev2, prev1, target), noise = vectors.take(rows, axis=0), vectors.take(
            noise_rows, axis=0
        )
        prediction = prev2 + prev1

        target_error = logistic(
            logit_offset - np.einsum("gnd,gnd->gn", prediction, target)
        )[..., None]
        noise_error = -logistic(prediction @ noise.transpose(0, 2, 1) - logit_offset)
        context_grad = target_error * target + noise_error @ noise
        context_grad[..., -1] = 0
        noise_grad = noise_error.transpose(0, 2, 1) @ prediction

        updated_rows = np.concatenate([rows.ravel(), noise_rows.ravel()])
        grad_parts = [context_grad, context_grad, target_error * prediction, noise_grad]
        grad_columns = np.concatenate(
            [part.reshape(-1, vectors.shape[1]) for part in grad_parts]
        ).T
        grads = np.stack(
            [np.bincount(updated_rows, column, len(vectors)) for column in grad_columns]
        )
        self._squared_slopes += np.einsum("dr,dr->r", grads, grads)
        vectors += (grads * (self._learning_rate / np.sqrt(self._squared_slopes))).T

"""A small NumPy network that predicts a masked token's class from its left and right context."""

from dataclasses import dataclass
from math import prod

import numpy as np


@dataclass(frozen=True)
class WindowNetwork:
    """Network dimensions. Parameters are stored in one flat vector so they are easy to average.

    The context is ``window`` tokens on each side, drawn from a vocabulary of size ``inputs``. Their
    ``width``-dimensional embeddings are concatenated and passed through ``hidden`` ReLU units into
    a softmax over ``classes``.
    """

    inputs: int = 4096
    classes: int = 64
    window: int = 2
    width: int = 16
    hidden: int = 32

    def initial(self, class_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return randomly initialised parameters whose predictions equal the class priors."""
        size = sum(map(prod, self._shapes))
        parameters = (
            np.random.default_rng(seed).normal(0, 0.15, size).astype(np.float32)
        )
        *_, w_output, b_output = self._layers(parameters)
        w_output[:], b_output[:, 0] = 0, np.log(class_counts + 1e-6)
        return parameters

    def log_probabilities(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the target class for each row of ``contexts``."""
        _, _, logits = self._forward(parameters, contexts)
        target_logits = logits[targets, np.arange(len(targets))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over all examples."""
        embedded, hidden, logits = self._forward(parameters, contexts)
        grad_logits = np.exp(logits, out=logits)
        grad_logits /= grad_logits.sum(axis=0)
        grad_logits[targets, np.arange(len(targets))] -= 1
        _, w_hidden, _, w_output, _ = self._layers(parameters)
        grad_hidden = (w_output.T @ grad_logits) * (hidden > 0)
        grad_embeddings = np.zeros(self.inputs * self.width, parameters.dtype)
        indices = contexts.reshape(-1, 1) * self.width + np.arange(self.width)
        np.add.at(grad_embeddings, indices.ravel(), (grad_hidden.T @ w_hidden).ravel())
        dense_grads = [
            grad_hidden @ embedded,
            grad_hidden.sum(axis=1),
            grad_logits @ hidden.T,
        ]
        return np.concatenate(
            [grad_embeddings, *dense_grads, grad_logits.sum(axis=1)], axis=None
        )

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        hidden = self.hidden
        classes = self.classes
        context_dim = 2 * self.window * self.width
        dense_shapes = [
            (hidden, context_dim),
            (hidden, 1),
            (classes, hidden),
            (classes, 1),
        ]
        return [(self.inputs, self.width), *dense_shapes]

    def _layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        layers, start = [], 0
        for shape in self._shapes:
            layers.append(
                parameters[start : (start := start + prod(shape))].reshape(shape)
            )
        return layers

    def _forward(
        self, parameters: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass. Activations use a column per example for fast softmax reductions."""
        embeddings, w_hidden, b_hidden, w_output, b_output = self._layers(parameters)
        embedded = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.maximum(w_hidden @ embedded.T + b_hidden, 0)
        logits = w_output @ hidden
        logits += b_output
        logits -= logits.max(axis=0)
        return embedded, hidden, logits

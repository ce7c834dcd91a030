"""A neural network that predicts a word from its left and right context using a hierarchical softmax.

The root softmax predicts the word's class. Each word shape has a separately weighted softmax that predicts the branch.
Both levels are conditioned on the context. See Goodman, "Classes for Fast Maximum Entropy Training" (2001).
"""

from collections.abc import Iterator
from itertools import pairwise
from math import prod

import numpy as np

from authsift.llm.arrays import lengths_to_offsets
from authsift.llm.lexicon import BRANCHES, SHAPES, SYMBOLS, Lexicon

CONTEXT_OFFSETS = (-2, -1, 1, 2)
EMBEDDING, HIDDEN = 8, 32
# Node 0 is the root. Its class count equals the branch count of every other node.
NUM_NODES = 1 + SHAPES
LAYER_SHAPES = (
    (SYMBOLS, EMBEDDING),
    (HIDDEN, len(CONTEXT_OFFSETS) * EMBEDDING),
    (HIDDEN, 1),
    (NUM_NODES, BRANCHES, HIDDEN),
    (NUM_NODES, BRANCHES, 1),
)
NUM_WEIGHTS = sum(map(prod, LAYER_SHAPES))


class WindowNetwork:
    """A feed-forward network with context embeddings, one ReLU hidden layer and a softmax per node."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.astype(np.float32)
        parts = np.split(
            self.weights,
            lengths_to_offsets([prod(shape) for shape in LAYER_SHAPES])[1:-1],
        )
        (
            self.embeddings,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ) = map(np.reshape, parts, LAYER_SHAPES)

    @classmethod
    def untrained(cls, lexicon: Lexicon) -> "WindowNetwork":
        """Initialize a network that is equivalent to the unigram model."""
        network = cls(np.random.default_rng(0).normal(0, 0.2, NUM_WEIGHTS))
        counts = np.append(lexicon.class_counts(), lexicon.branch_counts()).reshape(
            network.output_bias.shape
        )
        network.output[:], network.output_bias[:] = 0, np.log(
            counts / counts.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray, branches: np.ndarray
    ) -> np.ndarray:
        """Return each word's class log-probability, plus its branch log-probability if it has a branch."""
        (_, activations), log_probs = self._hidden_layer(contexts), np.zeros(
            len(contexts)
        )
        for node, words, targets in _iter_node_visits(classes, branches):
            logits = self._logits(node, activations[words])
            log_probs[words] += logits[targets, np.arange(len(targets))] - np.log(
                np.exp(logits).sum(axis=0)
            )
        return log_probs

    def gradient(
        self, contexts: np.ndarray, classes: np.ndarray, branches: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the same layout as ``weights``."""
        inputs, activations = self._hidden_layer(contexts)
        grads = WindowNetwork(np.zeros(NUM_WEIGHTS, np.float32))
        grad_hidden = np.zeros_like(activations)
        for node, words, targets in _iter_node_visits(classes, branches):
            grad_output = self._logits(node, node_activations := activations[words])
            np.exp(grad_output, out=grad_output)
            grad_output *= 1 / (len(contexts) * grad_output.sum(axis=0))
            grad_output[targets, np.arange(len(targets))] -= 1 / len(contexts)
            grads.output[node], grads.output_bias[node, :, 0] = (
                grad_output @ node_activations,
                grad_output.sum(axis=1),
            )
            grad_hidden[words] += grad_output.T @ self.output[node]
        grad_hidden *= activations > 0
        grads.hidden[:], grads.hidden_bias[:, 0] = (
            grad_hidden.T @ inputs,
            grad_hidden.sum(axis=0),
        )
        symbols = contexts.ravel()
        grad_inputs = (grad_hidden @ self.hidden).reshape(-1, EMBEDDING)
        grads.embeddings[:] = np.column_stack(
            [np.bincount(symbols, column, SYMBOLS) for column in grad_inputs.T]
        )
        return grads.weights

    def _hidden_layer(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        return inputs, np.maximum(inputs @ self.hidden.T + self.hidden_bias.T, 0)

    def _logits(self, node: int, activations: np.ndarray) -> np.ndarray:
        logits = self.output[node] @ activations.T
        logits += self.output_bias[node]
        logits -= logits.max(axis=0)
        return logits


def _iter_node_visits(
    classes: np.ndarray, branches: np.ndarray
) -> Iterator[tuple[int, np.ndarray | slice, np.ndarray]]:
    """Yield each visited softmax node, the indices of the words routed through it, and their targets at that node."""
    yield 0, slice(None), classes
    nodes = (1 + branches // BRANCHES).astype(np.uint8)
    order = np.argsort(nodes, kind="stable")
    for node, (start, end) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(nodes)))
    ):
        if node and start < end:
            yield node, order[start:end], branches[order[start:end]] % BRANCHES

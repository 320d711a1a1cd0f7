"""A small causal self-attention network over subword ids, implemented in NumPy.

Token and position embeddings pass through one masked attention head and one hidden layer. The
output is a class-based softmax (Goodman, 2001): the network predicts the class of the next subword,
and corpus counts determine the distribution within each class. This gives every id an exact,
normalized probability at a cost independent of the vocabulary size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from matchlake.llm.batches import segment_sums
from matchlake.llm.subwords import BOUNDARY, ID_TYPE, PADDING

_WINDOWS_PER_BATCH = 160
_CLUSTERING_PASSES = 12
_SMOOTHING_COUNT = 1 / 16
# Bounding the logits prevents float32 overflow without having to find and subtract the maximum.
_MAX_ATTENTION_BITS = 30
_MAX_OUTPUT_LOGIT = 64
# exp2 is twice as fast as exp, and the change of base can be applied to the small weight matrices.
_BITS_PER_NAT = math.log2(math.e)


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture hyperparameters.

    Attributes:
        window: Context window length, in subwords.
        stride: Number of trailing positions predicted per window. The rest overlap the previous
            window, so each subword is predicted once, with more than ``window - stride`` subwords
            of context.
        inputs: Number of input embeddings. The most frequent ids get their own; the rest share one.
        width: Embedding dimension.
        hidden: Number of hidden units.
        classes: Number of output classes.
    """

    window: int = 32
    stride: int = 24
    inputs: int = 1024
    width: int = 16
    hidden: int = 16
    classes: int = 48

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("The stride must be between 1 and the window")

    @property
    def matrices(self) -> list[tuple[int, int]]:
        """The shape of each field of :class:`Weights`."""
        rows = self.inputs, self.window, self.width, self.hidden, self.hidden
        return [*((count, self.width) for count in rows), (self.classes, self.hidden)]


class Weights(NamedTuple):
    """Matrix views into a flat vector of parameters or gradients."""

    embedding: np.ndarray
    position: np.ndarray
    # With a single head, the key and value projections are absorbed into the next two matrices.
    query: np.ndarray
    from_context: np.ndarray
    from_token: np.ndarray
    output: np.ndarray

    @classmethod
    def within(cls, vector: np.ndarray, config: NetworkConfig) -> "Weights":
        """Split a flat vector into matrix views with the shapes given by ``config``."""
        ends = np.cumsum([rows * columns for rows, columns in config.matrices])
        return cls(*map(np.reshape, np.split(vector, ends[:-1]), config.matrices))


class Vocabulary(NamedTuple):
    """Each id's embedding row, output class and log unigram probability, plus the class priors."""

    row: np.ndarray
    output_class: np.ndarray
    log_share: np.ndarray
    class_share: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, valid_mask: np.ndarray, config: NetworkConfig
    ) -> "Vocabulary":
        """Rank and cluster the ids in ``valid_mask`` by ``counts[id, previous id's group]``.

        Ids with similar preceding ids share a class, which limits information loss within a class.
        """
        totals = counts.sum(axis=1)
        ranked_ids = np.argsort(-totals, kind="stable")
        seen_ids = ranked_ids[: max(np.count_nonzero(totals), config.classes)]
        context_counts = counts[seen_ids]
        output_class = np.zeros(len(counts), np.intp)
        centroids = context_counts[: config.classes] + 0.5
        for _ in range(_CLUSTERING_PASSES):
            scores = (
                context_counts
                @ np.log(centroids / centroids.sum(axis=1, keepdims=True)).T
            )
            output_class[seen_ids] = scores.argmax(axis=1)
            centroids.fill(0.5)
            np.add.at(centroids, output_class[seen_ids], context_counts)
        unigram_probs = (totals + _SMOOTHING_COUNT) * valid_mask
        unigram_probs /= unigram_probs.sum()
        # Padding is never scored, but must not belong to a class with zero probability.
        output_class[PADDING] = output_class[BOUNDARY]
        return cls(
            np.minimum(np.argsort(ranked_ids), config.inputs - 1),
            output_class,
            np.log(np.where(valid_mask, unigram_probs, 1)),
            np.bincount(output_class, unigram_probs, config.classes).astype(np.float32),
        )


class _Activations(NamedTuple):
    inputs: np.ndarray
    tokens: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    attention_sums: np.ndarray
    contexts: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    odds_sums: np.ndarray


class Network:
    """A self-attention language model. Parameters are randomly initialized unless provided."""

    def __init__(
        self,
        config: NetworkConfig,
        vocabulary: Vocabulary,
        parameters: np.ndarray | None = None,
    ):
        if parameters is None:
            num_parameters = sum(rows * columns for rows, columns in config.matrices)
            parameters = np.random.default_rng(0).normal(0, 0.1, num_parameters)
        self.shape, self.vocabulary = config, vocabulary
        self.parameters = parameters.astype(np.float32)
        self._causal = np.tri(config.window, dtype=np.float32)[-config.stride :]
        self._embedding_cells = np.arange(config.inputs * config.width).reshape(
            -1, config.width
        )

    def log10_probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the log10 probability of each text (packed ids), including its end token."""
        weights = Weights.within(self.parameters, self.shape)
        vocabulary = self.vocabulary
        windows, starts, offsets = self._windows(texts)
        sums = np.zeros(len(starts))
        for batch in _batch_slices(len(starts)):
            ids = windows[starts[batch]].astype(np.intp)
            acts = self._forward(weights, ids)
            targets = ids[:, -self.shape.stride :].ravel()
            odds = acts.odds.take(_cells(vocabulary.output_class[targets]))
            log_probs = vocabulary.log_share[targets] + (
                np.log(odds) - np.log(acts.odds_sums)
            )
            sums[batch] = (
                (log_probs * (targets != PADDING)).reshape(len(ids), -1).sum(axis=1)
            )
        return segment_sums(sums, offsets) / np.log(10)

    def trained(self, texts: Sequence[bytes], passes: int, rate: float) -> "Network":
        """Return a copy trained on ``texts`` with Adam, decaying the learning rate to zero."""
        network = Network(self.shape, self.vocabulary, self.parameters)
        gradient, first_moment, second_moment = np.zeros(
            (3, len(self.parameters)), np.float32
        )
        weights, grads = (
            Weights.within(v, self.shape) for v in (network.parameters, gradient)
        )
        windows, starts, _ = self._windows(texts)
        shuffled_starts = np.random.default_rng(0).permutation(np.tile(starts, passes))
        max_weight = _MAX_OUTPUT_LOGIT / self.shape.hidden
        for step, batch in enumerate(_batch_slices(len(shuffled_starts)), start=1):
            self.differentiate(
                weights, windows[shuffled_starts[batch]].astype(np.intp), grads
            )
            # The epsilon terms keep the moments of unused rows from decaying into slow denormals.
            first_moment += 0.1 * (gradient + 1e-20 - first_moment)
            second_moment += 0.01 * (gradient * gradient + 1e-8 - second_moment)
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = (
                rate * (1 - batch.start / len(shuffled_starts)) * bias_correction
            )
            network.parameters -= step_size * first_moment / np.sqrt(second_moment)
            weights.output.clip(-max_weight, max_weight, out=weights.output)
        return network

    def differentiate(self, weights: Weights, ids: np.ndarray, grads: Weights) -> None:
        """Write the negative log-likelihood gradient for a batch of windows into ``grads``."""
        config, vocabulary = self.shape, self.vocabulary
        acts = self._forward(weights, ids)
        targets = ids[:, -config.stride :].ravel()
        classes = vocabulary.output_class[targets]
        loss_mask = targets != PADDING
        # A logit's gradient is odds * class prior / odds sum, minus 1 for the target class.
        # The prior and the normalizer are applied to the smaller matrices on either side.
        priors = vocabulary.class_share
        scales = loss_mask / acts.odds_sums
        acts.odds.ravel()[_cells(classes)] -= (
            acts.odds_sums * loss_mask / priors[classes]
        )
        grads.output[:] = acts.odds @ (acts.hidden * scales).T * priors[:, None]
        d_hidden = (weights.output.T * priors) @ acts.odds
        d_hidden *= scales
        d_hidden *= np.subtract(
            1, np.square(acts.hidden, out=acts.hidden), out=acts.hidden
        )
        grads.from_token[:] = d_hidden @ acts.tokens
        grads.from_context[:] = d_hidden @ acts.contexts

        d_weighted = d_hidden.T @ weights.from_context / acts.attention_sums
        d_sums = _row_sums(d_weighted * acts.contexts).reshape(len(ids), -1, 1)
        batch_shape = len(ids), config.stride, config.width
        d_weighted = d_weighted.reshape(batch_shape)
        d_scores = d_weighted @ acts.keys
        d_scores -= d_sums
        d_scores *= acts.attention
        d_queries = (d_scores @ acts.inputs).reshape(acts.tokens.shape)
        grads.query[:] = acts.tokens.T @ d_queries

        d_tokens = d_queries @ weights.query.T.copy()
        d_tokens += d_hidden.T @ weights.from_token
        d_inputs = acts.attention.mT @ d_weighted
        d_inputs += d_scores.mT @ (acts.tokens @ weights.query).reshape(batch_shape)
        d_inputs[:, -config.stride :] += d_tokens.reshape(batch_shape)
        grads.position[:] = d_inputs.sum(axis=0)
        embedding_indices = self._embedding_cells.take(
            vocabulary.row[ids[:, :-1]], axis=0
        )
        grads.embedding.fill(0)
        np.add.at(grads.embedding.ravel(), embedding_indices.ravel(), d_inputs.ravel())

    def _forward(self, weights: Weights, ids: np.ndarray) -> _Activations:
        """Run the forward pass on a batch. From the hidden layer on, predictions are columns."""
        config = self.shape
        inputs = weights.embedding.take(self.vocabulary.row[ids[:, :-1]], axis=0)
        inputs += weights.position
        tokens = inputs[:, -config.stride :].reshape(-1, config.width)
        queries = tokens @ (weights.query * _BITS_PER_NAT)
        keys = inputs.mT.copy()
        attention = queries.reshape(len(ids), config.stride, config.width) @ keys
        attention.clip(-_MAX_ATTENTION_BITS, _MAX_ATTENTION_BITS, out=attention)
        np.exp2(attention, out=attention)
        attention *= self._causal
        sums = _row_sums(attention.reshape(-1, config.window))
        contexts = (attention @ inputs).reshape(tokens.shape) / sums
        hidden = weights.from_token @ tokens.T
        hidden += weights.from_context @ contexts.T
        np.tanh(hidden, out=hidden)
        # The unnormalized factor by which the context scales each class's prior.
        odds = (weights.output * _BITS_PER_NAT) @ hidden
        np.exp2(odds, out=odds)
        totals = self.vocabulary.class_share @ odds
        return _Activations(
            inputs, tokens, keys, attention, sums, contexts, hidden, odds, totals
        )

    def _windows(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build sliding windows over the texts and return ``(view, starts, offsets)``.

        The windows of text i are ``view[starts[offsets[i]:offsets[i + 1]]]``. Each also includes
        the next id, which is its final target.
        """
        window = self.shape.window
        stride = self.shape.stride
        boundary, padding = (
            np.array(token, ID_TYPE).tobytes() for token in (BOUNDARY, PADDING)
        )
        prefix_length = window - stride + 1
        parts = []
        window_counts = [0]
        for text in texts:
            full_windows, remainder = divmod(len(text) // len(boundary), stride)
            parts += (
                boundary * prefix_length,
                text,
                boundary,
                padding * (stride - remainder - 1),
            )
            window_counts.append(full_windows + 1)
        stream = np.frombuffer(b"".join(parts) + padding * (window + 1), ID_TYPE)
        text_indices = np.repeat(np.arange(len(texts)), window_counts[1:])
        starts = stride * np.arange(len(text_indices)) + prefix_length * text_indices
        return sliding_window_view(stream, window + 1), starts, np.cumsum(window_counts)


def _batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(i, i + _WINDOWS_PER_BATCH) for i in range(0, count, _WINDOWS_PER_BATCH)
    )


def _cells(rows: np.ndarray) -> np.ndarray:
    """Return the flat index of element ``(rows[j], j)`` for each column ``j`` of a matrix."""
    return rows * len(rows) + np.arange(len(rows))


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Return row sums as a column. For short rows, matmul is several times faster than ``sum``."""
    return (matrix @ np.ones(matrix.shape[1], matrix.dtype))[:, None]

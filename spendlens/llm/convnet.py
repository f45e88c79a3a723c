"""A small convolutional text classifier: hashed embeddings, filters of several widths, max pooling, one logit.

A word's embedding is the sum of its hash bucket embeddings, one for the word and one for each of
its stems, so an unseen inflection stays close to the forms seen in training.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np

from spendlens.llm.words import KarpRabin, hash_words, splitmix64

_WORDS_PER_BLOCK = 2**15
_DEDUP_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class NetworkSettings:
    hash_bits: int = 22
    stems: tuple[int, ...] = (4, 5, 7)
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 1000
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """Classifier weights. Hash bucket ``buckets[i]`` maps to ``embeddings[i + 1]``; all others map to the zero row."""

    settings: NetworkSettings
    buckets: np.ndarray
    embeddings: np.ndarray
    # Shape: (taps, filters, dimensions). Taps beyond a filter's width stay zero.
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        bucket_to_row = _build_embedding_index(self.buckets, self.settings)
        scores = [np.zeros(0)]
        for batch in _hash_to_buckets(texts, self.settings):
            pooled = self._pooled(
                *_pack_sequences(
                    [bucket_to_row[text] for text in batch], len(self.filters)
                )
            )
            scores.append(self._head(pooled)[1])
        return np.concatenate(scores)

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Return the gradients for ``dense_weights``, the embedding row indices selected by max pooling,
        and the gradients for those rows.
        """
        rows, offsets = _pack_sequences(texts, len(self.filters))
        feature_maps = self._feature_maps(rows)
        max_indices = np.stack(
            [
                start + feature_maps[:, start:end].argmax(1)
                for start, end in pairwise(offsets)
            ]
        )
        hidden, predictions = self._head(
            feature_maps[np.arange(len(feature_maps)), max_indices]
        )

        grad_logits = (predictions - labels) / len(labels)
        grad_pooled = grad_logits[:, None] * self.output * (hidden > 0)
        selected_rows = rows[max_indices[:, :, None] + np.arange(len(self.filters))]
        grad_filters = np.einsum(
            "bf,bftd->tfd", grad_pooled, self.embeddings[selected_rows].sum(3)
        )
        grad_words = np.einsum("bf,tfd->bftd", grad_pooled, self.filters)
        dense_grads = [
            grad_filters * _filter_mask(self.settings),
            grad_pooled.sum(0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        ]
        return (
            dense_grads,
            selected_rows,
            grad_words[:, :, :, None] * (selected_rows > 0)[..., None],
        )

    @property
    def dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def _feature_maps(self, rows: np.ndarray) -> np.ndarray:
        """Compute each filter's response to each window of words."""
        word_vectors = sum(self.embeddings.take(column, axis=0) for column in rows.T)
        num_windows = len(rows) - len(self.filters) + 1
        return sum(
            weights @ word_vectors[tap : tap + num_windows].T
            for tap, weights in enumerate(self.filters)
        )

    def _pooled(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Max-pool each filter's responses per text, in blocks whose size does not depend on text length."""
        pooled = np.full((len(offsets) - 1, len(self.output)), -np.inf, np.float32)
        for start in range(0, offsets[-1], _WORDS_PER_BLOCK):
            end = min(start + _WORDS_PER_BLOCK, offsets[-1])
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            feature_maps = self._feature_maps(rows[start : end + len(self.filters) - 1])
            block_max = np.maximum.reduceat(
                feature_maps, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            pooled[text_slice] = np.maximum(pooled[text_slice], block_max.T)
        return pooled

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        return hidden, np.exp(
            -np.logaddexp(0, -((hidden * self.output).sum(1) + self.output_bias))
        )


def train(
    texts: Iterable[bytes], labels: Sequence[int], settings: NetworkSettings
) -> Network:
    """Fit a network by mini-batch gradient descent, using Adam for the dense weights and SGD for the embeddings.

    SGD updates a word in proportion to how often it receives a gradient, so rare words are not memorized.
    If the training data does not contain both classes, training is skipped and every text scores 0.
    """
    examples, targets = _drop_near_duplicates(
        (text for batch in _hash_to_buckets(texts, settings) for text in batch), labels
    )
    rng = np.random.default_rng(settings.seed)
    network = _init_network(examples, targets, settings, rng)
    if len(set(targets)) < 2:
        network.output_bias[:] = -np.inf
        return network

    bucket_to_row = _build_embedding_index(network.buckets, settings)
    for example in examples:
        example[:] = bucket_to_row[example]
    moments = [np.zeros((2, *weights.shape)) for weights in network.dense_weights]
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(len(examples), size=settings.batch_size)
        dense_grads, rows, embedding_grads = network.gradients(
            [examples[i] for i in batch_indices], targets[batch_indices]
        )
        np.subtract.at(
            network.embeddings,
            rows,
            (settings.embedding_rate * embedding_grads).astype(np.float32),
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network.dense_weights, dense_grads, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-4
            weights -= (
                settings.learning_rate * first_moment / (1 - 0.9**step) / denominator
            )

    # Quantize so that filter responses are exact in float32 and a score cannot depend on a text's position in its batch.
    for weights, scale in ((network.embeddings, 2**8), (network.filters, 2**7)):
        weights[:] = np.round(weights * scale) / scale
    return network


def _hash_to_buckets(
    texts: Iterable[bytes], settings: NetworkSettings
) -> Iterator[list[np.ndarray]]:
    """Yield batches of texts, with each text encoded as one row of hash buckets per word."""
    for words in hash_words(texts, settings.stems):
        buckets = (words.hashes >> np.uint64(64 - settings.hash_bits)).astype(np.int32)
        yield np.split(buckets, words.bounds[1:-1])


def _drop_near_duplicates(
    texts: Iterable[np.ndarray], labels: Sequence[int]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Deduplicate texts by label and shingle MinHash. Duplicates would make all of their words look predictive."""
    unique_texts = {}
    for text, label in zip(texts, labels):
        shingles = KarpRabin(splitmix64(text[:, 0].astype(np.uint64))).windows(
            _DEDUP_SHINGLE_WORDS
        )
        unique_texts.setdefault(
            (label, shingles.min() if len(shingles) else text.tobytes()), text
        )
    return list(unique_texts.values()), np.array(
        [label for label, _ in unique_texts], np.int64
    )


def _init_network(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> Network:
    """Initialize embeddings and filters randomly, setting one embedding dimension to each bucket's lift for label 1.

    Max pooling backpropagates to only one window per filter. With fully random initialization, that
    window would rarely contain the few predictive words of a long text.
    """
    buckets, lift = _compute_bucket_lift(texts, labels, settings)
    embeddings = rng.normal(0, 0.01, (len(buckets) + 1, settings.dimensions)).astype(
        np.float32
    )
    embeddings[1:, 0] = lift
    embeddings[0] = 0
    mask = _filter_mask(settings)
    num_filters = mask.shape[1]
    filters = rng.normal(0, 0.3, (len(mask), num_filters, settings.dimensions))
    filters[:, :, 0] += 1 / mask.sum(0).T
    return Network(
        settings,
        buckets,
        embeddings,
        (filters * mask).astype(np.float32),
        filter_bias=np.zeros(num_filters, np.float32),
        output=np.full(num_filters, 4 / num_filters, np.float32),
        output_bias=np.full(1, -3, np.float32),
    )


def _compute_bucket_lift(
    texts: Sequence[np.ndarray], labels: np.ndarray, settings: NetworkSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets found in multiple positive texts, with a lower bound on their normalized lift over the prior."""
    doc_counts = np.zeros(2**settings.hash_bits, np.int32)
    for text in compress(texts, labels == 1):
        doc_counts[text.ravel()] += 1
    buckets = np.flatnonzero(doc_counts > 1)
    positives = doc_counts[buckets]
    for text in compress(texts, labels == 0):
        doc_counts[text.ravel()] += 1
    total = doc_counts[buckets]
    pos_rate = positives / total
    # Lower bound of the Wilson score interval with z = 3.
    lower_bound = (
        pos_rate
        + 4.5 / total
        - 3 * np.sqrt(pos_rate * (1 - pos_rate) / total + 2.25 / total**2)
    ) / (1 + 9 / total)
    prior = labels.sum() / (len(labels) + 1)
    return buckets, np.maximum(lower_bound - prior, 0) / (1 - prior)


def _filter_mask(settings: NetworkSettings) -> np.ndarray:
    """Return a mask that is 1 for taps within their filter's width and 0 elsewhere."""
    widths = np.repeat(settings.widths, settings.filters_per_width)
    return (np.arange(widths.max())[:, None] < widths)[:, :, None].astype(np.float32)


def _build_embedding_index(
    buckets: np.ndarray, settings: NetworkSettings
) -> np.ndarray:
    bucket_to_row = np.zeros(2**settings.hash_bits, np.int32)
    bucket_to_row[buckets] = np.arange(1, len(buckets) + 1)
    return bucket_to_row


def _pack_sequences(
    texts: Sequence[np.ndarray], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with padding so no window spans two of them. Return the rows and each text's window offset."""
    padding = np.zeros((width, texts[0].shape[1]), np.int32)
    rows = np.concatenate(
        [padding[1:], *(part for text in texts for part in (text, padding))]
    )
    return rows, np.cumsum([0, *(len(text) + width for text in texts)])

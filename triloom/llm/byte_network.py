"""NumPy training and inference for a small convolutional text classifier over UTF-8 bytes.

Each text is split into overlapping chunks. A chunk is scored by convolution, max pooling and a hidden layer, and
the chunk logits are averaged to give one probability per text. Byte-level input needs no vocabulary, so all
languages and non-linguistic noise are handled the same way.
"""

from dataclasses import dataclass

import numpy as np

from triloom.llm.batches import lengths_to_offsets, parent_indices, concat_ranges

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
FILTER_BYTES = 5
NUM_FILTERS = 24
HIDDEN_UNITS = 24

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
# Reference lengths for the text length features appended to each chunk's pooled activations.
_LENGTH_SCALES = np.array([64, 256, 1024], np.float32)
_CHUNKS_IN_CACHE = 16
_CHUNKS_PER_PASS = 4096
_UNTRAINED_LOGIT = 2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with Adam. Each step resamples at most ``chunks_per_text`` chunks per text."""

    steps: int = 400
    texts_per_step: int = 32
    chunks_per_text: int = 4
    learning_rate: float = 0.02
    seed: int = 0


def chunk_counts(lengths: np.ndarray) -> np.ndarray:
    """Return the number of chunks for each text length. An empty text gets one chunk of padding."""
    return 1 + -(-np.maximum(lengths - CHUNK_BYTES, 0) // CHUNK_STRIDE)


def extract_chunks(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, chunk_idx: np.ndarray
) -> np.ndarray:
    """Return a matrix whose column ``i`` is chunk ``chunk_idx[i]`` of the text at ``starts[i]``.

    The last chunk is aligned with the end of its text. Texts shorter than one chunk are padded.
    """
    offsets = (
        np.clip(lengths - CHUNK_BYTES, 0, chunk_idx * CHUNK_STRIDE)
        + np.arange(CHUNK_BYTES)[:, None]
    )
    if not len(data):
        return np.full(offsets.shape, _PADDING, np.uint8)
    return np.where(
        offsets < lengths, data.take(starts + offsets, mode="clip"), np.uint8(_PADDING)
    )


class ByteNetwork:
    """Byte-level CNN. Convolving one-hot bytes is a sum of table lookups, so ``filters`` has one table per offset."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        num_inputs = NUM_FILTERS + len(_LENGTH_SCALES)
        initial_weights = {
            "filters": rng.normal(0, 0.1, (FILTER_BYTES, 256, NUM_FILTERS)),
            "hidden": rng.normal(0, num_inputs**-0.5, (num_inputs, HIDDEN_UNITS)),
            "hidden_bias": np.zeros(HIDDEN_UNITS),
            "output": np.zeros(HIDDEN_UNITS),
            "output_bias": np.full(1, _UNTRAINED_LOGIT),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text in a ragged byte array, using all of its chunks."""
        lengths = np.diff(offsets)
        counts = chunk_counts(lengths)
        text_idx = parent_indices(lengths_to_offsets(counts))
        chunk_idx = concat_ranges(np.zeros_like(counts), counts)
        chunk_logits = np.empty(len(text_idx))
        for start in range(0, len(text_idx), _CHUNKS_PER_PASS):
            batch = slice(start, start + _CHUNKS_PER_PASS)
            chunks = extract_chunks(
                data,
                offsets[text_idx[batch]],
                lengths[text_idx[batch]],
                chunk_idx[batch],
            )
            pooled = np.concatenate(
                [activations.max(axis=0) for activations in self._convolve(chunks)]
            )
            chunk_logits[batch] = (
                self._judge(pooled, lengths[text_idx[batch]])[1]
                @ self.weights["output"]
            )
        return self._combine(chunk_logits, text_idx, counts)

    def fit(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> None:
        """Minimize log loss on the texts in a ragged byte array, using Adam with a learning rate decaying to zero."""
        if not len(labels):
            return
        rng = np.random.default_rng(config.seed)
        moment1, moment2 = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, config.steps + 1):
            batch_idx = rng.integers(len(labels), size=config.texts_per_step)
            lengths = offsets[batch_idx + 1] - offsets[batch_idx]
            total_chunks = chunk_counts(lengths)
            counts = np.minimum(total_chunks, config.chunks_per_text)
            text_idx = parent_indices(lengths_to_offsets(counts))
            strata = concat_ranges(np.zeros_like(counts), counts) + rng.random(
                len(text_idx)
            )
            chunk_idx = (strata * (total_chunks / counts)[text_idx]).astype(np.int64)
            chunks = extract_chunks(
                data, offsets[batch_idx][text_idx], lengths[text_idx], chunk_idx
            )
            learning_rate = config.learning_rate * min(
                1, 2 * (1 - (step - 1) / config.steps)
            )
            for name, gradient in self.gradients(
                chunks, counts, lengths, labels[batch_idx]
            ).items():
                moment1[name] += 0.1 * (gradient - moment1[name])
                moment2[name] += 0.001 * (gradient**2 - moment2[name])
                denominator = np.sqrt(moment2[name] / (1 - 0.999**step)) + 1e-4
                self.weights[name] -= (
                    learning_rate * moment1[name] / (1 - 0.9**step) / denominator
                )

    def gradients(
        self,
        chunks: np.ndarray,
        counts: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss, keyed by weight name. Text ``i`` has ``counts[i]`` chunks."""
        text_idx = parent_indices(lengths_to_offsets(counts))
        pooled, max_idx = [], []
        for activations in self._convolve(chunks):
            pooled.append(activations.max(axis=0))
            max_idx.append(activations.argmax(axis=0))
        inputs, hidden = self._judge(np.concatenate(pooled), lengths[text_idx])
        grad_logits = (
            self._combine(hidden @ self.weights["output"], text_idx, counts) - labels
        ) / len(labels)
        grad_chunk_logits = (grad_logits / counts)[text_idx]
        grad_preactivation = np.outer(grad_chunk_logits, self.weights["output"]) * (
            1 - hidden**2
        )
        grad_pooled = grad_preactivation @ self.weights["hidden"][:NUM_FILTERS].T

        # Max pooling propagates gradients only to the bytes in each filter's highest-activation window.
        max_idx = np.concatenate(max_idx)
        columns = np.arange(len(text_idx))[:, None]
        grad_filters = np.zeros(self.weights["filters"].shape)
        for offset in range(FILTER_BYTES):
            np.add.at(
                grad_filters[offset],
                (chunks[max_idx + offset, columns], np.arange(NUM_FILTERS)),
                grad_pooled,
            )
        return {
            "filters": grad_filters,
            "hidden": inputs.T @ grad_preactivation,
            "hidden_bias": grad_preactivation.sum(axis=0),
            "output": grad_chunk_logits @ hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray):
        """Yield activations of shape (position, chunk, filter) in batches small enough to fit in the CPU cache."""
        num_positions = CHUNK_BYTES - FILTER_BYTES + 1
        tables = self.weights["filters"]
        for start in range(0, chunks.shape[1], _CHUNKS_IN_CACHE):
            batch = chunks[:, start : start + _CHUNKS_IN_CACHE].astype(np.intp)
            activations = tables[0].take(batch[:num_positions], axis=0)
            for offset in range(1, FILTER_BYTES):
                activations += tables[offset].take(
                    batch[offset : offset + num_positions], axis=0
                )
            yield activations

    def _judge(
        self, pooled: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.hstack(
            [pooled, 2 * np.tanh(np.log((lengths[:, None] + 1) / _LENGTH_SCALES))]
        )
        return inputs, np.tanh(
            inputs @ self.weights["hidden"] + self.weights["hidden_bias"]
        )

    def _combine(
        self, chunk_logits: np.ndarray, text_idx: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        logits = (
            np.bincount(text_idx, chunk_logits, len(counts)) / counts
            + self.weights["output_bias"]
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)

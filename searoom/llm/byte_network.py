"""Byte-level CNN classifier with multi-width filters, max pooling and a softmax output."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from searoom.llm.optimiser import Parameters, minimise

FILTER_WIDTHS = (2, 3, 4, 5)
SPAN = max(FILTER_WIDTHS)
EMBEDDING_SIZE = 8
# Number of convolution positions per window; the remaining bytes overlap the next window.
STRIDE = 64
WINDOWS_PER_BATCH = 128

SPACE = ord(" ")
# Maps ASCII uppercase letters to lowercase and control characters to spaces.
CASE_FOLD_TABLE = bytes(max(byte, SPACE) for byte in bytes(range(256)).lower())
IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-length windows covering every byte, and each window's source text index."""
    window_counts = [len(text) // STRIDE + 1 for text in texts]
    padded = [
        (b" " + text).ljust(n * STRIDE + SPAN - 1)
        for text, n in zip(texts, window_counts)
    ]
    buffer = np.frombuffer(b"".join(padded).translate(CASE_FOLD_TABLE), np.uint8)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    offsets = np.arange(len(text_indices)) * STRIDE + text_indices * (SPAN - 1)
    return sliding_window_view(buffer, STRIDE + SPAN - 1)[offsets], text_indices


def _convolve(params: Parameters, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the input byte spans and the feature maps, indexed by position and window."""
    spans = sliding_window_view(windows.T, SPAN, axis=0)
    patches = params["embedding"].take(spans, axis=0).reshape(-1, SPAN * EMBEDDING_SIZE)
    return spans, (patches @ params["filters"]).reshape(STRIDE, len(windows), -1)


def _classify(
    params: Parameters, feature_maps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pooled = np.maximum(feature_maps.max(axis=0) + params["filter_bias"], 0)
    logits = pooled @ params["output"] + params["output_bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def class_probabilities(params: Parameters, windows: np.ndarray) -> np.ndarray:
    """Return the softmax output for each window, computed in batches that fit the CPU cache.

    The last batch is padded to full size so floating-point rounding does not depend on batching.
    """
    padded = np.pad(windows, ((0, -len(windows) % WINDOWS_PER_BATCH), (0, 0)))
    batches = padded.reshape(-1, WINDOWS_PER_BATCH, windows.shape[1])
    outputs = [_classify(params, _convolve(params, batch)[1])[1] for batch in batches]
    return np.concatenate(outputs)[: len(windows)]


def loss_gradients(
    params: Parameters, windows: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute the mean cross-entropy gradients. Only each filter's argmax position contributes."""
    row_indices = np.arange(len(windows))
    spans, feature_maps = _convolve(params, windows)
    pooled, grad_logits = _classify(params, feature_maps)
    grad_logits[row_indices, labels] -= 1
    grad_logits /= len(windows)
    grad_pooled = grad_logits @ params["output"].T * (pooled > 0)

    max_spans = spans[feature_maps.argmax(axis=0), row_indices[:, None]]
    patches = params["embedding"][max_spans].reshape(*pooled.shape, -1)
    grad_embedded = (grad_pooled[:, :, None] * params["filters"].T).reshape(
        -1, EMBEDDING_SIZE
    )
    return {
        "embedding": np.column_stack(
            [np.bincount(max_spans.ravel(), x, 256) for x in grad_embedded.T]
        ),
        "filters": np.einsum("wfk,wf->kf", patches, grad_pooled),
        "filter_bias": grad_pooled.sum(axis=0),
        "output": pooled.T @ grad_logits,
        "output_bias": grad_logits.sum(axis=0),
    }


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int,
) -> Parameters:
    """Train a network on windows labelled 0, 1, ..., using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    # All filters share one matrix; weights beyond a filter's width are masked to zero.
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    filter_mask = np.repeat(np.arange(SPAN), EMBEDDING_SIZE)[:, None] < widths
    initial_params = {
        "embedding": rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
        "filters": rng.normal(0, 0.2, filter_mask.shape) * filter_mask,
        "filter_bias": np.zeros(len(widths)),
        "output": rng.normal(0, 0.1, (len(widths), len(class_counts))),
        "output_bias": np.zeros(len(class_counts)),
    }
    sampling_probs = 1 / (class_counts[labels] * len(class_counts))

    def compute_batch_gradients(params: Parameters) -> Parameters:
        batch_indices = rng.choice(len(windows), WINDOWS_PER_BATCH, p=sampling_probs)
        # Truncate about half of the windows so the network learns to classify very short texts.
        lengths = rng.integers(SPAN, 2 * STRIDE, (WINDOWS_PER_BATCH, 1))
        batch = np.where(
            np.arange(windows.shape[1]) < lengths, windows[batch_indices], SPACE
        )
        grads = loss_gradients(params, batch, labels[batch_indices])
        return {**grads, "filters": grads["filters"] * filter_mask}

    float32_params = {
        name: values.astype(np.float32) for name, values in initial_params.items()
    }
    return minimise(float32_params, compute_batch_gradients, steps, rate=0.03)

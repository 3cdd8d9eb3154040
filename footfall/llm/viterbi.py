"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

from footfall.llm.texts import RaggedArray


def viterbi_decode(
    scores: np.ndarray, symbols: RaggedArray, switch_penalty: float
) -> np.ndarray:
    """Return a label per symbol, maximising each sequence's sum of `scores[label, symbol]` minus
    switch penalties. Ties are broken by switching as late as possible and using the lowest label.

    All sequences are decoded together. They are packed in time-major order, longest first, so the
    sequences still active at each time step form a contiguous slice.
    """
    lengths = symbols.lengths
    rank = np.argsort(np.argsort(-lengths, stable=True))
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = np.cumsum(active_counts) - active_counts
    packed_indices = starts[symbols.positions()] + np.repeat(rank, lengths)
    steps = list(zip(starts.tolist(), starts[1:].tolist(), active_counts[1:].tolist()))

    packed_symbols = np.empty_like(symbols.values)
    packed_symbols[packed_indices] = symbols.values
    trellis = scores.take(packed_symbols, axis=1)
    for prev_start, start, count in steps:
        prev_scores = trellis[:, prev_start : prev_start + count]
        trellis[:, start : start + count] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -switch_penalty
        )

    labels = trellis.argmax(axis=0)
    within_penalty = trellis > trellis.max(axis=0) - switch_penalty
    for prev_start, start, count in reversed(steps):
        next_labels = labels[start : start + count]
        keep_label = within_penalty[
            next_labels, np.arange(prev_start, prev_start + count)
        ]
        np.copyto(
            labels[prev_start : prev_start + count], next_labels, where=keep_label
        )
    return labels[packed_indices]

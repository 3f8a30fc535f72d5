"""Banded local alignment of two token sequences."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align(
    template: np.ndarray, text: np.ndarray, min_offset: int, max_offset: int
) -> np.ndarray:
    """Return (template index, text index) rows for matching tokens in the best local alignment.

    Uses Smith-Waterman (1981), restricted to pairs where text index minus template index is between
    ``min_offset`` and ``max_offset`` inclusive. Runs in O(template length * band width) regardless of text length.
    """
    band_width = max_offset - min_offset + 1
    text_indices = np.arange(len(template))[:, None] + np.arange(
        min_offset, max_offset + 1
    )
    is_match = (
        (text_indices >= 0)
        & (text_indices < len(text))
        & (text.take(text_indices, mode="clip") == template[:, None])
    )
    substitution_scores = np.where(is_match, MATCH, MISMATCH)
    gap_penalties = GAP * np.arange(band_width)
    # Each column is one diagonal: a match or mismatch stays on it, and a gap moves to an adjacent one.
    scores = np.zeros((len(template) + 1, band_width + 1), np.int32)
    for prev_row, row, substitution_row in zip(scores, scores[1:], substitution_scores):
        candidate_scores = np.maximum(
            np.maximum(prev_row[:-1] + substitution_row, prev_row[1:] + GAP), 0
        )
        row[:-1] = (
            np.maximum.accumulate(candidate_scores - gap_penalties) + gap_penalties
        )

    pairs = []
    row, diagonal = divmod(int(scores.argmax()), band_width + 1)
    while score := scores[row, diagonal]:
        if score == scores[row - 1, diagonal] + substitution_scores[row - 1, diagonal]:
            row -= 1
            if is_match[row, diagonal]:
                pairs.append((row, text_indices[row, diagonal]))
        elif score == scores[row - 1, diagonal + 1] + GAP:
            row, diagonal = row - 1, diagonal + 1
        else:
            diagonal -= 1
    return np.array(pairs[::-1], np.int64).reshape(-1, 2)

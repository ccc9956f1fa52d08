"""Vectorized Viterbi decoding (Viterbi, 1967) for a batch of sentences."""

import numpy as np

# Sentinel tag for the start and end of a sentence.
BOUNDARY_TAG = 0


def viterbi_decode(
    tags: np.ndarray,
    scores: np.ndarray,
    token_bounds: np.ndarray,
    sentence_bounds: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return each token's candidate index on the highest-scoring path through its sentence.

    A path's score is the sum of its candidate and transition scores. Tokens with one candidate
    are the same on every path, so only the runs of ambiguous tokens between them are searched.
    All runs are decoded together, one token per step. Ties go to the earlier candidate.
    """
    n_candidates = np.diff(token_bounds)
    offsets = token_bounds[:-1]
    best_path = np.zeros(len(n_candidates), np.int32)
    ambiguous = np.flatnonzero(n_candidates > 1)
    is_boundary = np.zeros(len(n_candidates) + 1, bool)
    is_boundary[sentence_bounds] = True
    has_prev = (np.diff(ambiguous, prepend=-2) == 1) & ~is_boundary[ambiguous]
    has_next = np.roll(has_prev, -1)

    candidates = np.arange(n_candidates.max(initial=1))
    is_valid = candidates < n_candidates[ambiguous, None]
    flat_indices = offsets[ambiguous, None] + candidates * is_valid
    candidate_tags = tags[flat_indices]
    path_scores = np.where(is_valid, scores[flat_indices], -np.inf)
    prev_tags = np.where(is_boundary[:-1], BOUNDARY_TAG, np.roll(tags[offsets], 1))[
        ambiguous, None
    ]
    next_tags = np.where(is_boundary[1:], BOUNDARY_TAG, np.roll(tags[offsets], -1))[
        ambiguous, None
    ]
    path_scores[~has_prev] += transitions[prev_tags, candidate_tags][~has_prev]
    path_scores[~has_next] += transitions[candidate_tags, next_tags][~has_next]

    backpointers = np.zeros_like(candidate_tags)
    pos = np.flatnonzero(~has_prev)
    while len(pos := pos[has_next[pos]] + 1):
        step_scores = (
            path_scores[pos - 1, :, None]
            + transitions[
                candidate_tags[pos - 1, :, None], candidate_tags[pos, None, :]
            ]
        )
        backpointers[pos] = step_scores.argmax(1)
        path_scores[pos] += step_scores.max(1)

    best_candidates = path_scores.argmax(1)
    pos = np.flatnonzero(~has_next)
    while len(pos := pos[has_prev[pos]] - 1):
        best_candidates[pos] = backpointers[pos + 1, best_candidates[pos + 1]]
    best_path[ambiguous] = best_candidates
    return best_path

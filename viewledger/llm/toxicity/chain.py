"""Exact forward-backward inference for a linear-chain CRF with two tags, clean and toxic.

Each text is treated as padded with clean tags, so it has equally many clean-to-toxic and
toxic-to-clean transitions. The four transition weights therefore reduce to a single toxic-to-toxic
weight (*cohesion*) and a bias that is absorbed into the emission weights.
"""

import numpy as np

_MAX_LOG_ODDS = 30.0


def marginals(
    emissions: np.ndarray, cohesion: float, is_text_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability that each token is toxic, and that it and the next in its text both are.

    `emissions` holds the per-token log odds. Multiple texts are processed in one batch: the chain
    resets wherever `is_text_start` is set, which must include the first token.
    """
    emission_odds = np.exp(emissions.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transition_factor = np.exp(cohesion)
    has_prev = 1.0 - is_text_start
    has_next = np.roll(has_prev, -1)
    forward = _solve_odds_recurrence(
        emission_odds * transition_factor * has_prev, emission_odds, has_prev
    )
    backward = _solve_odds_recurrence(
        (emission_odds * transition_factor * has_next)[::-1],
        emission_odds[::-1],
        has_next[::-1],
    )[::-1]
    token_odds = forward * backward / emission_odds
    next_backward = np.roll(backward, -1) * has_next
    pair_weight = forward * transition_factor * next_backward
    return token_odds / (1 + token_odds), pair_weight / (
        1 + forward + next_backward + pair_weight
    )


def _solve_odds_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve `r[t] = (a[t] r[t-1] + b[t]) / (c[t] r[t-1] + 1)`, starting from 0.

    Two steps compose into one of the same form, which allows a prefix scan: combine adjacent steps,
    solve the half-length recurrence, then fill in the skipped positions. This takes O(n) work and
    O(log n) recursive calls.
    """
    if len(b) <= 1:
        return b
    even = slice(0, len(b) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    odds = np.empty(len(b))
    odds[0] = b[0]
    odds[odd] = _solve_odds_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    prev_odds = odds[1:-1:2]
    odds[2::2] = (a[2::2] * prev_odds + b[2::2]) / (c[2::2] * prev_odds + 1)
    return odds

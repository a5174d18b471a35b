"""Interpolated estimate of P(w3 | w1, w2), following Thede and Harper (ACL 1999).

The expressions read six count columns:

    n3  the trigram w1 w2 w3        c2  the bigram w1 w2
    n2  the bigram w2 w3            c1  the unigram w2
    n1  the unigram w3              c0  all tokens

The higher an n-gram's count, the more weight its estimate gets over the lower-order estimates.
Probabilities are not normalized, so they need not sum to 1 within a context.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, log, try_divide, when

DivideFn = Callable[[str, str], Column]


def confidence(count_col: str) -> Column:
    """Return the interpolation weight (ln(n+1)+1) / (ln(n+1)+2): 0.5 for n = 0, null for n < 0."""
    n = col(count_col).cast("double")
    log_count = log(n + 1)
    return when(n >= 0, (log_count + 1) / (log_count + 2))


def divide_or_zero(numerator: str, divisor: str) -> Column:
    """Divide, returning 0 for a null input or a zero divisor (an unseen history)."""
    return coalesce(try_divide(numerator, divisor), lit(0.0))


def interpolation_terms(divide: DivideFn = try_divide) -> dict[str, Column]:
    """Return the weighted trigram, bigram and unigram terms that sum to the probability."""
    k2, k3 = confidence("n2"), confidence("n3")
    return {
        "trigram_term": k3 * divide("n3", "c2"),
        "bigram_term": (1 - k3) * k2 * divide("n2", "c1"),
        "unigram_term": (1 - k3) * (1 - k2) * divide("n1", "c0"),
    }


def probability(divide: DivideFn = try_divide) -> Column:
    """Return the probability; by default null for a zero divisor or a negative n2 or n3."""
    trigram_term, bigram_term, unigram_term = interpolation_terms(divide).values()
    return trigram_term + bigram_term + unigram_term


def fallback_probability() -> Column:
    """Return the backoff probability, interpolated from bigram and unigram counts only."""
    k2 = confidence("n2")
    return k2 * try_divide("n2", "c1") + (1 - k2) * try_divide("n1", "c0")

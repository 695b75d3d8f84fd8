"""Formulas on win probabilities."""

DEFAULT_PROBABILITY = 0.5
# Predictions stay this far from 0 and 1, so that one confident miss cannot dominate the log loss.
CLIP_BOUND = 0.05
# The smallest chance that the log loss charges for.
PROBABILITY_EPSILON = 1e-15


def double_literal(value: float | None) -> str:
    """An exact SQL literal of type double; a bare `0.5` would be a decimal."""
    return "CAST(NULL AS double)" if value is None else f"({float(value)!r}D)"


def sigmoid(logit: str) -> str:
    """The probability with the given log odds."""
    return f"(1D / (1D + exp(-({logit}))))"


def clip(chance: str, bound: float = CLIP_BOUND) -> str:
    """Limit a chance to [bound, 1 - bound]. Null stays null, unlike with `least` and `greatest`."""
    low = double_literal(bound)
    high = double_literal(1 - bound)
    return f"CASE WHEN {chance} < {low} THEN {low} WHEN {chance} > {high} THEN {high} ELSE {chance} END"


def fill_missing_probability(chance: str) -> str:
    """An unknown chance counts as even."""
    return f"coalesce({chance}, {double_literal(DEFAULT_PROBABILITY)})"


def win_fraction(wins: str, losses: str) -> str:
    """The share of games won, null without games."""
    return f"try_divide({wins}, {wins} + {losses})"


def log_loss(chance: str, happened: str = "result = 1") -> str:
    """One row's log loss: minus the logarithm of the chance that was given to the actual outcome."""
    return f"-ln(greatest(if({happened}, {chance}, 1D - ({chance})), {double_literal(PROBABILITY_EPSILON)}))"

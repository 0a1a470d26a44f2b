"""Business rules that derive columns of the curated tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Play classes: the first needle found (case-insensitively) in the raw play
# type text decides the class; no match, or no type, is 'Other'.
PLAY_CLASS_RULES: tuple[tuple[str, str], ...] = (
    ("pass", "Pass"),
    ("run", "Run"),
    ("punt", "Punt"),
    ("field goal", "Field Goal"),
)
OTHER_CLASS = "Other"
PLAY_CLASSES: tuple[str, ...] = tuple(label for _, label in PLAY_CLASS_RULES) + (OTHER_CLASS,)

# Momentum weights: a scoring play counts 7, else a turnover counts 3, else 0.
SCORING_MOMENTUM = 7
TURNOVER_MOMENTUM = 3

TIE = "Tie"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def winner_team(name1, score1, name2, score2) -> Column:
    """Name of the side with the strictly higher score, else 'Tie' (NULL scores too)."""
    s1, s2 = _col(score1), _col(score2)
    return (
        F.when(s1 > s2, _col(name1))
        .when(s2 > s1, _col(name2))
        .otherwise(F.lit(TIE))
    )


def play_type_simple(play_type, rules=PLAY_CLASS_RULES) -> Column:
    """Simplified play class by ordered, case-insensitive substring rules."""
    low = F.lower(_col(play_type))
    out = None
    for needle, label in rules:
        cond = low.contains(needle)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(OTHER_CLASS))


def momentum_score(scoring, turnover) -> Column:
    """7 for a scoring play, else 3 for a turnover, else 0; NULL flags count as false."""
    return (
        F.when(_col(scoring), F.lit(SCORING_MOMENTUM))
        .when(_col(turnover), F.lit(TURNOVER_MOMENTUM))
        .otherwise(F.lit(0))
    )

"""Column-level helpers: lenient parsing of raw text and the curation rules."""

from huddle.functions.parse import (
    format_stamp,
    path_stamp,
    path_stamp_text,
    stamp_to_timestamp,
    to_bool,
    to_int,
    to_utc_timestamp_iso,
)
from huddle.functions.rules import (
    PLAY_CLASS_RULES,
    PLAY_CLASSES,
    momentum_score,
    play_type_simple,
    winner_team,
)

__all__ = [
    "PLAY_CLASSES",
    "PLAY_CLASS_RULES",
    "format_stamp",
    "momentum_score",
    "path_stamp",
    "path_stamp_text",
    "play_type_simple",
    "stamp_to_timestamp",
    "to_bool",
    "to_int",
    "to_utc_timestamp_iso",
    "winner_team",
]

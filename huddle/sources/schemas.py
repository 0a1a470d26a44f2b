"""Declared schemas of the raw documents and of the curated and warehouse tables.

Raw documents are read with schemas whose leaves are all text: a field that is
sometimes a JSON number and sometimes a string then never breaks the read, and
a field missing from a whole batch simply reads as NULL. Typing happens after
parsing, with the lenient helpers of ``huddle.functions``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One scoreboard event (a game as of the time the scoreboard was fetched).
EVENT_DDL = (
    "STRUCT<id: STRING, date: STRING, "
    "season: STRUCT<year: STRING>, week: STRUCT<number: STRING>, "
    "competitions: ARRAY<STRUCT<competitors: ARRAY<STRUCT<"
    "team: STRUCT<id: STRING, displayName: STRING, abbreviation: STRING>, "
    "score: STRING>>>>, "
    "status: STRUCT<type: STRUCT<description: STRING>>>"
)

# A landed scoreboard file: the feed response wrapped in a small envelope.
RAW_GAMES_DDL = (
    "requested_date_range STRING, max_games_requested STRING, "
    f"scoreboard_response STRUCT<events: ARRAY<{EVENT_DDL}>>"
)

# A scoreboard response as the feed sends it, without the envelope.
SCOREBOARD_RESPONSE_DDL = f"events ARRAY<{EVENT_DDL}>"

# One play of a game summary.
PLAY_DDL = (
    "STRUCT<id: STRING, sequenceNumber: STRING, type: STRUCT<text: STRING>, "
    "text: STRING, awayScore: STRING, homeScore: STRING, "
    "period: STRUCT<number: STRING>, clock: STRUCT<displayValue: STRING>, "
    "scoringPlay: STRING, "
    "start: STRUCT<down: STRING, distance: STRING, yardLine: STRING>, "
    "end: STRUCT<down: STRING, distance: STRING, yardLine: STRING>, "
    "statYardage: STRING, possession: STRUCT<id: STRING>, "
    "isTurnover: STRING, wallclock: STRING>"
)

# A game summary document (landed as-is, no envelope).
RAW_PLAYS_DDL = (
    "header STRUCT<id: STRING>, "
    f"drives STRUCT<previous: ARRAY<STRUCT<id: STRING, plays: ARRAY<{PLAY_DDL}>>>>"
)

GAME_COLUMNS: tuple[str, ...] = (
    "game_id", "game_date", "season", "week",
    "team1_id", "team1_name", "team1_abbr", "team1_score",
    "team2_id", "team2_name", "team2_abbr", "team2_score",
    "game_status", "dt", "winner_team",
)

PLAY_COLUMNS: tuple[str, ...] = (
    "game_id", "drive_id", "play_id", "play_text", "period", "clock",
    "start_down", "start_distance", "start_yardline",
    "end_down", "end_distance", "end_yardline",
    "home_score", "away_score", "scoring_play", "yards_gained",
    "possession_team_id", "play_type", "play_sequence", "is_turnover",
    "wallclock", "dt", "play_type_simple", "momentum_score",
)

_S, _I, _B = T.StringType(), T.IntegerType(), T.BooleanType()
_TS, _D = T.TimestampType(), T.DateType()

GAMES_SCHEMA = T.StructType([
    T.StructField("game_id", _S), T.StructField("game_date", _TS),
    T.StructField("season", _I), T.StructField("week", _I),
    T.StructField("team1_id", _S), T.StructField("team1_name", _S),
    T.StructField("team1_abbr", _S), T.StructField("team1_score", _I),
    T.StructField("team2_id", _S), T.StructField("team2_name", _S),
    T.StructField("team2_abbr", _S), T.StructField("team2_score", _I),
    T.StructField("game_status", _S), T.StructField("dt", _D),
    T.StructField("winner_team", _S),
])

PLAYS_SCHEMA = T.StructType([
    T.StructField("game_id", _S), T.StructField("drive_id", _S),
    T.StructField("play_id", _S), T.StructField("play_text", _S),
    T.StructField("period", _I), T.StructField("clock", _S),
    T.StructField("start_down", _I), T.StructField("start_distance", _I),
    T.StructField("start_yardline", _I), T.StructField("end_down", _I),
    T.StructField("end_distance", _I), T.StructField("end_yardline", _I),
    T.StructField("home_score", _I), T.StructField("away_score", _I),
    T.StructField("scoring_play", _B), T.StructField("yards_gained", _I),
    T.StructField("possession_team_id", _S), T.StructField("play_type", _S),
    T.StructField("play_sequence", _I), T.StructField("is_turnover", _B),
    T.StructField("wallclock", _TS), T.StructField("dt", _D),
    T.StructField("play_type_simple", _S), T.StructField("momentum_score", _I),
])

# Warehouse staging columns, in table order, with their length bounds
# (None = not a string). The bounds are the declared VARCHAR sizes.
STG_FACT_GAMES: tuple[tuple[str, str, int | None], ...] = (
    ("game_id", "STRING", 32), ("game_date", "TIMESTAMP", None),
    ("season", "INT", None), ("week", "INT", None),
    ("team1_id", "STRING", 32), ("team1_name", "STRING", 200),
    ("team1_abbr", "STRING", 20), ("team1_score", "INT", None),
    ("team2_id", "STRING", 32), ("team2_name", "STRING", 200),
    ("team2_abbr", "STRING", 20), ("team2_score", "INT", None),
    ("game_status", "STRING", 100), ("winner_team", "STRING", 200),
)

STG_FACT_PLAYS: tuple[tuple[str, str, int | None], ...] = (
    ("drive_id", "STRING", 32), ("play_id", "STRING", 32),
    ("play_text", "STRING", 5000), ("period", "INT", None),
    ("clock", "STRING", 20), ("home_score", "INT", None),
    ("away_score", "INT", None), ("scoring_play", "BOOLEAN", None),
    ("possession_team_id", "STRING", 32), ("play_type", "STRING", 200),
    ("yards_gained", "INT", None), ("is_turnover", "BOOLEAN", None),
    ("play_sequence", "INT", None), ("momentum_score", "INT", None),
    ("play_type_simple", "STRING", 50),
)

STG_GAME_COLUMNS = tuple(name for name, _, _ in STG_FACT_GAMES)
STG_PLAY_COLUMNS = tuple(name for name, _, _ in STG_FACT_PLAYS)

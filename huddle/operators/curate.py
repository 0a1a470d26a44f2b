"""Curation: flatten raw scoreboard and summary documents into games and plays.

The flow per table is parse (declared text schema) → unnest with positions →
project and type every column → keep the newest version per key → derive.

Dedup keeps, per key, the candidate from the newest stamp, then the later
position in the document. It is expressed as ``row_number() = 1`` over a
window so Spark plans a map-side ``WindowGroupLimit`` before the shuffle: each
map task forwards at most one candidate per key. That matters because a busy
game is re-landed hundreds of times, so one (game, play) key can have a huge
number of identical candidates; they collapse before they are shuffled.
Columns are typed before the shuffle, so the exchange carries ints, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.parse import to_bool, to_int, to_utc_timestamp_iso
from huddle.functions.rules import momentum_score, play_type_simple, winner_team
from huddle.sources.schemas import GAME_COLUMNS, PLAY_COLUMNS

# Columns of a game candidate before the derived dt and winner_team.
GAME_VALUE_COLUMNS: tuple[str, ...] = tuple(
    c for c in GAME_COLUMNS if c not in ("dt", "winner_team")
)
# Columns of a play candidate before the derived dt, class and momentum.
PLAY_VALUE_COLUMNS: tuple[str, ...] = tuple(
    c for c in PLAY_COLUMNS if c not in ("dt", "play_type_simple", "momentum_score")
)


def unnest_events(docs: DataFrame) -> DataFrame:
    """One row per scoreboard event, with its 0-based position.

    A document with a NULL or empty ``events`` array (or that failed to parse)
    still gives one row, with NULL ``event`` and ``event_pos``.
    """
    return docs.select(
        "path", "stamp",
        F.posexplode_outer("doc.scoreboard_response.events").alias("event_pos", "event"),
    )


def project_games(events: DataFrame) -> DataFrame:
    """Typed game columns of each event; sides are competitors 0 and 1 of competition 0."""
    e = F.col("event")
    competitors = F.get(e.getField("competitions"), 0).getField("competitors")

    def side(i: int, prefix: str) -> list[Column]:
        c = F.get(competitors, i)
        team = c.getField("team")
        return [
            team.getField("id").alias(f"{prefix}_id"),
            team.getField("displayName").alias(f"{prefix}_name"),
            team.getField("abbreviation").alias(f"{prefix}_abbr"),
            to_int(c.getField("score")).alias(f"{prefix}_score"),
        ]

    return events.select(
        "path", "stamp", "event_pos",
        e.getField("id").alias("game_id"),
        to_utc_timestamp_iso(e.getField("date")).alias("game_date"),
        to_int(e.getField("season").getField("year")).alias("season"),
        to_int(e.getField("week").getField("number")).alias("week"),
        *side(0, "team1"),
        *side(1, "team2"),
        e.getField("status").getField("type").getField("description").alias("game_status"),
    )


def game_candidates(docs: DataFrame) -> DataFrame:
    """Every event of every parsed scoreboard document as a typed game candidate.

    Columns: path, stamp, event_pos and the 13 game value columns.
    """
    return project_games(unnest_events(docs))


def keep_latest(candidates: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key (NULL keys form one group): the first row in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        candidates.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def dedup_games(candidates: DataFrame) -> DataFrame:
    """Newest stamp first (NULL stamps last), then the later event position, then path."""
    return keep_latest(
        candidates,
        ["game_id"],
        [
            F.col("stamp").desc_nulls_last(),
            F.col("event_pos").desc_nulls_last(),
            F.col("path").desc_nulls_last(),
        ],
    )


def derive_game_columns(games: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add dt (UTC day of kickoff) and the winner, in the curated column order.

    ``keep`` names extra columns (such as the stamp) carried after them.
    """
    return games.select(
        *GAME_VALUE_COLUMNS,
        F.to_date("game_date").alias("dt"),
        winner_team("team1_name", "team1_score", "team2_name", "team2_score").alias("winner_team"),
        *keep,
    )


def curate_games(docs: DataFrame) -> DataFrame:
    """Parsed scoreboard documents → one curated row per game (15 columns)."""
    return derive_game_columns(dedup_games(game_candidates(docs)))


def unnest_plays(docs: DataFrame) -> DataFrame:
    """One row per play, carrying the game id, the drive and both positions.

    A document without drives, a drive without plays and an invalid document
    each keep one row with NULL play fields.
    """
    drives = docs.select(
        "path", "stamp",
        F.col("doc.header.id").alias("game_id"),
        F.posexplode_outer("doc.drives.previous").alias("drive_pos", "drive"),
    )
    return drives.select(
        "path", "stamp", "game_id", "drive_pos",
        F.col("drive.id").alias("drive_id"),
        F.posexplode_outer("drive.plays").alias("play_pos", "play"),
    )


def project_plays(plays: DataFrame) -> DataFrame:
    """Typed play columns (the 21 value columns of the curated plays)."""
    p = F.col("play")

    def leaf(*names: str) -> Column:
        c = p
        for n in names:
            c = c.getField(n)
        return c

    return plays.select(
        "path", "stamp", "drive_pos", "play_pos",
        "game_id", "drive_id",
        leaf("id").alias("play_id"),
        leaf("text").alias("play_text"),
        to_int(leaf("period", "number")).alias("period"),
        leaf("clock", "displayValue").alias("clock"),
        to_int(leaf("start", "down")).alias("start_down"),
        to_int(leaf("start", "distance")).alias("start_distance"),
        to_int(leaf("start", "yardLine")).alias("start_yardline"),
        to_int(leaf("end", "down")).alias("end_down"),
        to_int(leaf("end", "distance")).alias("end_distance"),
        to_int(leaf("end", "yardLine")).alias("end_yardline"),
        to_int(leaf("homeScore")).alias("home_score"),
        to_int(leaf("awayScore")).alias("away_score"),
        to_bool(leaf("scoringPlay")).alias("scoring_play"),
        to_int(leaf("statYardage")).alias("yards_gained"),
        leaf("possession", "id").alias("possession_team_id"),
        leaf("type", "text").alias("play_type"),
        to_int(leaf("sequenceNumber")).alias("play_sequence"),
        to_bool(leaf("isTurnover")).alias("is_turnover"),
        to_utc_timestamp_iso(leaf("wallclock")).alias("wallclock"),
    )


def play_candidates(docs: DataFrame) -> DataFrame:
    """Every play of every parsed summary document as a typed candidate.

    Columns: path, stamp, drive_pos, play_pos and the 21 play value columns.
    """
    return project_plays(unnest_plays(docs))


def play_version_order() -> list[Column]:
    """Newest version first: stamp, then drive position, then play position."""
    return [
        F.col("stamp").desc_nulls_last(),
        F.col("drive_pos").desc_nulls_last(),
        F.col("play_pos").desc_nulls_last(),
        F.col("path").desc_nulls_last(),
    ]


def dedup_plays(candidates: DataFrame) -> DataFrame:
    """Newest stamp, then later drive, then later play position, per (game_id, play_id)."""
    return keep_latest(candidates, ["game_id", "play_id"], play_version_order())


def derive_play_columns(plays: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add dt (UTC day of the wall clock), the play class and momentum (then ``keep``)."""
    return plays.select(
        *PLAY_VALUE_COLUMNS,
        F.to_date("wallclock").alias("dt"),
        play_type_simple("play_type").alias("play_type_simple"),
        momentum_score("scoring_play", "is_turnover").alias("momentum_score"),
        *keep,
    )


def curate_plays(docs: DataFrame) -> DataFrame:
    """Parsed summary documents → one curated row per (game_id, play_id) (24 columns)."""
    return derive_play_columns(dedup_plays(play_candidates(docs)))


# Reference SQL (DuckDB) for the curated tables, computed straight from the
# raw tables with DuckDB's own JSON functions. Tests compare the Spark
# curation with it; other reference queries build on these two.

_SQL_STAMP = (
    "strptime(NULLIF(regexp_extract(path, '^.*([0-9]{8}T[0-9]{6}Z)', 1), ''), '%Y%m%dT%H%M%SZ')"
)


def _sql_int(x: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST(trim({x}) AS DECIMAL(38, 6))) AS INTEGER)"


def _sql_bool(x: str) -> str:
    return f"(CASE lower({x}) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def _sql_ts(x: str) -> str:
    s = f"trim({x})"
    shape = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
    with_seconds = (
        f"regexp_replace(regexp_replace({s}, "
        r"'^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', '\1T\2:00\3'), "
        r"'^(\d{4}-\d{2}-\d{2}) ', '\1T')"
    )
    zoned = f"(CASE WHEN regexp_matches({with_seconds}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') " \
            f"THEN {with_seconds} ELSE {with_seconds} || 'Z' END)"
    return (
        f"(CASE WHEN regexp_matches({s}, '{shape}') "
        f"THEN timezone('UTC', TRY_CAST({zoned} AS TIMESTAMPTZ)) END)"
    )


def _sql_str(j: str, path: str) -> str:
    return f"json_extract_string({j}, '{path}')"


def game_events_sql(source: str, events_path: str, stamp: str, path: str) -> str:
    """DuckDB SQL: one row per event (NULL event for a document without any) of ``source``."""
    return f"""
WITH docs AS (
  SELECT {path} AS path, {stamp} AS stamp,
         CASE WHEN json_valid(body) THEN json_extract(body, '{events_path}') END AS evs
  FROM {source}
), events AS (
  SELECT path, stamp,
         unnest(CASE WHEN len(evs) > 0 THEN evs ELSE [NULL::JSON] END) AS e,
         unnest(CASE WHEN len(evs) > 0 THEN range(len(evs)) ELSE [NULL::BIGINT] END) AS event_pos
  FROM docs
)
SELECT * FROM events
"""


GAME_EVENTS_SQL = game_events_sql("raw_game_files", "$.scoreboard_response.events[*]", _SQL_STAMP, "path")


def game_candidates_sql(events_sql: str) -> str:
    """DuckDB SQL: typed game candidates of the events of ``events_sql``."""
    return f"""
WITH events AS ({events_sql}), candidates AS (
  SELECT path, stamp, event_pos,
    {_sql_str('e', '$.id')} AS game_id,
    {_sql_ts(_sql_str('e', '$.date'))} AS game_date,
    {_sql_int(_sql_str('e', '$.season.year'))} AS season,
    {_sql_int(_sql_str('e', '$.week.number'))} AS week,
    {_sql_str('e', '$.competitions[0].competitors[0].team.id')} AS team1_id,
    {_sql_str('e', '$.competitions[0].competitors[0].team.displayName')} AS team1_name,
    {_sql_str('e', '$.competitions[0].competitors[0].team.abbreviation')} AS team1_abbr,
    {_sql_int(_sql_str('e', '$.competitions[0].competitors[0].score'))} AS team1_score,
    {_sql_str('e', '$.competitions[0].competitors[1].team.id')} AS team2_id,
    {_sql_str('e', '$.competitions[0].competitors[1].team.displayName')} AS team2_name,
    {_sql_str('e', '$.competitions[0].competitors[1].team.abbreviation')} AS team2_abbr,
    {_sql_int(_sql_str('e', '$.competitions[0].competitors[1].score'))} AS team2_score,
    {_sql_str('e', '$.status.type.description')} AS game_status
  FROM events
)
SELECT * FROM candidates
"""


GAME_CANDIDATES_SQL = game_candidates_sql(GAME_EVENTS_SQL)

CURATED_GAMES_SQL = f"""
WITH candidates AS ({GAME_CANDIDATES_SQL}), latest AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY game_id
    ORDER BY stamp DESC NULLS LAST, event_pos DESC NULLS LAST, path DESC NULLS LAST) = 1
)
SELECT game_id, game_date, season, week, team1_id, team1_name, team1_abbr, team1_score,
       team2_id, team2_name, team2_abbr, team2_score, game_status,
       CAST(game_date AS DATE) AS dt,
       CASE WHEN team1_score > team2_score THEN team1_name
            WHEN team2_score > team1_score THEN team2_name ELSE 'Tie' END AS winner_team
FROM latest
"""

PLAY_ROWS_SQL = f"""
WITH docs AS (
  SELECT path, {_SQL_STAMP} AS stamp,
         CASE WHEN json_valid(body) THEN {_sql_str('body', '$.header.id')} END AS game_id,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.drives.previous[*]') END AS dl
  FROM raw_play_files
), drives AS (
  SELECT path, stamp, game_id,
         unnest(CASE WHEN len(dl) > 0 THEN dl ELSE [NULL::JSON] END) AS d,
         unnest(CASE WHEN len(dl) > 0 THEN range(len(dl)) ELSE [NULL::BIGINT] END) AS drive_pos
  FROM docs
), drive_plays AS (
  SELECT path, stamp, game_id, drive_pos, {_sql_str('d', '$.id')} AS drive_id,
         json_extract(d, '$.plays[*]') AS pl
  FROM drives
), plays AS (
  SELECT path, stamp, game_id, drive_pos, drive_id,
         unnest(CASE WHEN len(pl) > 0 THEN pl ELSE [NULL::JSON] END) AS p,
         unnest(CASE WHEN len(pl) > 0 THEN range(len(pl)) ELSE [NULL::BIGINT] END) AS play_pos
  FROM drive_plays
)
SELECT * FROM plays
"""

PLAY_CANDIDATES_SQL = f"""
WITH plays AS ({PLAY_ROWS_SQL}), candidates AS (
  SELECT path, stamp, drive_pos, play_pos, game_id, drive_id,
    {_sql_str('p', '$.id')} AS play_id,
    {_sql_str('p', '$.text')} AS play_text,
    {_sql_int(_sql_str('p', '$.period.number'))} AS period,
    {_sql_str('p', '$.clock.displayValue')} AS clock,
    {_sql_int(_sql_str('p', '$.start.down'))} AS start_down,
    {_sql_int(_sql_str('p', '$.start.distance'))} AS start_distance,
    {_sql_int(_sql_str('p', '$.start.yardLine'))} AS start_yardline,
    {_sql_int(_sql_str('p', '$.end.down'))} AS end_down,
    {_sql_int(_sql_str('p', '$.end.distance'))} AS end_distance,
    {_sql_int(_sql_str('p', '$.end.yardLine'))} AS end_yardline,
    {_sql_int(_sql_str('p', '$.homeScore'))} AS home_score,
    {_sql_int(_sql_str('p', '$.awayScore'))} AS away_score,
    {_sql_bool(_sql_str('p', '$.scoringPlay'))} AS scoring_play,
    {_sql_int(_sql_str('p', '$.statYardage'))} AS yards_gained,
    {_sql_str('p', '$.possession.id')} AS possession_team_id,
    {_sql_str('p', '$.type.text')} AS play_type,
    {_sql_int(_sql_str('p', '$.sequenceNumber'))} AS play_sequence,
    {_sql_bool(_sql_str('p', '$.isTurnover'))} AS is_turnover,
    {_sql_ts(_sql_str('p', '$.wallclock'))} AS wallclock
  FROM plays
)
SELECT * FROM candidates
"""

CURATED_PLAYS_SQL = f"""
WITH candidates AS ({PLAY_CANDIDATES_SQL}), latest AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id
    ORDER BY stamp DESC NULLS LAST, drive_pos DESC NULLS LAST, play_pos DESC NULLS LAST,
             path DESC NULLS LAST) = 1
)
SELECT game_id, drive_id, play_id, play_text, period, clock, start_down, start_distance,
       start_yardline, end_down, end_distance, end_yardline, home_score, away_score, scoring_play,
       yards_gained, possession_team_id, play_type, play_sequence, is_turnover, wallclock,
       CAST(wallclock AS DATE) AS dt,
       CASE WHEN contains(lower(play_type), 'pass') THEN 'Pass'
            WHEN contains(lower(play_type), 'run') THEN 'Run'
            WHEN contains(lower(play_type), 'punt') THEN 'Punt'
            WHEN contains(lower(play_type), 'field goal') THEN 'Field Goal'
            ELSE 'Other' END AS play_type_simple,
       CASE WHEN scoring_play THEN 7 WHEN is_turnover THEN 3 ELSE 0 END AS momentum_score
FROM latest
"""

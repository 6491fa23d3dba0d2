"""Data-quality jobs over tracking and the dimension tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators import quality, repair
from huddle.plans.features import SNAPS_CTE
from huddle.session import new_work_dir
from huddle.sources import load_tables
from huddle.sources.sinks import write_table


def quarantine_tracking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking rows the feature jobs cannot use, with the failed checks."""
    t = load_tables(spark, data_dir)
    quarantined, _ = quality.split_quarantine(t.tracking, t.plays, t.players)
    return quarantined


def write_quarantine(spark: SparkSession, data_dir: str, quarantine_path: str, clean_path: str) -> None:
    """Write quarantined rows (with reasons) and the remaining clean frame table.

    The tagged rows are computed once and kept for both writes.
    """
    t = load_tables(spark, data_dir)
    tagged = quality.quarantine_reasons(t.tracking, t.plays, t.players).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(tagged.where(F.size("reasons") > 0), quarantine_path)
        write_table(tagged.where(F.size("reasons") == 0).drop("reasons"), clean_path)
    finally:
        tagged.unpersist()


def tracking_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking keys on more than one row, and whether the copies differ."""
    return quality.tracking_key_conflicts(load_tables(spark, data_dir).tracking)


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct, repeated and conflicting keys of each dimension table."""
    t = load_tables(spark, data_dir)
    return quality.dimension_key_check(
        {"plays": t.plays, "players": t.players, "player_play": t.player_play, "games": t.games}
    )


def orphan_tracking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking rows of unknown plays or players, and plays never tracked."""
    t = load_tables(spark, data_dir)
    return quality.orphan_tracking_rows(t.tracking, t.plays, t.players)


def midnight_split_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays whose frames fall on more than one calendar date."""
    return quality.midnight_split_plays(load_tables(spark, data_dir).tracking)


def plays_without_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-dates that have tracking rows but no snap event."""
    return quality.plays_without_snap(load_tables(spark, data_dir).tracking)


def dedupe_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking with exact repeated rows removed."""
    return quality.dedupe_tracking(load_tables(spark, data_dir).tracking)


def write_deduped_tracking(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the de-duplicated frame table."""
    write_table(dedupe_tracking(spark, data_dir), out_path)


def write_repaired_tracking(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write one row per player or ball and frame, with gaps filled."""
    write_table(repair.repair_tracking_frames(load_tables(spark, data_dir).tracking), out_path)


def repair_tracking_frames(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The repaired frame table, written to ``out_path`` (a fresh folder by default) and read back."""
    path = out_path or f"{new_work_dir(spark, 'repair_tracking_frames')}/frames"
    write_repaired_tracking(spark, data_dir, path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect), written from the raw tables.

QUARANTINE_TRACKING_ROWS_SQL = """
WITH tagged AS (
  SELECT t.*, list_sort(list_filter([
      CASE WHEN t.time IS NULL THEN 'null_time' END,
      CASE WHEN t.club IS NULL THEN 'null_club' END,
      CASE WHEN t.club IS NOT NULL AND t.club <> 'football' AND t.player_id IS NULL THEN 'null_player' END,
      CASE WHEN t.x IS NULL OR t.y IS NULL THEN 'null_position' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM plays p WHERE p.game_id = t.game_id AND p.play_id = t.play_id)
           THEN 'unknown_play' END,
      CASE WHEN t.player_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM players pl WHERE pl.player_id = t.player_id)
           THEN 'unknown_player' END
    ], lambda r: r IS NOT NULL)) AS reasons
  FROM tracking t
)
SELECT * FROM tagged WHERE len(reasons) > 0
"""

TRACKING_KEY_CONFLICTS_SQL = """
WITH k AS (
  SELECT game_id, play_id, player_id, frame_id, count(*) AS rows
  FROM tracking GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
),
d AS (
  SELECT game_id, play_id, player_id, frame_id, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM tracking) GROUP BY 1, 2, 3, 4
)
SELECT k.game_id, k.play_id, k.player_id, k.frame_id, k.rows, d.distinct_rows
FROM k JOIN d
  ON k.game_id = d.game_id AND k.play_id = d.play_id
 AND k.player_id IS NOT DISTINCT FROM d.player_id AND k.frame_id = d.frame_id
"""

DIMENSION_KEY_CHECK_SQL = """
WITH
plays_k AS (
  SELECT game_id, play_id, sum(c) AS n, count(*) AS v
  FROM (SELECT *, count(*) AS c FROM plays GROUP BY ALL) GROUP BY 1, 2),
players_k AS (
  SELECT player_id, sum(c) AS n, count(*) AS v
  FROM (SELECT *, count(*) AS c FROM players GROUP BY ALL) GROUP BY 1),
pp_k AS (
  SELECT game_id, play_id, player_id, sum(c) AS n, count(*) AS v
  FROM (SELECT *, count(*) AS c FROM player_play GROUP BY ALL) GROUP BY 1, 2, 3),
games_k AS (
  SELECT game_id, sum(c) AS n, count(*) AS v
  FROM (SELECT *, count(*) AS c FROM games GROUP BY ALL) GROUP BY 1)
SELECT 'plays' AS table_name, sum(n)::BIGINT AS rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, count(*) FILTER (WHERE v > 1) AS conflicting_keys
FROM plays_k
UNION ALL
SELECT 'players', sum(n)::BIGINT, count(*), count(*) FILTER (WHERE n > 1), count(*) FILTER (WHERE v > 1)
FROM players_k
UNION ALL
SELECT 'player_play', sum(n)::BIGINT, count(*), count(*) FILTER (WHERE n > 1), count(*) FILTER (WHERE v > 1)
FROM pp_k
UNION ALL
SELECT 'games', sum(n)::BIGINT, count(*), count(*) FILTER (WHERE n > 1), count(*) FILTER (WHERE v > 1)
FROM games_k
"""

ORPHAN_TRACKING_ROWS_SQL = """
SELECT 'play_missing' AS kind, game_id, play_id, NULL::BIGINT AS player_id, count(*) AS rows
FROM tracking t
WHERE NOT EXISTS (SELECT 1 FROM plays p WHERE p.game_id = t.game_id AND p.play_id = t.play_id)
GROUP BY 2, 3
UNION ALL
SELECT 'player_missing', game_id, play_id, player_id, count(*)
FROM tracking t
WHERE t.player_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM players pl WHERE pl.player_id = t.player_id)
GROUP BY 2, 3, 4
UNION ALL
SELECT 'play_untracked', game_id, play_id, NULL::BIGINT, count(*)
FROM plays p
WHERE NOT EXISTS (SELECT 1 FROM tracking t WHERE t.game_id = p.game_id AND t.play_id = p.play_id)
GROUP BY 2, 3
"""

MIDNIGHT_SPLIT_PLAYS_SQL = """
SELECT game_id, play_id, min(CAST(time AS DATE)) AS first_date, max(CAST(time AS DATE)) AS last_date,
       count(DISTINCT CAST(time AS DATE)) AS dates, count(*) AS rows
FROM tracking WHERE time IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT CAST(time AS DATE)) > 1
"""

PLAYS_WITHOUT_SNAP_SQL = f"""
WITH {SNAPS_CTE}
SELECT t.game_id, t.play_id, CAST(t.time AS DATE) AS play_date, count(*) AS rows,
       coalesce(bool_or(lower(trim(t.event)) IN ('ball_snap', 'autoevent_ballsnap')), false) AS has_variant
FROM tracking t
WHERE t.time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM snaps s WHERE s.game_id = t.game_id AND s.play_id = t.play_id
                  AND s.play_date = CAST(t.time AS DATE))
GROUP BY 1, 2, 3
"""

DEDUPE_TRACKING_SQL = "SELECT DISTINCT * FROM tracking"


def _line_sql(value: str, measure: str) -> str:
    """``value`` of a known frame, or its place on the line between the neighbours that have one."""
    start, end = f"{measure}_before.v{value}", f"{measure}_after.v{value}"
    share = f"(p.frame_id - {measure}_before.f) / ({measure}_after.f - {measure}_before.f)"
    return f"CASE WHEN {measure} IS NOT NULL THEN {start} ELSE {start} + ({end} - {start}) * {share} END"


_MEASURES = ("place", "s", "a", "dis")
_NEIGHBOURS = ",\n       ".join(
    f"last_value(CASE WHEN {m} IS NOT NULL THEN {{'f': g.frame_id, 'v': {m}}} END IGNORE NULLS) OVER back AS {m}_before,\n"
    f"       first_value(CASE WHEN {m} IS NOT NULL THEN {{'f': g.frame_id, 'v': {m}}} END IGNORE NULLS) OVER ahead AS {m}_after"
    for m in _MEASURES
)

REPAIR_TRACKING_FRAMES_SQL = f"""
WITH seen AS (SELECT * FROM tracking WHERE player_id IS NOT NULL OR display_name = 'football'),
clubs AS (
  SELECT game_id, play_id, player_id, club, count(DISTINCT frame_id) AS frames
  FROM seen WHERE club IS NOT NULL GROUP BY 1, 2, 3, 4
),
usual AS (
  SELECT game_id, play_id, player_id, first(club ORDER BY frames DESC, club) AS club FROM clubs GROUP BY 1, 2, 3
),
spans AS (
  SELECT game_id, play_id, player_id, min(frame_id) AS low, max(frame_id) AS high FROM seen GROUP BY 1, 2, 3
),
grid AS (SELECT game_id, play_id, player_id, unnest(range(low, high + 1))::INTEGER AS frame_id FROM spans),
settled AS (
  SELECT game_id, play_id, player_id, frame_id,
         max(CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN [x, y] END) AS place,
         max(s) AS s, max(a) AS a, max(dis) AS dis, max(dir) AS dir
  FROM seen GROUP BY 1, 2, 3, 4
),
moments AS (
  SELECT game_id, play_id, frame_id, min(time) AS time, min(event) AS event FROM tracking GROUP BY 1, 2, 3
),
placed AS (
  SELECT g.*, s.place, s.s, s.a, s.dis, s.dir,
       {_NEIGHBOURS}
  FROM grid g LEFT JOIN settled s
    ON g.game_id = s.game_id AND g.play_id = s.play_id AND g.frame_id = s.frame_id AND g.player_id IS NOT DISTINCT FROM s.player_id
  WINDOW back AS (PARTITION BY g.game_id, g.play_id, g.player_id ORDER BY g.frame_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         ahead AS (PARTITION BY g.game_id, g.play_id, g.player_id ORDER BY g.frame_id
                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT p.game_id, p.play_id, p.player_id, p.frame_id, m.time, u.club, m.event,
       {_line_sql("[1]", "place")} AS x, {_line_sql("[2]", "place")} AS y,
       {_line_sql("", "s")} AS s, {_line_sql("", "a")} AS a, {_line_sql("", "dis")} AS dis, p.dir,
       {" OR ".join(f"({m} IS NULL AND {m}_before IS NOT NULL AND {m}_after IS NOT NULL)" for m in _MEASURES)} AS repaired
FROM placed p
LEFT JOIN moments m ON p.game_id = m.game_id AND p.play_id = m.play_id AND p.frame_id = m.frame_id
LEFT JOIN usual u ON p.game_id = u.game_id AND p.play_id = u.play_id AND p.player_id IS NOT DISTINCT FROM u.player_id
"""

REFERENCE_SQL = {
    "quarantine_tracking_rows": QUARANTINE_TRACKING_ROWS_SQL,
    "tracking_key_conflicts": TRACKING_KEY_CONFLICTS_SQL,
    "dimension_key_check": DIMENSION_KEY_CHECK_SQL,
    "orphan_tracking_rows": ORPHAN_TRACKING_ROWS_SQL,
    "midnight_split_plays": MIDNIGHT_SPLIT_PLAYS_SQL,
    "plays_without_snap": PLAYS_WITHOUT_SNAP_SQL,
    "dedupe_tracking": DEDUPE_TRACKING_SQL,
    "repair_tracking_frames": REPAIR_TRACKING_FRAMES_SQL,
}

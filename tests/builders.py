"""Small hand-built input tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from huddle import schemas

TRACKING_COLUMNS = [f.name for f in schemas.TRACKING.fields]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def tracking_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Tracking rows given as dicts; missing columns are null."""
    full = [tuple(r.get(c) for c in TRACKING_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schemas.TRACKING)


def table_df(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema)


def frame(game, play, player, frame_id, time, club, event, x, y, s, a, dis, direction):
    return {
        "game_id": game,
        "play_id": play,
        "player_id": player,
        "display_name": "football" if club == "football" else f"Player {player}",
        "frame_id": frame_id,
        "time": ts(time) if time else None,
        "club": club,
        "play_direction": "left",
        "event": event,
        "x": x,
        "y": y,
        "s": s,
        "a": a,
        "dis": dis,
        "dir": direction,
    }


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """A hand-computed case: two snaps, a midnight split, nulls and unknown rows."""
    f = frame
    tracking = [
        f(1, 1, 10, 1, "2024-01-01 12:00:00.1", "AAA", None, 10.0, 5.0, 1.0, 0.5, 0.25, 350.0),
        f(1, 1, 10, 2, "2024-01-01 12:00:00.2", "AAA", None, 11.0, 6.0, 3.0, 1.5, 0.5, 10.0),
        f(1, 1, 10, 3, "2024-01-01 12:00:00.3", "AAA", "autoevent_ballsnap", 12.0, 7.0, 9.0, 9.0, 1.0, 20.0),
        f(1, 1, 10, 4, "2024-01-01 12:00:00.4", "AAA", "ball_snap", 13.0, 8.0, 9.0, 9.0, 1.0, 30.0),
        f(1, 1, 11, 1, "2024-01-01 12:00:00.1", "AAA", None, 5.0, 20.0, 0.0, 0.0, 0.0, 90.0),
        f(1, 1, 11, 2, "2024-01-01 12:00:00.2", "AAA", None, 6.0, 20.0, 2.0, 1.0, 0.25, None),
        f(1, 1, 12, 2, "2024-01-01 12:00:00.2", "AAA", None, 11.0, 25.0, 1.0, 1.0, 0.25, 180.0),
        f(1, 1, 13, 2, "2024-01-01 12:00:00.2", "AAA", None, 10.0, 15.0, 1.0, 1.0, 0.25, 180.0),
        f(1, 1, 14, 2, "2024-01-01 12:00:00.2", "AAA", None, 11.5, 22.0, 0.0, 0.0, 0.0, 90.0),
        f(1, 1, 15, 2, "2024-01-01 12:00:00.2", "BBB", None, 15.0, 6.0, 1.0, 1.0, 0.25, 270.0),
        f(1, 1, 16, 2, "2024-01-01 12:00:00.2", "AAA", None, 11.0, 20.0, 0.0, 0.0, 0.0, 90.0),
        f(1, 1, 99, 2, "2024-01-01 12:00:00.2", "AAA", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        f(1, 1, None, 1, "2024-01-01 12:00:00.1", "football", None, 12.0, 20.0, 0.0, 0.0, 0.0, None),
        f(1, 1, None, 2, "2024-01-01 12:00:00.2", "football", None, 12.5, 21.0, 0.0, 0.0, 0.0, None),
        f(1, 2, 10, 1, "2024-01-01 12:01:00.1", "AAA", None, 20.0, 20.0, 1.0, 1.0, 1.0, 1.0),
        f(1, 3, 10, 1, "2024-01-01 23:59:59.9", "AAA", None, 30.0, 40.0, 8.0, 8.0, 1.0, 100.0),
        f(1, 3, 10, 2, "2024-01-02 00:00:00.0", "AAA", None, 31.0, 41.0, 2.0, 1.0, 0.5, 120.0),
        f(1, 3, 10, 3, "2024-01-02 00:00:00.1", "AAA", "ball_snap", 32.0, 42.0, 9.0, 9.0, 1.0, 140.0),
        f(1, 4, 10, 1, "2024-01-01 12:02:00.1", "AAA", "ball_snap", 40.0, 40.0, 1.0, 1.0, 1.0, 1.0),
        f(1, 5, 10, 1, "2024-01-01 12:03:00.1", "AAA", None, 50.0, 50.0, 1.0, 1.0, 1.0, 1.0),
        f(1, 5, 10, 2, "2024-01-01 12:03:00.2", "AAA", "ball_snap", 51.0, 51.0, 1.0, 1.0, 1.0, 1.0),
    ]
    plays = [
        {"game_id": 1, "play_id": 1, "possession_team": "AAA", "offense_formation": "SHOTGUN", "receiver_alignment": "2x2"},
        {"game_id": 1, "play_id": 2, "possession_team": "AAA", "offense_formation": "SHOTGUN", "receiver_alignment": "3x1"},
        {"game_id": 1, "play_id": 3, "possession_team": "AAA", "offense_formation": None, "receiver_alignment": None},
        {"game_id": 1, "play_id": 4, "possession_team": "AAA", "offense_formation": "EMPTY", "receiver_alignment": "3x2"},
    ]
    players = [
        {"player_id": 10, "position": "WR", "display_name": "Ten"},
        {"player_id": 11, "position": "RB", "display_name": "Eleven"},
        {"player_id": 12, "position": "TE", "display_name": "Twelve"},
        {"player_id": 13, "position": "TE", "display_name": "Thirteen"},
        {"player_id": 14, "position": "T", "display_name": "Fourteen"},
        {"player_id": 15, "position": "CB", "display_name": "Fifteen"},
        {"player_id": 16, "position": "WR", "display_name": "Sixteen"},
    ]
    participation = [
        {"game_id": 1, "play_id": 1, "player_id": 10, "team_abbr": "AAA", "in_motion_at_ball_snap": True,
         "shift_since_lineset": False, "was_targetted_receiver": 1, "had_rush_attempt": 0},
        {"game_id": 1, "play_id": 1, "player_id": 11, "team_abbr": "AAA", "in_motion_at_ball_snap": False,
         "shift_since_lineset": None, "was_targetted_receiver": None, "had_rush_attempt": 1},
        {"game_id": 1, "play_id": 1, "player_id": 12, "team_abbr": "AAA", "in_motion_at_ball_snap": None,
         "shift_since_lineset": True, "was_targetted_receiver": None, "had_rush_attempt": 0},
        {"game_id": 1, "play_id": 1, "player_id": 16, "team_abbr": "AAA", "in_motion_at_ball_snap": False,
         "shift_since_lineset": False, "was_targetted_receiver": 0, "had_rush_attempt": 0},
        {"game_id": 1, "play_id": 3, "player_id": 10, "team_abbr": "AAA", "in_motion_at_ball_snap": False,
         "shift_since_lineset": False, "was_targetted_receiver": 0, "had_rush_attempt": 0},
    ]
    return {
        "tracking": tracking_df(spark, tracking),
        "plays": table_df(spark, schemas.PLAYS, plays),
        "players": table_df(spark, schemas.PLAYERS, players),
        "player_play": table_df(spark, schemas.PLAYER_PLAY, participation),
    }

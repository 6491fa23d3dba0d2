"""Declared schemas of the input tables.

Inputs are always read with these types, never inferred, so a text column
cannot silently turn a numeric measure into a string.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRACKING = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("play_id", T.IntegerType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("jersey_number", T.IntegerType()),
        T.StructField("club", T.StringType()),
        T.StructField("frame_id", T.IntegerType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("play_direction", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("a", T.DoubleType()),
        T.StructField("dis", T.DoubleType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("dir", T.DoubleType()),
        T.StructField("event", T.StringType()),
    ]
)

PLAYS = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("play_id", T.IntegerType()),
        T.StructField("play_description", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("down", T.IntegerType()),
        T.StructField("yards_to_go", T.IntegerType()),
        T.StructField("possession_team", T.StringType()),
        T.StructField("defensive_team", T.StringType()),
        T.StructField("absolute_yardline_number", T.IntegerType()),
        T.StructField("game_clock", T.StringType()),
        T.StructField("pre_snap_home_score", T.IntegerType()),
        T.StructField("pre_snap_visitor_score", T.IntegerType()),
        T.StructField("pass_result", T.StringType()),
        T.StructField("yards_gained", T.IntegerType()),
        T.StructField("offense_formation", T.StringType()),
        T.StructField("receiver_alignment", T.StringType()),
        T.StructField("expected_points", T.DoubleType()),
    ]
)

PLAYERS = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("height", T.StringType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("college_name", T.StringType()),
    ]
)

PLAYER_PLAY = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("play_id", T.IntegerType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("team_abbr", T.StringType()),
        T.StructField("in_motion_at_ball_snap", T.BooleanType()),
        T.StructField("shift_since_lineset", T.BooleanType()),
        T.StructField("motion_since_lineset", T.BooleanType()),
        T.StructField("was_running_route", T.IntegerType()),
        T.StructField("route_ran", T.StringType()),
        T.StructField("was_targetted_receiver", T.IntegerType()),
        T.StructField("had_rush_attempt", T.IntegerType()),
        T.StructField("rushing_yards", T.IntegerType()),
        T.StructField("had_pass_reception", T.IntegerType()),
        T.StructField("receiving_yards", T.IntegerType()),
        T.StructField("solo_tackle", T.IntegerType()),
    ]
)

GAMES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("game_time_eastern", T.StringType()),
        T.StructField("home_team_abbr", T.StringType()),
        T.StructField("visitor_team_abbr", T.StringType()),
        T.StructField("home_final_score", T.IntegerType()),
        T.StructField("visitor_final_score", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "tracking": TRACKING,
    "plays": PLAYS,
    "players": PLAYERS,
    "player_play": PLAYER_PLAY,
    "games": GAMES,
}


def with_column(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """Return a copy of ``schema`` with one nullable column appended."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type)])

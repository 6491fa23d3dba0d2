"""Who covers whom at the snap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.operators.frames import player_positions
from huddle.operators.snap import DEFAULT_SPEC, snap_lookup, timed_frames
from huddle.settings import PLAY_DATE_KEY, PLAY_KEY, FeatureSpec


def nearest_defenders(tracking: DataFrame, plays: DataFrame, players: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """The nearest defender of every offensive skill player at the snap, and the distance in yards.

    Both teams stand where tracking has them on the snap frame of their play-date; of several rows
    of a player the largest ``(x, y)`` counts. Of equally near defenders the smallest id is taken.
    Without defenders both columns are null.

    The frames are cut down to one per play-date by the snap table, which is broadcast if it is
    small. A play-date's defenders then travel as one short array next to its attackers, so that
    no pairs of players are shuffled.
    """
    teams = plays.select(*PLAY_KEY, "possession_team", "defensive_team").dropDuplicates(list(PLAY_KEY))
    placed = timed_frames(tracking.where("player_id is not null and club is not null and x is not null and y is not null"))
    at_snap = placed.join(snap_lookup(tracking, spec, plays=plays), list(PLAY_DATE_KEY)).where("frame_id = snap_frame")
    standing = at_snap.groupBy(*PLAY_DATE_KEY, "player_id", "club").agg(F.max(F.struct("x", "y")).alias("place")).join(teams, list(PLAY_KEY))

    defenders = standing.where("club = defensive_team").groupBy(*PLAY_DATE_KEY).agg(F.collect_list(F.struct("player_id", "place")).alias("defenders"))
    attackers = standing.where("club = possession_team").join(player_positions(players, spec.skill_positions), "player_id")

    def apart(other):
        across, along = F.col("place.x") - other["place"]["x"], F.col("place.y") - other["place"]["y"]
        return F.struct(F.sqrt(across * across + along * along).alias("distance"), other["player_id"].alias("defender_id"))

    others = F.filter("defenders", lambda other: other["player_id"] != F.col("player_id"))
    nearest = attackers.join(defenders, list(PLAY_DATE_KEY), "left").withColumn("nearest", F.array_min(F.transform(others, apart)))
    return nearest.select(*PLAY_DATE_KEY, "player_id", "position", "nearest.defender_id", "nearest.distance")

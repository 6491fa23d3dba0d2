"""Who tends to get the ball: by formation, and by a player's earlier games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.operators.features import got_ball_labels
from huddle.operators.joins import bounded_broadcast
from huddle.operators.snap import DEFAULT_SPEC
from huddle.settings import FEATURE_KEY, PLAY_DATE_KEY, PLAY_KEY, FeatureSpec

TENDENCY_GROUP = ("possession_team", "offense_formation", "receiver_alignment")


def team_formation_tendencies(labelled: DataFrame, plays: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per offense, formation, alignment and position: the share of plays on which the position got the ball.

    ``plays`` counts all play-dates of the group, also those without the
    position; several players of a position count once per play-date. A null
    formation, alignment or team is a value of its own. Each play-date is
    reduced to its sets of positions first, so the second aggregate sees one
    row per play-date.
    """
    teams = plays.select(*PLAY_KEY, "possession_team").dropDuplicates(list(PLAY_KEY))
    per_play = (
        labelled.join(teams, list(PLAY_KEY), "left")
        .groupBy(*TENDENCY_GROUP, *PLAY_DATE_KEY)
        .agg(F.collect_set("position").alias("lined_up"), F.collect_set(F.when(F.col("label") == 1, F.col("position"))).alias("got_ball"))
    )
    counts = [
        F.struct(
            F.lit(position).alias("position"),
            F.count_if(F.array_contains("lined_up", position)).alias("seen"),
            F.count_if(F.array_contains("got_ball", position)).alias("got_ball_plays"),
        )
        for position in spec.skill_positions
    ]
    grouped = per_play.groupBy(*TENDENCY_GROUP).agg(F.count("*").alias("plays"), F.array(*counts).alias("positions"))
    return (
        grouped.select(*TENDENCY_GROUP, "plays", F.inline("positions"))
        .where("seen > 0")
        .select(*TENDENCY_GROUP, "position", "plays", "got_ball_plays", (F.col("got_ball_plays") / F.col("plays")).alias("share"))
    )


def player_usage_history(labelled: DataFrame, player_play: DataFrame, games: DataFrame) -> DataFrame:
    """Labelled examples with how often the player had got the ball in games of earlier dates.

    Only games before the example's game date count, so nothing of the game at
    hand leaks in. ``prior_rate`` is null without earlier plays; all three are
    null when the example's game has no date. Participation is summed per
    player and date before it is accumulated.
    """
    dates = bounded_broadcast(games.select("game_id", "game_date").dropDuplicates(["game_id"]))
    daily = got_ball_labels(player_play).join(dates, "game_id").groupBy("player_id", "game_date")
    daily = daily.agg(F.count("*").alias("plays"), F.sum("label").cast("bigint").alias("got_ball"))
    dated = labelled.select(*FEATURE_KEY, "label").join(dates, "game_id", "left")
    # Dates on which a player has examples but no participation rows need a total as well.
    needed = dated.where("game_date is not null").select("player_id", "game_date", F.lit(0).alias("plays"), F.lit(0).alias("got_ball"))
    totals = daily.unionByName(needed.distinct()).groupBy("player_id", "game_date").agg(F.sum("plays").alias("plays"), F.sum("got_ball").alias("got_ball"))
    earlier = Window.partitionBy("player_id").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    history = totals.select(
        "player_id",
        "game_date",
        F.coalesce(F.sum("plays").over(earlier), F.lit(0)).alias("prior_plays"),
        F.coalesce(F.sum("got_ball").over(earlier), F.lit(0)).alias("prior_got_ball"),
    )
    rate = F.when(F.col("prior_plays") > 0, F.col("prior_got_ball") / F.col("prior_plays"))
    joined = dated.join(history, ["player_id", "game_date"], "left")
    return joined.select(*FEATURE_KEY, "prior_plays", "prior_got_ball", rate.alias("prior_rate"), "label")

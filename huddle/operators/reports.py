"""Season reports over plays, participation and the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions import any_true, count_where, ratio_or_zero
from huddle.operators.features import participation_summary
from huddle.operators.frames import player_frames, with_position
from huddle.operators.joins import bounded_broadcast
from huddle.operators.snap import DEFAULT_SPEC, event_frames, known_plays, snap_lookup, timed_frames
from huddle.settings import PARTICIPATION_KEY, PLAY_DATE_KEY, PLAY_KEY, FeatureSpec


def distinct_plays(plays: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(game_id, play_id)`` with the given play columns.

    Repeated plays rows are exact copies, so keeping any one of them is exact.
    """
    return plays.select(*PLAY_KEY, *columns).dropDuplicates(list(PLAY_KEY))


def position_frame_counts(
    tracking: DataFrame, plays: DataFrame, players: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Tracking rows per skill position: all timed frames, and pre-snap ones.

    The snap join comes first, in place while the snap table is small enough to
    broadcast. Rows are then counted per play-date and position, and the
    known-play filter sees only these counts.
    """
    rows = with_position(player_frames(tracking, spec), players, spec.skill_positions)
    tagged = timed_frames(rows).join(snap_lookup(tracking, spec), on=list(PLAY_DATE_KEY), how="left")
    counts = tagged.groupBy(*PLAY_DATE_KEY, "position").agg(
        F.count("*").alias("n"), F.count_if(F.col("frame_id") < F.col("snap_frame")).alias("before")
    )
    return known_plays(counts, plays).groupBy("position").agg(
        F.sum("n").alias("all_frames"), F.sum("before").alias("presnap_frames")
    )


def formation_alignment_counts(plays: DataFrame) -> DataFrame:
    """Distinct plays per (formation, alignment) pair as stored; null is a value."""
    unique = distinct_plays(plays, "offense_formation", "receiver_alignment")
    return unique.groupBy("offense_formation", "receiver_alignment").agg(F.count("*").alias("plays"))


def team_motion_rates(plays: DataFrame, player_play: DataFrame) -> DataFrame:
    """Share of each team's plays, by formation, with pre-snap motion or a shift."""
    unique = distinct_plays(plays, "possession_team", "offense_formation")
    by_team = player_play.groupBy(*PLAY_KEY, F.col("team_abbr").alias("possession_team")).agg(
        any_true(F.col("in_motion_at_ball_snap")).alias("motion"),
        any_true(F.col("shift_since_lineset")).alias("shift"),
    )
    joined = unique.join(by_team, on=[*PLAY_KEY, "possession_team"], how="left")
    counted = joined.groupBy("possession_team", "offense_formation").agg(
        F.count("*").alias("plays"),
        count_where(F.col("motion") == 1.0).alias("motion_plays"),
        count_where(F.col("shift") == 1.0).alias("shift_plays"),
    )
    return counted.withColumn("motion_rate", ratio_or_zero(F.col("motion_plays"), F.col("plays")))


def two_te_plays_by_team(arranged: DataFrame, plays: DataFrame) -> DataFrame:
    """Per offense: play-dates with feature rows, those with exactly two tight ends."""
    teams = distinct_plays(plays, "possession_team")
    joined = arranged.select(*PLAY_DATE_KEY, "num_tes").join(teams, on=list(PLAY_KEY), how="left")
    counted = joined.groupBy("possession_team").agg(
        F.count("*").alias("plays"),
        count_where(F.col("num_tes") == 2).alias("two_te_plays"),
    )
    return counted.withColumn("share", ratio_or_zero(F.col("two_te_plays"), F.col("plays")))


def ball_carrier_rate_by_position(labelled: DataFrame) -> DataFrame:
    """Rows, positives and their rate per (position, formation)."""
    counted = labelled.groupBy("position", "offense_formation").agg(
        F.count("*").alias("rows"),
        count_where(F.col("label") == 1.0).alias("positives"),
    )
    return counted.withColumn("rate", ratio_or_zero(F.col("positives"), F.col("rows")))


def player_presnap_profile(labelled: DataFrame, players: DataFrame) -> DataFrame:
    """Per player: plays, mean top speed, motion rate and got-the-ball rate."""
    profile = labelled.groupBy("player_id").agg(
        F.count("*").alias("plays"),
        F.avg("max_speed").alias("avg_max_speed"),
        F.avg("in_motion_num").alias("motion_rate"),
        F.avg("label").alias("got_ball_rate"),
    )
    names = players.select("player_id", "display_name").dropDuplicates(["player_id"])
    joined = profile.join(names, on="player_id", how="left")
    return joined.select("player_id", "display_name", "plays", "avg_max_speed", "motion_rate", "got_ball_rate")


def weekly_feature_counts(labelled: DataFrame, games: DataFrame) -> DataFrame:
    """Per season week: distinct play-dates, labelled rows and positives."""
    weeks = games.select("game_id", "week").dropDuplicates(["game_id"])
    joined = labelled.join(weeks, on="game_id", how="left")
    return joined.groupBy("week").agg(
        F.count_distinct(*PLAY_DATE_KEY).alias("plays"),
        F.count("*").alias("rows"),
        count_where(F.col("label") == 1.0).alias("positives"),
    )


def presnap_speed_quantiles(presnap_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate 50th, 90th and 99th percentile of speed per position.

    ``percentile_approx`` keeps a mergeable sketch per group, so a position
    holding most rows still aggregates map-side; the rank error is at most
    ``1 / accuracy`` of the group's rows.
    """
    rows = presnap_rows.where(F.col("s").isNotNull())
    q = F.percentile_approx("s", [0.5, 0.9, 0.99], accuracy).alias("q")
    out = rows.groupBy("position").agg(F.count("*").alias("rows"), q)
    return out.select(
        "position",
        "rows",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def label_coverage(labelled: DataFrame, player_play: DataFrame) -> DataFrame:
    """How many labelled rows have participation rows, and null outcomes behind them."""
    null_outcome = F.col("was_targetted_receiver").isNull() | F.col("had_rush_attempt").isNull()
    coverage = player_play.groupBy(*PARTICIPATION_KEY).agg(
        F.lit(True).alias("has_row"),
        F.max(null_outcome).alias("null_outcome"),
    )
    joined = labelled.join(coverage, on=list(PARTICIPATION_KEY), how="left")
    return joined.agg(
        F.count("*").alias("feature_rows"),
        count_where(F.col("has_row")).alias("with_participation"),
        count_where(F.col("label") == 1.0).alias("positives"),
        count_where(F.col("null_outcome")).alias("null_outcome"),
    )


def snap_event_agreement(tracking: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per play-date, the first frame of each snap marker and their gap.

    ``ball_frame`` and ``auto_frame`` are the smallest frames carrying the first
    and the second snap event; ``gap`` = auto_frame - ball_frame (null unless
    both occur). The snap used by the feature jobs is the smaller of the two.
    """
    first, second = spec.snap_events[0], spec.snap_events[1]
    event, frame = F.col("event"), F.col("frame_id")
    marks = timed_frames(tracking.where(event.isin(*spec.snap_events))).groupBy(*PLAY_DATE_KEY).agg(
        F.min(F.when(event == first, frame)).alias("ball_frame"),
        F.min(F.when(event == second, frame)).alias("auto_frame"),
    )
    return marks.withColumn("gap", F.col("auto_frame") - F.col("ball_frame"))


def route_outcome_rates(player_play: DataFrame, players: DataFrame) -> DataFrame:
    """Per position and route run: player-plays, targets, receptions and their rates.

    Repeated player_play rows are exact copies and count once; null routes form
    their own group, as do players missing from the players table.
    """
    unique = player_play.select(
        *PARTICIPATION_KEY, "route_ran", "was_targetted_receiver", "had_pass_reception"
    ).dropDuplicates(list(PARTICIPATION_KEY))
    positions = players.select("player_id", "position").dropDuplicates(["player_id"])
    joined = unique.join(positions, on="player_id", how="left")
    counted = joined.groupBy("position", "route_ran").agg(
        F.count("*").alias("player_plays"),
        count_where(F.col("was_targetted_receiver") == 1).alias("targets"),
        count_where(F.col("had_pass_reception") == 1).alias("receptions"),
    )
    return counted.withColumn("target_rate", ratio_or_zero(F.col("targets"), F.col("player_plays"))).withColumn(
        "catch_rate", ratio_or_zero(F.col("receptions"), F.col("targets"))
    )


# Event that marks the offense set at the line before the snap.
LINE_SET_EVENT = "line_set"

# Events that end the snap-to-release interval: the ball leaves the quarterback.
RELEASE_EVENTS = ("handoff", "pass_thrown")


def motion_after_line_set(
    tracking: DataFrame, plays: DataFrame, players: DataFrame, player_play: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Movement of each skill player between the line set and the snap.

    Per player and play-date with a ``line_set`` frame before the snap: rows
    with line-set frame <= frame < snap frame, the distance moved (sum of
    ``dis``) and top speed over them, next to the participation flags, so
    tracked motion can be checked against the in-motion and shift flags.
    """
    marks = event_frames(tracking, (LINE_SET_EVENT,), "line_set_frame").join(
        snap_lookup(tracking, spec), on=list(PLAY_DATE_KEY), how="inner"
    )
    marks = bounded_broadcast(marks.where(F.col("line_set_frame") < F.col("snap_frame")), materialize=True)
    rows = timed_frames(with_position(player_frames(tracking, spec), players, spec.skill_positions))
    window = rows.join(marks, on=list(PLAY_DATE_KEY), how="inner").where(
        (F.col("frame_id") >= F.col("line_set_frame")) & (F.col("frame_id") < F.col("snap_frame"))
    )
    moved = window.groupBy(*PLAY_DATE_KEY, "player_id", "position").agg(
        F.count("*").alias("frames"),
        F.sum("dis").alias("motion_distance"),
        F.max("s").alias("top_speed"),
    )
    moved = known_plays(moved, plays)
    flags = participation_summary(player_play).select(*PARTICIPATION_KEY, "in_motion_num", "shift_num")
    joined = moved.join(flags, on=list(PARTICIPATION_KEY), how="left").fillna(0.0, subset=["in_motion_num", "shift_num"])
    return joined.select(
        "game_id", "play_id", "player_id", "play_date", "position", "frames",
        "motion_distance", "top_speed", "in_motion_num", "shift_num",
    )


def snap_to_release(tracking: DataFrame, plays: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Frames from the snap to the first handoff or pass, per play-date.

    The release is the earliest frame at or after the snap carrying one of the
    release events (the alphabetically first one if both share that frame).
    Play-dates with a snap but no release keep null release columns.
    """
    snaps = snap_lookup(tracking, spec)
    events = timed_frames(tracking.where(F.col("event").isin(*RELEASE_EVENTS))).select(*PLAY_DATE_KEY, "frame_id", "event")
    after = events.join(snaps, on=list(PLAY_DATE_KEY), how="inner").where(F.col("frame_id") >= F.col("snap_frame"))
    first = after.groupBy(*PLAY_DATE_KEY).agg(F.min(F.struct("frame_id", "event")).alias("r"))
    joined = snaps.join(first, on=list(PLAY_DATE_KEY), how="left").join(
        distinct_plays(plays, "offense_formation"), on=list(PLAY_KEY), how="left"
    )
    return joined.select(
        *PLAY_DATE_KEY,
        "offense_formation",
        "snap_frame",
        F.col("r.frame_id").alias("release_frame"),
        F.col("r.event").alias("release_event"),
        (F.col("r.frame_id") - F.col("snap_frame")).alias("frames_to_release"),
    )


# Continuous pre-snap features watched for drift (the 0/1 flags are left out).
DRIFT_FEATURES = (
    "final_x",
    "final_y",
    "mean_speed",
    "max_speed",
    "mean_acceleration",
    "max_acceleration",
    "total_distance",
    "mean_direction",
    "change_in_direction",
)


def weekly_feature_drift(labelled: DataFrame, games: DataFrame) -> DataFrame:
    """Per season week and position: rows, and mean and sample standard
    deviation of each continuous feature (nulls skipped), to spot changes in
    tracking or labelling before a model is retrained on new weeks."""
    weeks = games.select("game_id", "week").dropDuplicates(["game_id"])
    joined = labelled.join(weeks, on="game_id", how="left")
    stats = [F.count("*").alias("rows")]
    for c in DRIFT_FEATURES:
        stats += [F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"sd_{c}")]
    return joined.groupBy("week", "position").agg(*stats)

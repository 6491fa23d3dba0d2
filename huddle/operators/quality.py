"""Data-quality checks of the tracking and dimension tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from huddle.operators.snap import DEFAULT_SPEC, play_keys, timed_frames
from huddle.settings import PARTICIPATION_KEY, PLAY_DATE_KEY, PLAY_KEY, FeatureSpec

TRACKING_KEY = ("game_id", "play_id", "player_id", "frame_id")

# Keys of the dimension tables checked by ``dimension_key_check``.
DIMENSION_KEYS = {
    "plays": PLAY_KEY,
    "players": ("player_id",),
    "player_play": PARTICIPATION_KEY,
    "games": ("game_id",),
}


def unknown_play_keys(tracking: DataFrame, plays: DataFrame) -> DataFrame:
    """``(game_id, play_id)`` of tracking that plays does not know.

    Computed at play grain (tracking is reduced map-side to its distinct play
    keys first), so the row-level lookup later only has to match this small set.
    """
    tracked = tracking.select(*PLAY_KEY).distinct()
    return tracked.join(play_keys(plays), on=list(PLAY_KEY), how="left_anti")


def quarantine_reasons(
    tracking: DataFrame, plays: DataFrame, players: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Every tracking row with ``reasons``: the failed checks, in ascending order.

    Checks: ``null_time``, ``null_club``, ``null_player`` (a player club but no
    id), ``null_position`` (x or y null), ``unknown_play`` and ``unknown_player``.
    Both lookups are broadcast only after their size is measured.
    """
    unknown = bounded_broadcast(
        unknown_play_keys(tracking, plays).withColumn("_unknown_play", F.lit(True)), materialize=True
    )
    known_players = bounded_broadcast(players.select("player_id").distinct().withColumn("_known_player", F.lit(True)))
    tagged = tracking.join(unknown, on=list(PLAY_KEY), how="left").join(known_players, on="player_id", how="left")
    club = F.col("club")
    checks = {
        "null_time": F.col("time").isNull(),
        "null_club": club.isNull(),
        "null_player": club.isNotNull() & (club != F.lit(spec.ball_club)) & F.col("player_id").isNull(),
        "null_position": F.col("x").isNull() | F.col("y").isNull(),
        "unknown_play": F.col("_unknown_play").isNotNull(),
        "unknown_player": F.col("player_id").isNotNull() & F.col("_known_player").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[name], F.lit(name)) for name in sorted(checks)]))
    return tagged.select(*tracking.columns, reasons.alias("reasons"))


def split_quarantine(
    tracking: DataFrame, plays: DataFrame, players: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> tuple[DataFrame, DataFrame]:
    """``(quarantined rows with reasons, clean rows)`` of tracking."""
    tagged = quarantine_reasons(tracking, plays, players, spec)
    failed = F.size("reasons") > 0
    return tagged.where(failed), tagged.where(~failed).drop("reasons")


def tracking_key_conflicts(tracking: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Tracking keys on more than one row, with the number of distinct full rows.

    Keys are counted first on the four key columns only; full rows are then
    compared for the repeated keys alone. A null player id (the ball) is a key
    value of its own, and nulls compare equal.
    """
    repeated = tracking.groupBy(*TRACKING_KEY).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
    repeated = repeated.checkpoint()
    lookup = bounded_broadcast(repeated.select(*TRACKING_KEY), max_broadcast_rows)
    copies = tracking.join(lookup, on=[tracking[k].eqNullSafe(lookup[k]) for k in TRACKING_KEY], how="left_semi")
    distinct_rows = copies.distinct().groupBy(*TRACKING_KEY).agg(F.count("*").alias("distinct_rows"))
    joined = repeated.join(distinct_rows, on=[repeated[k].eqNullSafe(distinct_rows[k]) for k in TRACKING_KEY])
    return joined.select(*[repeated[k] for k in TRACKING_KEY], "rows", "distinct_rows")


def key_profile(df: DataFrame, keys: tuple[str, ...], table_name: str) -> DataFrame:
    """Rows, distinct keys, repeated keys and conflicting keys of one table."""
    per_row = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    per_key = per_row.groupBy(*keys).agg(F.sum("copies").alias("n"), F.count("*").alias("variants"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.count_if(F.col("variants") > 1).alias("conflicting_keys"),
    )


def dimension_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One key profile per dimension table (plays, players, player_play, games)."""
    profiles = [key_profile(tables[name], keys, name) for name, keys in DIMENSION_KEYS.items()]
    return reduce(DataFrame.unionByName, profiles)


def orphan_tracking_rows(tracking: DataFrame, plays: DataFrame, players: DataFrame) -> DataFrame:
    """Tracking of unknown plays or players, and plays that were never tracked.

    Tracking is counted once per ``(game_id, play_id, player_id)`` (the ball
    is a null player); that summary is checkpointed and every part below reads
    it instead of scanning tracking again.
    """
    per_player = tracking.groupBy(*PARTICIPATION_KEY).agg(F.count("*").alias("rows")).checkpoint()
    per_play = per_player.groupBy(*PLAY_KEY).agg(F.sum("rows").alias("rows"))
    play_missing = per_play.join(play_keys(plays), on=list(PLAY_KEY), how="left_anti").select(
        F.lit("play_missing").alias("kind"), *PLAY_KEY, F.lit(None).cast("bigint").alias("player_id"), "rows"
    )
    known = bounded_broadcast(players.select("player_id").distinct())
    player_missing = per_player.where(F.col("player_id").isNotNull()).join(known, on="player_id", how="left_anti").select(
        F.lit("player_missing").alias("kind"), *PARTICIPATION_KEY, "rows"
    )
    plays_rows = plays.groupBy(*PLAY_KEY).agg(F.count("*").alias("rows"))
    untracked = plays_rows.join(per_play.select(*PLAY_KEY), on=list(PLAY_KEY), how="left_anti").select(
        F.lit("play_untracked").alias("kind"), *PLAY_KEY, F.lit(None).cast("bigint").alias("player_id"), "rows"
    )
    return play_missing.unionByName(player_missing).unionByName(untracked)


def midnight_split_plays(tracking: DataFrame) -> DataFrame:
    """Plays whose timed frames fall on more than one calendar date."""
    per_play = timed_frames(tracking).groupBy(*PLAY_KEY).agg(
        F.min("play_date").alias("first_date"),
        F.max("play_date").alias("last_date"),
        F.count_distinct("play_date").alias("dates"),
        F.count("*").alias("rows"),
    )
    return per_play.where(F.col("dates") > 1)


def plays_without_snap(tracking: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Play-dates with tracking but no exact snap event, and whether a variant spelling occurs."""
    event = F.col("event")
    cleaned = F.lower(F.trim(event))
    per_date = timed_frames(tracking).groupBy(*PLAY_DATE_KEY).agg(
        F.count("*").alias("rows"),
        F.count_if(event.isin(*spec.snap_events)).alias("snaps"),
        F.coalesce(F.max(cleaned.isin(*spec.snap_events)), F.lit(False)).alias("has_variant"),
    )
    return per_date.where(F.col("snaps") == 0).select(*PLAY_DATE_KEY, "rows", "has_variant")


def _with_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("row_hash", F.xxhash64(*rows.columns))


def _shared_hashes(hashes: DataFrame, max_broadcast_rows: int) -> DataFrame | None:
    """``hashes`` marked for a broadcast, or None when they are too many for it."""
    hashes = hashes.checkpoint()
    return F.broadcast(hashes) if hashes.count() <= max_broadcast_rows else None


def dedupe_tracking(tracking: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each distinct full tracking row once; nulls compare equal.

    Only hashes are shuffled for all rows. A row whose hash occurs once has no copy and stays where
    it is; the few others are compared in full. Copies collapse before the shuffle, so a row repeated
    very many times never gathers in a single task.
    """
    hashed = _with_hash(tracking)
    repeated = hashed.groupBy("row_hash").agg(F.count("*").alias("rows")).where("rows > 1").select("row_hash")
    repeated = _shared_hashes(repeated, max_broadcast_rows)
    if repeated is None:
        return tracking.distinct()
    # Comparing rows turns -0.0 into 0.0, so rows that aren't compared get the same.
    values = [(F.col(name) + 0.0).alias(name) if kind == "double" else F.col(name) for name, kind in tracking.dtypes]
    single = hashed.join(repeated, "row_hash", "left_anti").select(*values)
    return single.unionByName(hashed.join(repeated, "row_hash", "left_semi").select(*tracking.columns).distinct())


def new_rows(rows: DataFrame, known: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The distinct ``rows`` that ``known`` lacks; both have the same columns, and nulls compare equal.

    As in ``dedupe_tracking``, full rows are compared only where their hashes are equal.
    """
    rows = dedupe_tracking(rows, max_broadcast_rows)
    hashed, stored = _with_hash(rows), _with_hash(known)
    shared = hashed.select("row_hash").join(stored.select("row_hash"), "row_hash", "left_semi").distinct()
    shared = _shared_hashes(shared, max_broadcast_rows)
    if shared is None:
        return rows.subtract(known)
    unseen = hashed.join(shared, "row_hash", "left_anti").select(*rows.columns)
    alike, stored = (side.join(shared, "row_hash", "left_semi").select(*rows.columns) for side in (hashed, stored))
    return unseen.unionByName(alike.subtract(stored))

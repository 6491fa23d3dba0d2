"""Micro-batch processors: each folds one batch of tracking rows into a table.

Every processor writes by batch id with overwrite and reads back only what
earlier batches wrote, so replaying a batch after a failure gives the same
table. No processor relies on a watermark: late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle import schemas
from huddle.operators import quality
from huddle.operators.joins import bounded_broadcast
from huddle.operators.snap import DEFAULT_SPEC
from huddle.settings import FeatureSpec
from huddle.sources.incremental import VersionedGameTable, read_if_exists, read_partitions, write_partitions

TRACKING_COLUMNS = [f.name for f in schemas.TRACKING.fields]

# Folders that stored frames are dealt into by game.
BUCKETS = 4096


def _as_tracking(df: DataFrame) -> DataFrame:
    """Declared tracking column order and types (partition columns come back last)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.TRACKING.fields])


def _bucket(buckets: int):
    """Storage bucket of a row's game: folders stay few however many games there are."""
    return F.pmod(F.xxhash64("game_id"), F.lit(buckets)).cast("int")


class StoredRows:
    """Arrived tracking rows in folders by bucket and batch, with a list of the games in each.

    A batch that touches a game reads only the folders that hold rows of it,
    however many other games or batches the table has.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int):
        self.spark = spark
        self.data = f"{root}/data"
        self.games = f"{root}/games"
        self.buckets = buckets

    def write(self, rows: DataFrame, games: DataFrame, batch_id: int) -> None:
        """Store a batch's rows, which belong to ``games``; running a batch again replaces them."""
        place = {"bucket": _bucket(self.buckets), "batch": F.lit(batch_id)}
        write_partitions(rows.withColumns(place), self.data, ["bucket", "batch"])
        write_partitions(games.withColumns(place), self.games, ["bucket", "batch"])

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        """Store a batch's rows in one pass; return their games, or None if there are no rows."""
        place = {"bucket": _bucket(self.buckets), "batch": F.lit(batch_id)}
        write_partitions(rows.withColumns(place), self.data, ["bucket", "batch"])
        stored = read_if_exists(self.spark, f"{self.data}/bucket=*/batch={batch_id}", base=self.data)
        if stored is None:
            return None
        games = stored.select("game_id").distinct().checkpoint()
        write_partitions(games.withColumns(place), self.games, ["bucket", "batch"])
        return games

    def read(self, games: DataFrame) -> DataFrame | None:
        """Stored rows of ``games`` with their ``batch``, or None without any."""
        buckets = games.select(_bucket(self.buckets)).distinct().collect()
        listed = read_partitions(self.spark, self.games, ["bucket"], buckets)
        if listed is None:
            return None
        touched = bounded_broadcast(games)
        # One number pair per folder reaches the driver, no games.
        folders = listed.join(touched, "game_id", "left_semi").select("bucket", "batch").distinct().collect()
        stored = read_partitions(self.spark, self.data, ["bucket", "batch"], folders)
        return None if stored is None else stored.join(touched, "game_id", "left_semi")


class DedupeAppender:
    """Appends each distinct tracking row the first time it is seen.

    A batch's rows are compared with the rows already stored for the same games. The batch is read
    again for each step, which takes less room than a copy of it.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows = StoredRows(spark, self.root, buckets)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows, games = _as_tracking(batch), batch.select("game_id").distinct().checkpoint()
        stored = self.rows.read(games)
        if stored is None:
            rows = quality.dedupe_tracking(rows)
        else:
            rows = quality.new_rows(rows, _as_tracking(stored.where(F.col("batch") < batch_id)))
        self.rows.write(rows, games, batch_id)

    def current(self) -> DataFrame:
        stored = read_if_exists(self.spark, self.rows.data)
        if stored is None:
            raise ValueError(f"nothing written to {self.root} yet")
        return _as_tracking(stored)


class QuarantineRouter:
    """Splits arriving rows into quarantined rows (with reasons) and clean rows."""

    def __init__(self, spark: SparkSession, root: str, plays: DataFrame, players: DataFrame, spec: FeatureSpec = DEFAULT_SPEC):
        self.spark = spark
        self.root = root.rstrip("/")
        self.plays = plays
        self.players = players
        self.spec = spec

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tagged = quality.quarantine_reasons(_as_tracking(batch), self.plays, self.players, self.spec)
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            failed = F.size("reasons") > 0
            tagged.where(failed).write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
            tagged.where(~failed).drop("reasons").write.mode("overwrite").parquet(f"{self.root}/clean/batch={batch_id}")
        finally:
            tagged.unpersist()

    def _read(self, part: str) -> DataFrame:
        stored = read_if_exists(self.spark, f"{self.root}/{part}")
        if stored is None:
            raise ValueError(f"nothing written to {self.root}/{part} yet")
        return stored.drop("batch")

    def quarantined(self) -> DataFrame:
        return self._read("quarantine").select(*TRACKING_COLUMNS, "reasons")

    def clean(self) -> DataFrame:
        return self._read("clean").select(*TRACKING_COLUMNS)


class GameRefresher:
    """Recomputes a per-game result for every game a batch touches.

    The rows that the result needs (``keep``) are stored by a hash bucket of
    the game, then batch. For each touched game the result is rebuilt from all
    of its stored rows, whenever they arrived, and written as that game's new
    version. Late rows therefore change their play's rows. Games stay a
    distributed table throughout. A batch is read once; a game of which it holds
    no needed row keeps its result.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keep: Callable[[DataFrame], DataFrame],
        build: Callable[[DataFrame, DataFrame], DataFrame],
        columns: list[str],
        buckets: int = BUCKETS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self.build = build
        self.columns = columns
        self.frames = StoredRows(spark, f"{self.root}/frames", buckets)
        self.table = VersionedGameTable(spark, f"{self.root}/result")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        games = self.frames.add(self.keep(batch), batch_id)
        stored = None if games is None else self.frames.read(games)
        if stored is not None:
            frames = stored.where(F.col("batch") <= batch_id).drop("bucket", "batch")
            self.table.write_version(self.build(frames, games), games, batch_id)

    def compact(self, through_batch: int) -> None:
        """Snapshot the result as of a completed batch (see ``VersionedGameTable.compact``)."""
        self.table.compact(through_batch, self.columns)

    def current(self) -> DataFrame:
        return self.table.current(self.columns)

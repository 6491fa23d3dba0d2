"""Tables that grow or change by batches, safely re-runnable.

Nothing here deletes data. A batch is written to its own folder named by its
id with overwrite, so re-running a batch replaces exactly what an interrupted
attempt left behind; readers then decide which folders are live:

* ``SliceTable``: a stacked table of slices; a slice is live once its commit
  record exists, and a committed slice is never written again.
* ``VersionedGameTable``: per-game rows replaced by writing a new version; the
  manifest names the latest version of every game, including games whose new
  version has no rows, so stale rows disappear without deleting files.
* ``LatestValues``: values per key; each batch writes those it changed, and the
  latest batch wins per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from huddle.operators.joins import bounded_broadcast


def read_if_exists(spark: SparkSession, path: str, base: str | None = None) -> DataFrame | None:
    reader = spark.read if base is None else spark.read.option("basePath", base)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_partitions(df: DataFrame, root: str, columns: list[str]) -> None:
    """Write ``df`` below ``root`` partitioned by ``columns``, replacing only the
    partitions that ``df`` holds (dynamic overwrite), so a re-run is harmless.

    Rows are rebalanced by the partition columns first: each folder is written
    by few tasks (few files), tasks write in parallel, and adaptive execution
    splits a partition that holds a large share of the rows.
    """
    balanced = df.hint("rebalance", *columns)
    balanced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(root)


def read_partitions(spark: SparkSession, root: str, columns: list[str], values: list[tuple]) -> DataFrame | None:
    """Rows of the partitions of ``root`` whose ``columns`` hold one of ``values``.

    Only the named partition folders are listed (one brace glob), so the cost
    does not grow with the rest of the table. Returns None when none exists.
    """
    if not values:
        return None
    folders = ("/".join(f"{name}={part}" for name, part in zip(columns, value, strict=True)) for value in values)
    return read_if_exists(spark, f"{root}/{{{','.join(folders)}}}", base=root)


def newest_snapshot(spark: SparkSession, root: str) -> int | None:
    """The newest snapshot of ``root`` that was written to its end; one cut short has no record."""
    finished = read_if_exists(spark, f"{root}/finished")
    return None if finished is None else finished.agg(F.max("through")).first()[0]


def write_snapshot(rows: DataFrame, root: str, through: int) -> None:
    """Write ``rows`` as the state after batch ``through``, and then its record."""
    rows.write.mode("overwrite").parquet(f"{root}/snapshot/through={through}")
    record = rows.sparkSession.createDataFrame([(through,)], "through long")
    record.write.mode("overwrite").parquet(f"{root}/finished/snapshot={through}")


class SliceTable:
    """A stacked table to which named slices are appended exactly once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def committed(self) -> set[str]:
        """Ids of the slices whose append has completed."""
        commits = read_if_exists(self.spark, self.commits_path)
        if commits is None:
            return set()
        return {r["slice_id"] for r in commits.select("slice_id").distinct().collect()}

    def append(self, rows: DataFrame, slice_id: str) -> bool:
        """Add ``rows`` as slice ``slice_id`` unless it is already committed.

        The rows go to the slice's own folder (overwriting any partial earlier
        attempt), then the commit record is written. Returns whether rows were
        written.
        """
        if slice_id in self.committed():
            return False
        rows.write.mode("overwrite").parquet(f"{self.data_path}/slice_id={slice_id}")
        record = self.spark.createDataFrame([(slice_id,)], "slice_id string")
        record.write.mode("overwrite").parquet(f"{self.commits_path}/slice={slice_id}")
        return True

    def read(self, schema_columns: list[str]) -> DataFrame:
        """Rows of committed slices only, in the given column order."""
        done = sorted(self.committed())
        if not done:
            raise ValueError(f"no committed slice in {self.root}")
        paths = [f"{self.data_path}/slice_id={s}" for s in done]
        return self.spark.read.option("basePath", self.data_path).parquet(*paths).select(*schema_columns)


class VersionedGameTable:
    """Rows grouped by game; writing a new version of a game replaces its rows."""

    def __init__(self, spark: SparkSession, root: str, game_column: str = "game_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.game = game_column

    def write_version(self, rows: DataFrame, games: DataFrame, version: int) -> None:
        """Make ``rows`` the content of ``games`` (a one-column frame of game ids).

        Games listed but absent from ``rows`` become empty. Re-running the same
        version overwrites its folders, so it is harmless.
        """
        rows.write.mode("overwrite").parquet(f"{self.root}/data/version={version}")
        games.select(self.game).distinct().write.mode("overwrite").parquet(f"{self.root}/manifest/version={version}")

    def latest_versions(self, after: int | None = None, through: int | None = None) -> DataFrame | None:
        """Latest version per game, optionally among versions in (after, through]."""
        manifest = read_if_exists(self.spark, f"{self.root}/manifest")
        if manifest is None:
            return None
        if after is not None:
            manifest = manifest.where(F.col("version") > after)
        if through is not None:
            manifest = manifest.where(F.col("version") <= through)
        return manifest.groupBy(self.game).agg(F.max("version").alias("version"))

    def _live(self, latest: DataFrame, versions: DataFrame) -> DataFrame:
        return versions.join(bounded_broadcast(latest), on=[self.game, "version"], how="inner")

    def current(self, columns: list[str]) -> DataFrame:
        """The live rows: for every game, those of its latest version.

        Reads the newest snapshot (see ``compact``) for games not written since,
        and only the versions after it for the others.
        """
        through = newest_snapshot(self.spark, self.root)
        snapshot = None if through is None else self.spark.read.parquet(f"{self.root}/snapshot/through={through}")
        latest = self.latest_versions(after=through)
        data = read_if_exists(self.spark, f"{self.root}/data")
        if snapshot is None:
            if latest is None or data is None:
                raise ValueError(f"nothing written to {self.root} yet")
            return self._live(latest, data).select(*columns)
        if latest is None or data is None:
            return snapshot.select(*columns)
        newer = self._live(latest, data.where(F.col("version") > through)).select(*columns)
        kept = snapshot.join(bounded_broadcast(latest.select(self.game)), on=self.game, how="left_anti")
        return kept.select(*columns).unionByName(newer)

    def compact(self, through_version: int, columns: list[str]) -> None:
        """Write the live rows as of ``through_version`` as a snapshot.

        Later reads of ``current`` start from it once its record is written, so
        a run cut short changes nothing; re-running is harmless.
        Only versions that are completely written may be compacted.
        """
        latest = self.latest_versions(through=through_version)
        data = read_if_exists(self.spark, f"{self.root}/data")
        if latest is None or data is None:
            return
        live = self._live(latest, data.where(F.col("version") <= through_version)).select(*columns)
        write_snapshot(live, self.root, through_version)


class LatestValues:
    """Values per key, of which every batch writes those that it changed."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        """Write one batch's changed rows; running a batch again replaces them."""
        changed.write.mode("overwrite").parquet(f"{self.root}/data/batch={batch_id}")

    def _latest(self, through: int | None = None) -> DataFrame:
        """The latest row of every key with its ``batch``, from the newest snapshot and the batches after it."""
        start = newest_snapshot(self.spark, self.root)
        rows = read_if_exists(self.spark, f"{self.root}/data")
        if rows is None:
            raise ValueError(f"nothing written to {self.root} yet")
        if through is not None:
            rows = rows.where(F.col("batch") <= through)
        if start is not None:
            rows = rows.where(F.col("batch") > start).unionByName(self.spark.read.parquet(f"{self.root}/snapshot/through={start}"))
        values = [c for c in rows.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
        return latest.select(*self.keys, *[F.col(f"latest.{c}").alias(c) for c in values])

    def current(self) -> DataFrame:
        """The latest row of every key."""
        return self._latest().drop("batch")

    def compact(self, through_batch: int) -> None:
        """Write the latest rows as of a completed batch; later reads start from them.

        A run cut short changes nothing, and running it again is harmless.
        """
        if through_batch > (newest_snapshot(self.spark, self.root) or -1):
            write_snapshot(self._latest(through_batch), self.root, through_batch)

"""Re-runnable slice appends and game-version replacement."""
from huddle.sources.incremental import LatestValues, VersionedGameTable


def test_new_version_replaces_a_game_and_can_empty_it(spark, tmp_path):
    table = VersionedGameTable(spark, str(tmp_path / "versions"))
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "game_id bigint, v string")
    games = rows.select("game_id")
    table.write_version(rows, games, 1)
    table.write_version(rows.where("v = 'y'"), games.where("game_id = 1"), 2)
    assert sorted(tuple(r) for r in table.current(["game_id", "v"]).collect()) == [(1, "y"), (2, "z")]
    table.write_version(rows.limit(0), spark.createDataFrame([(2,)], "game_id bigint"), 3)
    table.write_version(rows.limit(0), spark.createDataFrame([(2,)], "game_id bigint"), 3)
    assert sorted(tuple(r) for r in table.current(["game_id", "v"]).collect()) == [(1, "y")]


def test_latest_values_survive_a_replay(spark, tmp_path):
    table = LatestValues(spark, str(tmp_path / "values"), ["g", "k"])

    def batch(rows):
        return spark.createDataFrame(rows, "g bigint, k string, n bigint, hi double")

    table(batch([(1, "a", 2, 1.0), (2, None, 1, 5.0)]), 0)
    table(batch([(1, "a", 5, 1.0)]), 1)
    table(batch([(2, None, 4, None)]), 10)
    table(batch([(1, "a", 5, 1.0)]), 1)
    assert sorted(tuple(r) for r in table.current().collect()) == [(1, "a", 5, 1.0), (2, None, 4, None)]


def test_a_snapshot_cut_short_loses_no_game(spark, tmp_path):
    table = VersionedGameTable(spark, str(tmp_path / "versions"))
    rows = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "game_id bigint, v string")
    table.write_version(rows, rows.select("game_id"), 1)
    rows.where("game_id = 2").write.parquet(f"{table.root}/snapshot/through=1")  # as a compaction that stopped would leave it
    assert table.current(["game_id", "v"]).count() == 3
    table.compact(1, ["game_id", "v"])
    assert table.current(["game_id", "v"]).count() == 3


def test_versioned_table_compaction_keeps_replacements(spark, tmp_path):
    table = VersionedGameTable(spark, str(tmp_path / "versions"))
    cols = ["game_id", "v"]
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (3, "w")], "game_id bigint, v string")
    table.write_version(rows, rows.select("game_id"), 1)
    table.write_version(rows.where("v = 'y'"), spark.createDataFrame([(1,)], "game_id bigint"), 2)
    table.compact(2, cols)
    assert sorted(tuple(r) for r in table.current(cols).collect()) == [(1, "y"), (2, "z"), (3, "w")]
    table.write_version(rows.limit(0), spark.createDataFrame([(2,)], "game_id bigint"), 3)
    table.write_version(spark.createDataFrame([(3, "v")], "game_id bigint, v string"), spark.createDataFrame([(3,)], "game_id bigint"), 4)
    assert sorted(tuple(r) for r in table.current(cols).collect()) == [(1, "y"), (3, "v")]
    table.compact(4, cols)
    assert sorted(tuple(r) for r in table.current(cols).collect()) == [(1, "y"), (3, "v")]

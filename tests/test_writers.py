"""Jobs that write tables: quarantine split, de-duplicated frames, stacked weeks."""

from huddle.plans import quality
from huddle.sources import load_tables
from tests.compare import data_dir


def test_quarantine_and_clean_tables_partition_tracking(spark, tmp_path):
    folder = data_dir("odd")
    bad, clean = str(tmp_path / "quarantine"), str(tmp_path / "clean")
    quality.write_quarantine(spark, folder, bad, clean)
    tracking = load_tables(spark, folder).tracking
    q, c = spark.read.parquet(bad), spark.read.parquet(clean)
    assert q.count() + c.count() == tracking.count()
    assert q.where("size(reasons) = 0").count() == 0
    assert c.columns == tracking.columns


def test_deduped_frames_are_distinct(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "dedupe")
    quality.write_deduped_tracking(spark, folder, out)
    written = spark.read.parquet(out)
    assert written.count() == load_tables(spark, folder).tracking.distinct().count()


def test_feature_tables_are_written_one_row_per_key(spark, tmp_path):
    from huddle.plans import features

    out = str(tmp_path / "labelled")
    features.write_labelled_features(spark, data_dir("odd"), out)
    written = spark.read.parquet(out)
    keys = ["game_id", "play_id", "player_id", "play_date"]
    assert written.count() == written.select(*keys).distinct().count() > 0

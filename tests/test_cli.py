"""The command-line runner writes a job's result."""

from huddle.__main__ import main
from tests.compare import data_dir


def test_cli_writes_job_result(spark, tmp_path):
    out = str(tmp_path / "snaps")
    main(["features.snap_frames", data_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["game_id", "play_id", "play_date", "snap_frame"]
    assert written.count() > 0

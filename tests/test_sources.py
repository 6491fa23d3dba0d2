"""CSV reading with declared types: round trip, column order, header checks."""

import pytest
from huddle.sources import read_csv_table, read_table
from huddle import schemas
from tests.builders import golden_tables, table_df

CSV = {"header": True, "nullValue": "NA", "escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_csv(df, path, columns):
    df.select(*columns).coalesce(1).write.options(**CSV).mode("overwrite").csv(path)


def test_mismatched_header_is_rejected_with_file_name(spark, tmp_path):
    tracking = golden_tables(spark)["tracking"]
    bad = str(tmp_path / "renamed.csv")
    write_csv(tracking.withColumnRenamed("dir", "direction"), bad, [c if c != "dir" else "direction" for c in tracking.columns])
    with pytest.raises(ValueError, match="renamed.csv"):
        read_csv_table(spark, bad, schemas.TRACKING)


def test_na_text_reads_as_null(spark, tmp_path):
    path = tmp_path / "players.csv"
    path.write_text(
        "player_id,display_name,position,height,weight,birth_date,college_name\n"
        "1,Made Up Name,NA,6-1,200,NA,NA\n"  # a made-up player
    )
    row = read_csv_table(spark, str(path), schemas.PLAYERS).first()
    assert row.position is None and row.birth_date is None and row.weight == 200


def test_text_is_read_as_stored(spark, tmp_path):
    path = tmp_path / "plays.csv"
    # made-up play rows for the test
    path.write_text(
        "game_id,play_id,play_description,quarter,down,yards_to_go,possession_team,defensive_team,"
        "absolute_yardline_number,game_clock,pre_snap_home_score,pre_snap_visitor_score,pass_result,"
        "yards_gained,offense_formation,receiver_alignment,expected_points\n"
        '1,2,"Made up, with a comma",1,1,10,AAA,BBB,35,15:00,0,0,NA,3,SHOTGUN ,2x2,0.5\n'
    )
    row = read_csv_table(spark, str(path), schemas.PLAYS).first()
    assert row.offense_formation == "SHOTGUN " and row.play_description == "Made up, with a comma"
    assert row.pass_result is None


def test_a_renamed_parquet_column_is_an_error(spark, tmp_path):
    path = str(tmp_path / "player_play.parquet")
    renamed = table_df(spark, schemas.PLAYER_PLAY, []).withColumnRenamed("was_targetted_receiver", "was_targeted_receiver")
    renamed.write.parquet(path)
    with pytest.raises(ValueError, match="player_play.parquet lacks .*was_targetted_receiver"):
        read_table(spark, path, schemas.PLAYER_PLAY)

"""Table files are read in small pieces while a table is written, however well they are compressed."""

from __future__ import annotations

from tillroll.sources import sinks


def test_a_large_file_is_read_in_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "PIECE", "20k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1m")
    try:
        spark.range(0, 100_000, 1, 1).write.option("parquet.block.size", 20_000).parquet(f"{tmp_path}/one")
        written = sinks.save_table(spark.read.parquet(f"{tmp_path}/one"), f"{tmp_path}/run", "copy")
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(written.inputFiles()) > 4
    assert written.count() == 100_000
    assert spark.conf.get(sinks.PIECE_SETTING, None) is None

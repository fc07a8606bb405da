"""Slices of token links are few and large rows; a writing task must not hold all of its slices back."""

from pathlib import Path

import pyarrow.parquet as pq

from orderlake.llm.token_links import ROW_GROUP


def test_large_rows_are_written_in_several_row_groups(spark, tmp_path):
    path = str(tmp_path / "slices")
    spark.range(0, 30, 1, 1).selectExpr("id", "transform(sequence(1, 400000), x -> xxhash64(x, id)) as pairs") \
        .write.options(compression="zstd", **ROW_GROUP).parquet(path)
    meta = pq.ParquetFile(next(Path(path).glob("*.parquet"))).metadata
    assert meta.num_rows == 30
    assert max(meta.row_group(i).total_byte_size for i in range(meta.num_row_groups)) < 32 << 20

"""Upload sessions, zone-free hours, and stored tables that follow changed batches."""

from __future__ import annotations
from cuadre.sources.sinks import replace_by_batch


def test_replaced_table_drops_batches_that_left(spark, tmp_path):
    path = str(tmp_path / "report")
    for batches in (["a", "b"], ["b"], ["a", "b"]):
        replace_by_batch(spark.createDataFrame([(b, n) for b in batches for n in (3, 2)], "batch_id string, row_no int"), path)
        assert {r.batch_id for r in spark.read.parquet(path).collect()} == set(batches)

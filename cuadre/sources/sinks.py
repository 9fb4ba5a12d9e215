"""Writers for report tables, error tables and other job outputs.

Report tables are Parquet partitioned by ``batch_id`` and written whole, so
what is stored is always the result of one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_by_batch(df: DataFrame, path: str, key: str = "batch_id") -> None:
    """Write the complete table partitioned by ``key``, in plan order; batches that ``df`` lacks lose their stored rows."""
    order = [key, "row_no"] if "row_no" in df.columns else [key]
    df.hint("rebalance", key).sortWithinPartitions(*order).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(key).parquet(path)


def read_by_batch(spark, path: str, schema) -> DataFrame:
    """Read a table written by :func:`replace_by_batch` back with its original column order."""
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])

"""Approximate and sampled views of the counts: sketches instead of exact passes.

* distinct venues per site: HyperLogLog++ (``approx_count_distinct``);
* quantity quantiles per category: Greenwald-Khanna (``percentile_approx``);
* heavy item types: a mergeable Misra-Gries summary per partition, merged by
  a plain distributed sum;
* audit sample: an exact-size stratified draw that never ranks a whole stratum
  in one task;
* outliers: exact median and median absolute deviation per category, whose
  aggregation buffers hold one counter per distinct value.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.numbers import is_plain_decimal, plain_number
from cuadre.functions.text import strip_ws
from cuadre.operators.current import current_rows
from cuadre.operators.routing import INVENTORY_SLOTS
from cuadre.plans.facts import with_categories
from cuadre.sources.tables import Tables, output_dir


def _nonempty(c):
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "")


def approx_distinct_venues_job(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per upload set and site: estimated distinct venues (HLL++, 2% standard error) and exact rows."""
    inv = Tables(spark, base_dir).inventory_rows.select(
        "batch_id", strip_ws("site").alias("site"), strip_ws("venue").alias("venue")
    )
    return inv.where(_nonempty("site")).groupBy("batch_id", "site").agg(
        F.approx_count_distinct(F.when(_nonempty("venue"), F.col("venue")), rsd).cast("double").alias("approx_venues"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def categorized_quantities(inventory_rows: DataFrame) -> DataFrame:
    """Current rows with a plain-decimal qty, one row per category the item type matches."""
    cur = current_rows(inventory_rows, slots=INVENTORY_SLOTS, columns=("item_type", "qty"))
    cur = cur.where(is_plain_decimal("qty")).withColumn("q", plain_number("qty"))
    return with_categories(cur).select(
        "batch_id", "upload_id", "row_no", "q", F.explode("categories").alias("category")
    )


def approx_qty_quantiles_job(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quantity per category."""
    rows = categorized_quantities(Tables(spark, base_dir).inventory_rows)
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("q", [0.5, 0.9, 0.99], accuracy).alias("p"),
    ).select("category", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary with ``k`` counters over an Arrow column.

    Each batch's exact value counts are merged into the counters; when more
    than ``k`` remain, the (k+1)-th largest count is subtracted from all and
    non-positive counters are dropped. Estimates undercount by at most
    n / (k + 1), and summaries of different partitions merge by summing.
    The partition's row total is emitted as a row with a NULL item.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    def run(batches):
        counts: dict[str, int] = {}
        total = 0
        for batch in batches:
            col = batch.column(0).drop_null()
            total += len(col)
            if len(col) == 0:
                continue
            vc = pc.value_counts(col)
            for value, cnt in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                counts[value] = counts.get(value, 0) + cnt
            if len(counts) > k:
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {v: c - cut for v, c in counts.items() if c > cut}
        items = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(items + [None], pa.string()), pa.array([counts[i] for i in items] + [total], pa.int64())],
            names=["item_type", "est"],
        )

    return run


def heavy_item_types_job(spark: SparkSession, base_dir: str, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Item-type texts making up at least ``share`` of all count rows, found in one pass.

    With ``k`` counters the estimates are at most n/(k+1) low, so reporting
    estimates of at least ``share - 1/(k+1)`` of n keeps every heavy text and
    no text below that bound.
    """
    inv = Tables(spark, base_dir).inventory_rows.select("item_type")
    sketch = inv.mapInArrow(_misra_gries(k), "item_type string, est long")
    merged = sketch.groupBy("item_type").agg(F.sum("est").alias("est_rows")).persist(StorageLevel.MEMORY_AND_DISK)
    n = merged.where(F.col("item_type").isNull()).select("est_rows").first()[0] or 0
    floor = share * n - n / (k + 1)
    return merged.where(F.col("item_type").isNotNull() & (F.col("est_rows") >= F.lit(floor))).select(
        "item_type", F.col("est_rows").cast("bigint").alias("est_rows")
    )


def audit_sample(inventory_rows: DataFrame, fraction: float = 0.01, seed: int = 17, buckets: int = 1024) -> DataFrame:
    """Exactly ceil(fraction * n) rows per (batch, stripped site) stratum, uniformly, repeatable by seed.

    Each row gets a seeded hash priority; the ceil(fraction * n) smallest win.
    To avoid ranking a whole stratum in one task, priorities are bucketed:
    bucket counts (a small aggregate) locate the one boundary bucket per
    stratum, rows below it are taken outright, and only the boundary bucket
    (about n / buckets rows) is ranked.
    """
    cur = current_rows(inventory_rows, slots=INVENTORY_SLOTS, columns=("site",))
    prio = F.xxhash64(F.lit(seed), "upload_id", "row_no").bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    rows = cur.select(
        "batch_id", "upload_id", "row_no",
        F.when(_nonempty(strip_ws("site")), strip_ws("site")).alias("site"),
        prio.alias("prio"),
    ).withColumn("bucket", F.floor(F.col("prio") * buckets).cast("int"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    stratum = ["batch_id", "site"]
    counts = rows.groupBy(*stratum, "bucket").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*stratum).orderBy("bucket")
    counts = counts.withColumn("through", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    counts = counts.withColumn("n", F.sum("c").over(Window.partitionBy(*stratum)))
    counts = counts.withColumn("need", F.ceil(F.col("n") * F.lit(fraction)))
    cuts = counts.where((F.col("through") >= F.col("need")) & (F.col("through") - F.col("c") < F.col("need"))).select(
        F.col("batch_id").alias("c_batch"), F.col("site").alias("c_site"),
        F.col("bucket").alias("cut"), (F.col("need") - (F.col("through") - F.col("c"))).alias("take"),
    )
    same = F.col("batch_id").eqNullSafe(F.col("c_batch")) & F.col("site").eqNullSafe(F.col("c_site"))
    j = rows.join(cuts, same)
    below = j.where(F.col("bucket") < F.col("cut"))
    edge = j.where(F.col("bucket") == F.col("cut"))
    edge = edge.withColumn("r", F.row_number().over(Window.partitionBy(*stratum).orderBy("prio", "upload_id", "row_no")))
    edge = edge.where(F.col("r") <= F.col("take"))
    cols = ["batch_id", "site", "upload_id", "row_no"]
    return below.select(*cols).unionByName(edge.select(*cols))


def audit_sample_job(spark: SparkSession, base_dir: str, seed: int = 17) -> DataFrame:
    """One-percent stratified audit sample per upload set and site, written as a table."""
    df = audit_sample(Tables(spark, base_dir).inventory_rows, seed=seed)
    path = output_dir(spark, f"audit_sample_seed{seed}", base_dir)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def qty_outlier_flags_job(spark: SparkSession, base_dir: str, spread: float = 10.0) -> DataFrame:
    """Quantities above median + 10 * max(MAD, 1) of their category."""
    rows = categorized_quantities(Tables(spark, base_dir).inventory_rows).persist(StorageLevel.MEMORY_AND_DISK)
    med = rows.groupBy("category").agg(F.median("q").alias("median"))
    # One row per category: the category list is fixed, so this side is bounded.
    with_m = rows.join(F.broadcast(med), "category")
    mad = with_m.groupBy("category").agg(F.median(F.abs(F.col("q") - F.col("median"))).alias("mad"))
    j = with_m.join(F.broadcast(mad), "category")
    flagged = j.where(F.col("q") > F.col("median") + F.lit(spread) * F.greatest(F.col("mad"), F.lit(1.0)))
    return flagged.select("upload_id", "row_no", "category", "batch_id", F.col("q").alias("qty"), "median", "mad")


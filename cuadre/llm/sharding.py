"""Even shards that keep linked documents together.

Large groups of linked documents are placed first, the largest before the others,
each in the emptiest shard; what a shard has no room for goes on to the next, so a
group larger than a shard fills one after another. Other documents start in a
shard picked by their id, among those that are not full. In each round, every
smaller group counts its members by shard, and members elsewhere move to the
fullest shard that still has room for them; a shard takes in no more than its
quota allows. Links run through the group, not between its members, so a group of
any size adds one row to a round for each of its documents.

At the end every shard gets its exact quota: shard sizes in documents are at
most one apart (the law "rows"). Documents over the quota move to shards with
free slots, those without links first.

Defined results: a null text has no bytes and no links, as has an empty one;
equal texts are linked; rows that share an id are separate documents; an empty
table gives an empty result. Further input columns are not returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.sources.tables import store

SHARDS = 8
ROUNDS = 3
#: Groups over this part of a shard are large; there are at most SHARDS / LARGE of them.
LARGE = 1 / 16
#: Documents whose slots one task numbers.
STRETCH_DOCS = 5_000


def _chance(*columns: Column | str) -> Column:
    """A fixed pseudorandom number from 0 to 1 for each row."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def fill_shards(groups: list[tuple[int, int]], capacity: int) -> tuple[list[tuple[int, int, int, int]], list[int]]:
    """(link, low, high, shard): where members low to high - 1 of each group (link, size) go; and the shards with room left."""
    room, places = [capacity] * SHARDS, []
    for link, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        low = 0
        while low < size and max(room):
            shard = room.index(max(room))
            high = min(size, low + room[shard])
            places.append((link, low, high, shard))
            room[shard] -= high - low
            low = high
    return places, [s for s in range(SHARDS) if room[s]] or list(range(SHARDS))


def _ranked(rows: DataFrame, group: str, total: int) -> DataFrame:
    """Number the rows of each group from 0 as `rank`, by tier; a task numbers one stretch of a group."""
    rows = rows.withColumn("stretch", F.pmod(F.xxhash64("row_key"), F.lit(max(1, total // STRETCH_DOCS))))
    key = [group, "tier", "stretch"]
    before = Window.partitionBy(group).orderBy("tier", "stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*key).agg(F.count("*").alias("n")).select(*key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy(*key).orderBy("row_key")
    return rows.withColumn("own", F.row_number().over(own)).join(starts, key).withColumn("rank", F.expr("start + own - 1"))


def _move(placed: DataFrame, capacity: float, turn: int) -> DataFrame | None:
    """One round: members of smaller groups follow their group as far as the shards have room. None if all are where they want to be."""
    votes = placed.where("linked and not large").groupBy("link", "shard").agg(F.count("*").alias("n"))
    # Documents without links can leave any shard at the end, so they take no room here.
    held = dict(placed.where("linked").groupBy("shard").agg(F.count("*")).collect())
    room = F.create_map(*[F.lit(x) for s in range(SHARDS) for x in (s, max(0.0, capacity - held.get(s, 0)))])
    # A group that a shard holds in part gains most where it is strongest, unless nothing more fits there.
    group = Window.partitionBy("link")
    ranked = votes.withColumn("size", F.sum("n").over(group)).withColumn("fits", F.least(F.col("size"), F.col("n") + room[F.col("shard")]))
    order = group.orderBy(F.desc("fits"), F.desc("n"), F.xxhash64("link", "shard"))
    goals = ranked.withColumn("place", F.row_number().over(order)).where("place = 1").select("link", F.col("shard").alias("goal"))
    wishes = placed.join(goals, "link", "left").withColumn("goal", F.coalesce("goal", "shard"))
    wanted = wishes.where("goal != shard").groupBy("shard", "goal").agg(F.count("*").alias("n")).collect()  # at most one row for each pair of shards
    if not wanted:
        return None
    coming, going = [0] * SHARDS, [0] * SHARDS
    for row in wanted:
        coming[row["goal"]] += row["n"]
        going[row["shard"]] += row["n"]
    quota = [min(1.0, max(0.0, capacity - held.get(s, 0) + min(going[s], coming[s])) / coming[s]) if coming[s] else 0.0 for s in range(SHARDS)]
    # A group moves as one.
    goes = (F.col("goal") != F.col("shard")) & (_chance("link", F.lit(turn)) < F.element_at(F.array(*map(F.lit, quota)), F.col("goal") + 1))
    return wishes.select("row_key", "id", "size_bytes", "text_crc32", "link", "linked", "large", F.when(goes, F.col("goal")).otherwise(F.col("shard")).alias("shard"))


def _settle(placed: DataFrame, total: int) -> DataFrame:
    """Exact quotas and gapless slots: documents are numbered within shards, and those past the quota fill the free slots."""
    ranked = _ranked(placed.withColumn("tier", F.when(F.col("linked"), 0).otherwise(1)), "shard", total)
    held = dict(placed.groupBy("shard").agg(F.count("*")).collect())
    by_size = sorted(range(SHARDS), key=lambda s: (-held.get(s, 0), s))
    quota = {s: total // SHARDS + (place < total % SHARDS) for place, s in enumerate(by_size)}
    over, free, seen, open_ = {}, [], 0, 0
    for s in range(SHARDS):
        have = held.get(s, 0)
        over[s] = seen
        seen += max(0, have - quota[s])
        if have < quota[s]:
            free.append((s, have, open_, open_ + quota[s] - have))
            open_ += quota[s] - have
    array = lambda values: F.array(*[F.lit(v).cast("bigint") for v in values])
    limit = F.element_at(array([quota[s] for s in range(SHARDS)]), F.col("shard") + 1)
    spare = F.col("rank") - limit + F.element_at(array([over[s] for s in range(SHARDS)]), F.col("shard") + 1)
    shard, slot = F.col("shard"), F.col("rank")
    for s, have, low, high in free:
        here = (F.col("rank") >= limit) & (spare >= low) & (spare < high)
        shard, slot = F.when(here, F.lit(s)).otherwise(shard), F.when(here, spare - low + have).otherwise(slot)
    return ranked.select("id", "size_bytes", "text_crc32", shard.cast("int").alias("shard"), slot.cast("bigint").alias("slot"))


def even_shards(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, size, text_crc32, law, shard, slot, grown_shard) for every row."""
    content = F.coalesce(F.col(text), F.lit(""))
    start = docs.select(
        F.monotonically_increasing_id().alias("row_key"),
        F.col(doc_id).alias("id"),
        (F.octet_length(content) + 1).cast("bigint").alias("size_bytes"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(content).alias("link"),
        (content != "").alias("linked"),
    )
    start = store(start, "sharding-documents")
    total = start.count()
    least = total / SHARDS * LARGE
    groups = start.where("linked").groupBy("link").agg(F.count("*").alias("n")).where("n > 1")
    large = [(r["link"], r["n"]) for r in groups.where(F.col("n") > least).collect()]
    places, open_ = fill_shards(large, total // SHARDS)
    picked = F.element_at(F.array(*map(F.lit, open_)), (F.pmod(F.xxhash64("id", "row_key"), F.lit(len(open_))) + 1).cast("int"))
    columns = ["row_key", "id", "size_bytes", "text_crc32", "link", "linked", "large", "shard"]
    start = start.withColumns({"large": F.col("link").isin([link for link, _ in large]), "shard": picked})
    placed = start.where("not large").join(groups, "link", "left").withColumn("linked", F.col("linked") & F.col("n").isNotNull()).select(columns)
    if places:
        goals = docs.sparkSession.createDataFrame(places, "of bigint, low bigint, high bigint, goal int")
        members = _ranked(start.where("large").withColumn("tier", F.lit(0)), "link", total)
        members = members.join(F.broadcast(goals), F.expr("link = of and rank >= low and rank < high"), "left").withColumn("shard", F.coalesce("goal", "shard"))
        placed = placed.union(members.select(columns))
    placed = store(placed, "sharding-round")
    for turn in range(ROUNDS):
        moved = _move(placed, total / SHARDS, turn)
        if moved is None:
            break
        placed = store(moved, "sharding-round")
    return _settle(placed, total).select(
        F.col("id").alias(doc_id), F.col("size_bytes").alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document."""
    return even_shards(spark.read.parquet(f"{folder}/documents.parquet"))

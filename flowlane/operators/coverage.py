"""Which messages of a log an ingest has landed, how often, and which it skipped.

An ingest records the half-open offset ranges that it committed. Each message
below the end of its partition's last range is landed once for every range that
holds its offset: normally one, none if it was skipped, more if it was read again.

Offsets are compared in slices of SLICE neighbouring offsets, so no task ever holds
more of a busy partition than that. A range counts by its two ends, however long it
is: what its start adds is carried on to the later slices that hold messages. Runs of
messages that continue over a border are put together afterwards, from one or two
rows a slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]
SLICE = 1 << 14
# Most range pieces that are broadcast to the tasks that read messages.
BROADCAST_PIECES = 1_000_000


def _slice(offset: str) -> Column:
    return F.floor(F.col(offset) / SLICE)


def _slices_of(log: DataFrame) -> DataFrame:
    """The slices that hold messages."""
    return log.select(*PARTITION, _slice("offset").alias("slice")).distinct()


def cut_ranges(ranges: DataFrame, slices: DataFrame) -> DataFrame:
    """Ranges (start_offset up to, not including, end_offset) cut at the borders of slices; empty ones vanish.

    The ranges must not overlap. Of the slices that a range enters after its first one,
    only those in ``slices`` get a piece.
    """
    slice_end = (F.col("slice") + 1) * SLICE
    whole = ranges.filter("end_offset > start_offset").select(*PARTITION, _slice("start_offset").alias("slice"), "start_offset", "end_offset")
    first = whole.withColumn("end_offset", F.least("end_offset", slice_end))
    # At most one range crosses each border, so a partition has few of these rows.
    crossing = whole.filter(F.col("end_offset") > slice_end).select(*PARTITION, "slice", F.col("end_offset").alias("until"))
    entered = slices.withColumn("until", F.lit(None).cast("bigint")).unionByName(crossing)
    so_far = Window.partitionBy(*PARTITION).orderBy("slice", F.col("until").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    later = (
        entered.withColumn("end_offset", F.last("until", ignorenulls=True).over(so_far))
        .withColumn("start_offset", F.col("slice") * SLICE)
        .filter("until IS NULL AND end_offset > start_offset")
        .withColumn("end_offset", F.least("end_offset", slice_end))
    )
    return first.unionByName(later.drop("until"))


def committed_ranges(commits: DataFrame) -> DataFrame:
    """The offset ranges of an ingest's commits; copies of a commit (same batch and partition) count once."""
    return commits.dropDuplicates(["batch_id", *PARTITION]).select(*PARTITION, "start_offset", "end_offset")


def landings(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each message position below its partition's last committed offset, with how many ranges hold it.

    Copies of a message count once, equal ranges each. Partitions without ranges give no rows.
    """
    # One row per topic partition.
    marks = ranges.groupBy(*PARTITION).agg(F.max("end_offset").alias("mark"))
    messages = log.join(F.broadcast(marks), PARTITION).filter(F.col("offset") < F.col("mark")).select(*PARTITION, "offset")
    # How many more ranges hold an offset than the one before it; ends that many ranges share are summed up first.
    borders = (
        ranges.filter("end_offset > start_offset")
        .select(*PARTITION, F.explode(F.array(
            F.struct(F.col("start_offset").alias("offset"), F.lit(1).cast("bigint").alias("change")),
            F.struct(F.col("end_offset").alias("offset"), F.lit(-1).cast("bigint").alias("change")))).alias("border"))
        .select(*PARTITION, "border.*").groupBy(*PARTITION, "offset").agg(F.sum("change").alias("change"))
    )
    # The ranges that are open where a slice begins, from one row a slice.
    earlier = Window.partitionBy(*PARTITION).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        borders.select(*PARTITION, _slice("offset").alias("slice"), "change")
        .unionByName(_slices_of(messages).withColumn("change", F.lit(0).cast("bigint")))
        .groupBy(*PARTITION, "slice").agg(F.sum("change").alias("change"))
        .withColumn("change", F.sum("change").over(earlier)).filter("change != 0")
        .select(*PARTITION, (F.col("slice") * SLICE).alias("offset"), "change")
    )
    rows = (
        messages.select("*", F.lit(0).cast("bigint").alias("change"), F.lit(True).alias("is_message"))
        .unionByName(borders.unionByName(carried).withColumn("is_message", F.lit(False)))
        .withColumn("slice", _slice("offset"))
    )
    # One shuffle serves the grouping and the running sum.
    per_offset = rows.repartition(*PARTITION, "slice").groupBy(*PARTITION, "slice", "offset").agg(
        F.sum("change").alias("change"), F.max("is_message").alias("is_message"))
    in_slice = Window.partitionBy(*PARTITION, "slice").orderBy("offset")
    return per_offset.withColumn("landings", F.sum("change").over(in_slice)).filter("is_message").select(*PARTITION, "slice", "offset", "landings")


def coverage_runs(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Unbroken runs of messages that landed equally often, other than once.

    Offsets that the log doesn't hold don't break a run.
    """
    in_slice = Window.partitionBy(*PARTITION, "slice").orderBy("offset")
    changed = lambda w: F.coalesce((F.col("landings") != F.lag("landings").over(w)).cast("int"), F.lit(0))
    runs = (
        landings(log, ranges)
        .withColumn("changed", changed(in_slice)).withColumn("run", F.sum("changed").over(in_slice))
        .groupBy(*PARTITION, "slice", "run")
        .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("messages"), F.first("landings").alias("landings"))
        .withColumn("last_run", F.max("run").over(Window.partitionBy(*PARTITION, "slice")))
        .checkpoint()
    )
    at_border = (F.col("run") == 0) | (F.col("run") == F.col("last_run"))
    # At most two rows a slice: its first run may continue the slice before, its last one the next.
    over_slices = Window.partitionBy(*PARTITION).orderBy("first_offset")
    joined = (
        runs.filter(at_border)
        .withColumn("starts", F.greatest(changed(over_slices), (F.col("run") > 0).cast("int")))
        .withColumn("stretch", F.sum("starts").over(over_slices))
        .groupBy(*PARTITION, "stretch")
        .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("messages").alias("messages"), F.first("landings").alias("landings"))
    )
    columns = [*PARTITION, "first_offset", "last_offset", "messages", "landings"]
    return joined.select(*columns).unionByName(runs.filter(~at_border).select(*columns)).filter("landings != 1")


def messages_in(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of the log whose offsets lie in one of the ranges, which must not overlap."""
    pieces = cut_ranges(ranges, _slices_of(log)).checkpoint()
    if pieces.count() <= BROADCAST_PIECES:
        pieces = F.broadcast(pieces)
    return (
        log.withColumn("slice", _slice("offset"))
        .join(pieces, [*PARTITION, "slice"])
        .filter("offset >= start_offset AND offset < end_offset")
        .select(*log.columns)
    )

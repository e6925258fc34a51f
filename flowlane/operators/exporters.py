"""Health and load of exporting devices, and the traffic between address ranges.

One device may send a third of all flows. What the reports keep of a device is
therefore first folded into its time slots, while rows are still where they were
read, and slots are then compared day by day. Between two days only their
first and last slots matter, so no task ever sorts all of a device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlane.functions.timeparse import MICROS_PER_HOUR, parse_flow_time, utc_floor
from flowlane.operators.ranges import tag_addresses

# Rates are billed over five minutes.
SLOT_MICROS = 300_000_000
SLOTS_PER_DAY = 288
# Spans compared in one task: silences are at least a slot long.
SLOTS_PER_STRETCH = 1024


def exporter_silences(flows: DataFrame, longest_pause: int = 900_000_000) -> DataFrame:
    """Periods of more than ``longest_pause`` microseconds in which a device delivered no flows.

    A device is heard when its flows arrive. Within a slot as long as the pause there is
    no silence, so only each slot's first and last times are compared. A device that was
    not heard for that long before the latest time of all is still silent.
    """
    at = F.unix_micros(parse_flow_time(F.col("timestamp_arrival")))
    slots = (
        flows.select("peer_ip_src", at.alias("at")).dropna()
        .groupBy("peer_ip_src", F.floor(F.col("at") / longest_pause).alias("slot"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .withColumn("stretch", F.floor(F.col("slot") / SLOTS_PER_STRETCH))
        .checkpoint()
    )
    stretches = slots.groupBy("peer_ip_src", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def pauses(spans: DataFrame, *keys: str) -> DataFrame:
        before = F.lag("last").over(Window.partitionBy(*keys).orderBy("first"))
        return spans.select("peer_ip_src", before.alias("since"), F.col("first").alias("until"), F.col("first").alias("measured"))

    latest = slots.agg(F.max("last")).first()[0]
    ends = slots.groupBy("peer_ip_src").agg(F.max("last").alias("since")).select(
        "peer_ip_src", "since", F.lit(None).cast("bigint").alias("until"), F.lit(latest).cast("bigint").alias("measured"))
    found = pauses(slots, "peer_ip_src", "stretch").union(pauses(stretches, "peer_ip_src")).union(ends)
    return found.filter(F.col("measured") - F.col("since") > longest_pause).select(
        "peer_ip_src", F.timestamp_micros("since").alias("silent_from"), F.timestamp_micros("until").alias("silent_until"),
        (F.col("measured") - F.col("since")).alias("silent_us"))


def _slot(micros: Column) -> Column:
    return F.floor(micros / SLOT_MICROS)


def _bytes_by_slot(flows: DataFrame) -> DataFrame:
    """Per device and slot: bytes that fall there alone, and by how much the bytes of whole slots change from there on.

    A flow's bytes are spread evenly over its time. However long it is, it makes three
    rows: its first slot, the rise after it, and its last slot, where the rise ends.
    Decimals make every rise end exactly.
    """
    start, end = F.col("start"), F.col("end")
    share = lambda micros: (F.col("bytes").cast("decimal(20,0)") * micros.cast("decimal(9,0)") / (end - start).cast("decimal(19,0)")).cast("decimal(38,8)")
    whole, none = share(F.lit(SLOT_MICROS)), F.lit(0).cast("decimal(38,8)")
    first, last = F.col("first_slot"), F.col("last_slot")
    piece = lambda slot, own, change, total: F.struct(slot.alias("slot"), own.alias("own"), change.alias("change"), total.alias("total"))
    zero = F.lit(0).cast("bigint")
    pieces = F.when(first == last, F.array(piece(first, F.col("bytes").cast("decimal(38,8)"), none, F.col("bytes")))).otherwise(F.array(
        piece(first, share((first + 1) * SLOT_MICROS - start), none, F.col("bytes")), piece(first + 1, none, whole, zero), piece(last, share(end - last * SLOT_MICROS), -whole, zero)))
    return flows.select("peer_ip_src", F.explode(pieces).alias("piece")).groupBy("peer_ip_src", "piece.slot").agg(
        F.sum("piece.own").alias("own"), F.sum("piece.change").alias("change"), F.sum("piece.total").alias("total"))


def exporter_p95_rate(flows: DataFrame) -> DataFrame:
    """Per device its bytes, its peak bit rate and its 95th percentile over five-minute intervals.

    The period runs from the first to the last interval that any device used; intervals
    without traffic count as zero, but no rows are made for them.
    """
    start, end = (F.unix_micros(parse_flow_time(F.col(f"timestamp_{side}"))) for side in ("start", "end"))
    counted = flows.select("peer_ip_src", "bytes", start.alias("start"), end.alias("end")).dropna().filter("bytes >= 0").withColumns({
        # Without a duration, all bytes fall at the end.
        "first_slot": _slot(F.least("start", "end")),
        "last_slot": _slot(F.when(F.col("start") < F.col("end"), F.col("end") - 1).otherwise(F.col("end")))})
    slots = _bytes_by_slot(counted).withColumn("day", F.floor(F.col("slot") / SLOTS_PER_DAY)).checkpoint()
    period = slots.agg(F.min("slot"), F.max("slot")).first()
    dropped = 0 if period[0] is None else (period[1] - period[0] + 1) // 20

    # One row per device and day: the level that the day starts with, and the next used slot after it.
    days = Window.partitionBy("peer_ip_src").orderBy("day")
    by_day = slots.groupBy("peer_ip_src", "day").agg(F.sum("change").alias("change"), F.min("slot").alias("first")).select(
        "peer_ip_src", "day", (F.sum("change").over(days) - F.col("change")).alias("level_before"), F.lead("first").over(days).alias("next_day"))
    in_day = Window.partitionBy("peer_ip_src", "day").orderBy("slot")
    levels = slots.join(by_day, ["peer_ip_src", "day"]).select(
        "peer_ip_src", "own", (F.col("level_before") + F.sum("change").over(in_day)).alias("level"),
        (F.coalesce(F.lead("slot").over(in_day), F.col("next_day")) - F.col("slot") - 1).alias("unused"))
    # A slot with its own bytes, and the slots up to the next such one, which only long flows cross.
    amounts = levels.select("peer_ip_src", F.explode(F.array(
        F.struct((F.col("own") + F.col("level")).cast("double").alias("bytes"), F.lit(1).cast("bigint").alias("slots")),
        F.struct(F.col("level").cast("double").alias("bytes"), F.col("unused").alias("slots")))).alias("a"))
    amounts = amounts.select("peer_ip_src", "a.*").filter("slots > 0 AND bytes > 0").groupBy("peer_ip_src", "bytes").agg(
        F.sum("slots").alias("slots")).withColumn("size", F.floor(F.log2("bytes") * 16)).checkpoint()

    # The percentile's class of sizes is found first, then its place among the amounts of that class alone.
    larger = Window.partitionBy("peer_ip_src").orderBy(F.desc("size"))
    classes = amounts.groupBy("peer_ip_src", "size").agg(F.sum("slots").alias("slots")).withColumn("up_to", F.sum("slots").over(larger)).filter(
        (F.col("up_to") > dropped) & (F.col("up_to") - F.col("slots") <= dropped)).select("peer_ip_src", "size", (F.col("up_to") - F.col("slots")).alias("above"))
    in_class = Window.partitionBy("peer_ip_src", "size").orderBy(F.desc("bytes"))
    percentile = amounts.join(classes, ["peer_ip_src", "size"]).withColumn("up_to", F.col("above") + F.sum("slots").over(in_class)).filter(
        F.col("up_to") > dropped).groupBy("peer_ip_src").agg(F.max("bytes").alias("p95"))
    peaks = amounts.groupBy("peer_ip_src").agg(F.max("bytes").alias("peak"))
    rate = lambda c: (F.coalesce(F.col(c), F.lit(0.0)) * 8 / (SLOT_MICROS / 1_000_000))
    return slots.groupBy("peer_ip_src").agg(F.sum("total").alias("bytes")).join(peaks, "peer_ip_src", "left").join(percentile, "peer_ip_src", "left").select(
        "peer_ip_src", "bytes", rate("peak").alias("peak_bps"), rate("p95").alias("p95_bps"))


def network_traffic_matrix(flows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Traffic between every two address ranges that any flow connects, and the bytes of its busiest hour.

    Addresses outside all ranges share a null range. Flows without a readable end time
    count for everything but the busiest hour.
    """
    hour = utc_floor(parse_flow_time(F.col("timestamp_end")), MICROS_PER_HOUR)
    sums = lambda rows: [rows.alias("rows"), *[F.sum(c).alias(c) for c in ("flows", "packets", "bytes")]]
    slim = flows.select("ip_src", "ip_dst", "flows", "packets", "bytes", hour.alias("hour"))
    pair = ["src_position", "dst_position"]
    hourly = tag_addresses(slim, ranges, {"ip_src": "src", "ip_dst": "dst"}).groupBy(*pair, "hour").agg(*sums(F.count("*")))
    totals = hourly.groupBy(*pair).agg(*sums(F.sum("rows")), F.max(F.when(F.col("hour").isNotNull(), F.col("bytes"))).alias("busy_hour_bytes"))
    for side in ("src", "dst"):
        totals = totals.join(ranges.select(F.col("position").alias(f"{side}_position"), F.col("cidr").alias(f"{side}_cidr")), f"{side}_position", "left")
    return totals.select("src_position", "src_cidr", "dst_position", "dst_cidr", "rows", "flows", "packets", "bytes", "busy_hour_bytes")

"""A stream that reports ads which no search finds any more.

For each ad the state holds the periods in which it kept being fetched, however many
responses held it.  A fetch only ever extends, joins or adds periods, so the result
doesn't depend on the order in which responses land.  A timer per ad reports the
closing once the stream's clock, the latest fetch of any response, has passed it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from hirelens.functions.ids import parse_job_id
from hirelens.operators.normalize import explode_hits
from hirelens.session import path_exists
from hirelens.streaming import changelog
from hirelens.streaming.jobs import StreamRun, _trigger

DAY = 24 * 3600 * 1_000_000
# Responses may land this many days after newer ones; the watermark stays as far behind.
MOST_LATE_DAYS = 3650
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
CLOSINGS = "job_id bigint, closings array<struct<last_fetched_at: bigint, closed_at: bigint, reopened_at: bigint>>"


def join_periods(periods: list[tuple[int, int]], times: list[int], gap: int) -> list[tuple[int, int]]:
    """The periods with ``times`` added, joined wherever at most ``gap`` lies between two of them."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted([*periods, *((t, t) for t in times)]):
        if joined and start - joined[-1][1] <= gap:
            joined[-1] = (joined[-1][0], max(joined[-1][1], end))
        else:
            joined.append((start, end))
    return joined


class AdPeriods(StatefulProcessor):
    """Keeps each ad's periods and gives its closings whenever they change; times are microseconds."""

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.periods = handle.getValueState("periods", "starts array<bigint>, ends array<bigint>")

    def _timer(self, end: int) -> int:
        """When the watermark, in whole milliseconds, shows that the gap after ``end`` is too long."""
        return (end + self.gap) // 1000 + 1 - MOST_LATE_DAYS * DAY // 1000

    def _closings(self, job_id: int, periods: list[tuple[int, int]], now: int) -> Row:
        found = [(end, end + self.gap, start) for (_, end), (start, _) in zip(periods, periods[1:])]
        last = periods[-1][1]
        if self._timer(last) <= now:
            found.append((last, last + self.gap, None))
        return Row(job_id=job_id, closings=[Row(last_fetched_at=a, closed_at=b, reopened_at=c) for a, b, c in found])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = list(zip(*self.periods.get())) if self.periods.exists() else []
        periods = join_periods(known, [r.fetched for r in rows], self.gap)
        if periods == known:
            return
        if known and known[-1][1] != periods[-1][1]:
            self.handle.deleteTimer(self._timer(known[-1][1]))
        if not known or known[-1][1] != periods[-1][1]:
            self.handle.registerTimer(self._timer(periods[-1][1]))
        self.periods.update(tuple(map(list, zip(*periods))))
        if len(periods) > 1 or len(known) > 1 or known and known[-1][1] != periods[-1][1]:
            yield self._closings(key[0], periods, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield self._closings(key[0], list(zip(*self.periods.get())), timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def start_closings_stream(
    pages: DataFrame, output: str, checkpoint: str, days: int = 7, available_now: bool = True, interval: str = "1 minute"
) -> StreamRun:
    """Keep ``<output>/closings`` current: ads that more than ``days`` days have passed without a fetch, and their returns.

    A response without ads moves the clock too.  One that lands late counts at the time of its fetch, and can
    undo, split or move a closing that was reported.
    """
    fetched = (F.col("fetched_at") - F.expr(EPOCH)).cast("interval second").cast("decimal(38,6)") * 1_000_000
    timed = pages.withColumn("fetched", fetched.cast("bigint")).withColumn("clock", F.timestamp_micros("fetched"))
    timed = timed.withWatermark("clock", f"{MOST_LATE_DAYS} days")
    hits = timed.select("fetched", "clock", F.explode("hits").alias("hit")).where("hit is not null")
    fetches = hits.select(parse_job_id(F.col("hit.id")).alias("job_id"), "fetched", "clock").where("job_id is not null")
    changed = fetches.groupBy("job_id").transformWithState(AdPeriods(days * DAY), CLOSINGS, "update", "EventTime")
    path = f"{output.rstrip('/')}/closings"

    def apply(batch: DataFrame, batch_id: int) -> None:
        # An ad whose timer fires in the batch that changed it comes twice, with equal closings.
        latest = batch.dropDuplicates(["job_id"])
        changelog.write_batch(latest, batch_id, path)

    spark = pages.sparkSession
    before = spark.conf.get(STATE_STORE, None)
    # Timers need this store; a query keeps the settings that it starts with.
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer = changed.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", f"{checkpoint}/closings")
        query = _trigger(writer, available_now, interval).start()
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)
    return StreamRun([query], output)


def current_closings(spark: SparkSession, output: str) -> DataFrame:
    """One row per closing: ``job_id``, ``last_fetched_at``, ``closed_at`` and ``reopened_at``, null while the ad is gone."""
    path = f"{output.rstrip('/')}/closings"
    if not path_exists(spark, path):
        latest = spark.createDataFrame([], CLOSINGS)
    else:
        latest = changelog.current(spark, path, ["job_id"])
    times = latest.select("job_id", F.inline("closings"))
    # Counted from the epoch without a time zone.
    wall = lambda name: (F.expr(EPOCH) + F.make_dt_interval(secs=(F.col(name) / F.lit(1_000_000)).cast("decimal(18,6)"))).alias(name)
    return times.select("job_id", *map(wall, ("last_fetched_at", "closed_at", "reopened_at")))

"""The market over time: ads open on every day, and lasting changes in the number of new ads."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_WEEKS = 4


def open_ads_by_day(ads: DataFrame) -> DataFrame:
    """``(day, occupation, open_ads)``: distinct ads open at each day's first moment.

    Days run from the first to the last publication.  An ad's overlapping versions
    are cut so that each of its days counts once; what opens and closes on a day is then added
    up, and running sums give the open ads.  No row is made for an ad and day.
    """
    published = F.to_date("publication_date")
    last = ads.agg(F.max(F.unix_date(published))).first()[0]
    opens = F.unix_date(published) + F.when(F.col("publication_date") > published.cast("timestamp_ntz"), 1).otherwise(0)
    dated = ads.where("job_id is not null and occupation is not null and publication_date is not null and application_deadline is not null")
    closes = F.unix_date(F.to_date("application_deadline"))
    spans = dated.select("occupation", "job_id", opens.alias("start"), F.least(closes, F.lit(last)).alias("end")).where("start <= end").distinct()
    earlier = Window.partitionBy("occupation", "job_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("start", F.greatest("start", F.max("end").over(earlier) + 1)).where("start <= end")
    events = F.array(F.struct(F.col("start").alias("from"), F.lit(1).alias("change")), F.struct((F.col("end") + 1).alias("from"), F.lit(-1).alias("change")))
    changes = spans.select("occupation", F.inline(events)).groupBy("occupation", "from").agg(F.sum("change").alias("change"))
    # At most one row per occupation and day.
    in_order = Window.partitionBy("occupation").orderBy("from")
    levels = changes.select("occupation", "from", F.sum("change").over(in_order).alias("open_ads"), F.lead("from").over(in_order).alias("next"))
    days = F.explode(F.sequence("from", F.col("next") - 1))
    return levels.where("open_ads > 0").select("occupation", "open_ads", days.alias("day")).select(F.date_from_unix_date("day").alias("day"), "occupation", "open_ads")


def divide(counts: list[int]) -> list[int]:
    """Starts of the periods into which a weekly series falls.

    A period's ads are taken as evenly spread over its weeks.  The division is the most
    likely one, where each further period must gain twice the logarithm of the series' length;
    of equally good divisions the one with the fewest periods counts, then the one with the earliest starts.
    """
    n = len(counts)
    total = [0]
    for count in counts:
        total.append(total[-1] + count)

    def cost(start: int, end: int) -> float:
        ads = total[end] - total[start]
        return -ads * math.log(ads / (end - start)) if ads else 0.0

    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for end in range(min(LEAST_WEEKS, n), n + 1):
        for start in range(0, max(end - LEAST_WEEKS, 0) + 1):
            if start not in best:
                continue
            value, starts = best[start]
            new = value + cost(start, end) + (2 * math.log(n) if start else 0.0), [*starts, start]
            old = best.get(end)
            if old is None or new[0] < old[0] - 1e-9 or new[0] <= old[0] + 1e-9 and (len(new[1]), new[1]) < (len(old[1]), old[1]):
                best[end] = new
    return best[n][1]


def demand_shifts(ads: DataFrame, first_week: str = "2025-01-06", last_week: str = "2025-12-01") -> DataFrame:
    """Periods between lasting changes in an occupation's weekly number of new ads.

    Both parameters are Mondays.  Returns ``occupation``, ``period_start``, ``weeks``,
    ``ads``, ``weekly_ads`` and ``change``, the weekly ads divided by those of the period before.
    """
    monday = dt.date.fromisoformat(first_week)
    n_weeks = (dt.date.fromisoformat(last_week) - monday).days // 7 + 1
    day = F.datediff(F.to_date("publication_date"), F.lit(monday))
    published = ads.where(F.col("occupation").isNotNull() & (day >= 0) & (day < 7 * n_weeks))
    weekly = published.groupBy("occupation", F.floor(day / 7).cast("int").alias("week")).agg(F.count(F.lit(1)).alias("n"))

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        counts = [0] * n_weeks
        for week, n in zip(rows["week"], rows["n"]):
            counts[week] = int(n)
        starts = divide(counts)
        found, before = [], 0.0
        for start, end in zip(starts, [*starts[1:], n_weeks]):
            total = sum(counts[start:end])
            rate = total / (end - start)
            found.append((rows["occupation"].iloc[0], monday + dt.timedelta(weeks=start), end - start, total, rate, rate / before if before else None))
            before = rate
        return pd.DataFrame(found, columns=["occupation", "period_start", "weeks", "ads", "weekly_ads", "change"]).astype({"change": "Float64"})

    schema = "occupation string, period_start date, weeks int, ads bigint, weekly_ads double, change double"
    return weekly.groupBy("occupation").applyInPandas(periods, schema)

"""How many trips are under way at once, hour by hour.

Trips are not spread over the hours that they touch. Each one only adds one at its pickup and takes
one away at its dropoff; running sums of these changes give the number at every instant, so a trip
of several days costs no more than a short one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.dates import MICROS_PER_MINUTE, elapsed_micros, ntz_literal
from tripstar.plans.star import RAW_RELATIONS_SQL
from tripstar.schema import DEFAULT_WINDOW

MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def trips_under_way_hourly(fact: DataFrame, window: tuple[dt.datetime, dt.datetime] = DEFAULT_WINDOW) -> DataFrame:
    """Peak, first instant of the peak and mean number of trips under way, per clock hour of the window.

    A trip is under way from its pickup up to, not including, its dropoff. Hours without trips
    have a row. The window begins and ends on the hour.

    Changes are added up per instant before anything is ordered, and running sums start anew every
    minute from the total before it. The one ordered pass over all minutes sees a row per minute.
    """
    start, end = window
    length = (end - start) // dt.timedelta(microseconds=1)
    first = ntz_literal(start)

    def since_start(time: str) -> Column:
        return F.greatest(elapsed_micros(first, time), F.lit(0))

    changes = (
        fact.where(F.col("pickup_datetime") < F.col("dropoff_datetime"))
        .select(
            F.inline(
                F.array(
                    F.struct(since_start("pickup_datetime").alias("at"), F.lit(1).alias("change")),
                    F.struct(since_start("dropoff_datetime").alias("at"), F.lit(-1).alias("change")),
                )
            )
        )
        .where(F.col("at") < length)
    )
    # Every minute has a row for its beginning, which carries the number on from before.
    minutes = fact.sparkSession.range(0, length, MICROS_PER_MINUTE).select(F.col("id").alias("at"), F.lit(0).alias("change"))
    net = changes.unionByName(minutes).groupBy("at").agg(F.sum("change").alias("change"))
    net = net.withColumn("minute", F.expr(f"at div {MICROS_PER_MINUTE}"))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        net.groupBy("minute")
        .agg(F.sum("change").alias("total"))
        .select("minute", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    minute_end = (F.col("minute") + 1) * MICROS_PER_MINUTE
    carried = F.when(F.col("at") % MICROS_PER_MINUTE == 0, F.col("before") * MICROS_PER_MINUTE).otherwise(0)
    levels = net.join(before, "minute").select(
        F.expr(f"at div {MICROS_PER_HOUR}").alias("hour"),
        F.struct((F.col("before") + F.sum("change").over(within)).alias("trips"), (-F.col("at")).alias("earliest")).alias("level"),
        (carried + F.col("change") * (minute_end - F.col("at"))).cast("decimal(20,0)").alias("time"),
    )
    hours = levels.groupBy("hour").agg(F.max("level").alias("peak"), F.sum("time").alias("time"))

    def moment(micros: Column) -> Column:
        return first + F.make_dt_interval(secs=(micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))

    return hours.select(
        moment(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"),
        F.col("peak.trips").alias("peak_trips"),
        moment(-F.col("peak.earliest")).alias("peak_at"),
        (F.col("time").cast("double") / MICROS_PER_HOUR).alias("mean_trips"),
    )


TRIPS_UNDER_WAY_HOURLY_SQL = f"""
WITH {RAW_RELATIONS_SQL},
changes AS (
    SELECT pickup_datetime AS t, 1 AS change FROM fact
    UNION ALL SELECT dropoff_datetime, -1 FROM fact
    UNION ALL SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 HOUR)), 0
),
net AS (SELECT t, SUM(change) AS change FROM changes GROUP BY t),
levels AS (
    SELECT t, SUM(change) OVER (ORDER BY t) AS trips, epoch_us(LEAD(t) OVER (ORDER BY t)) - epoch_us(t) AS lasts FROM net
)
SELECT date_trunc('hour', t) AS hour_start, CAST(MAX(trips) AS BIGINT) AS peak_trips,
       arg_max(t, (trips, -epoch_us(t))) AS peak_at, CAST(SUM(trips * lasts) AS DOUBLE) / 3600000000 AS mean_trips
FROM levels WHERE t < TIMESTAMP '2024-02-01' GROUP BY 1
"""

"""When meals are served, and how many to prepare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A break of so many minutes ends a serving period.
BREAK_MINUTES = 30
SLOT_MINUTES = 5
#: Weight of the latest day in a forecast.
SMOOTHING = 0.3

_MINUTE = 60_000_000


def serving_periods(person_sales: DataFrame) -> DataFrame:
    """Start, end and pace of each school's meal services, from the times of its sales.

    Sales are first counted by slots of the clock. A slot is shorter than the break between two
    periods, so it never belongs to both, and periods are put together from slots, of which even the
    busiest school has few. ``peak_count`` is the busiest slot's; a period of one moment has no pace.
    """
    at = F.unix_micros("sold_at")
    slots = person_sales.groupBy("buyer_school_id", F.floor(at / (SLOT_MINUTES * _MINUTE)).alias("slot")).agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("sales"))
    in_order = Window.partitionBy("buyer_school_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= BREAK_MINUTES * _MINUTE, F.lit(True))
    periods = (
        slots.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(in_order))
        .groupBy("buyer_school_id", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("sales").alias("sale_count"), F.max("sales").alias("peak_count"))
    )
    minutes = (F.col("last") - F.col("first")) / _MINUTE
    return periods.select(
        "buyer_school_id",
        F.timestamp_micros("first").alias("period_start"),
        F.timestamp_micros("last").alias("period_end"),
        "sale_count",
        F.when(minutes > 0, F.col("sale_count") / minutes).alias("sales_per_minute"),
        "peak_count",
    )


def daily_meals(extract: DataFrame) -> DataFrame:
    """Meals of each campus, meal type and day; sales without a campus are left out."""
    return extract.where("campus is not null").groupBy("campus", "meal_type", "sale_date").agg(F.coalesce(F.sum("total_meal_count"), F.lit(0)).cast("long").alias("meals"))


def meals_to_prepare(days: DataFrame) -> DataFrame:
    """Expected meals of each campus and meal type on each weekday of the week after the last of ``days``.

    The days of one weekday form a series, whose level moves by ``SMOOTHING`` towards each new day.
    Days without sales are skipped. ``mean_error`` tells how far the level before each day was off.
    """
    days = days.withColumn("meals", F.col("meals").cast("double"))
    series = days.groupBy("campus", "meal_type", F.weekday("sale_date").alias("weekday")).agg(F.sort_array(F.collect_list(F.struct("sale_date", "meals"))).alias("days"))  # one entry a week
    last = days.agg(F.max("sale_date")).first()[0]

    def follow(state, day):
        return F.struct(
            (SMOOTHING * day["meals"] + (1 - SMOOTHING) * state["level"]).alias("level"),
            (state["off"] + F.abs(day["meals"] - state["level"])).alias("off"),
        )

    n = F.size("days")
    start = F.struct(F.col("days")[0]["meals"].alias("level"), F.lit(0.0).alias("off"))
    state = F.aggregate(F.slice("days", F.lit(2), F.greatest(n - 1, F.lit(0))), start, follow)
    after = F.pmod(F.col("weekday") - F.weekday(F.lit(last)) - 1, F.lit(7)) + 1
    return series.withColumn("state", state).select(
        "campus", "meal_type", F.date_add(F.lit(last), after).alias("forecast_date"), F.col("state.level").alias("expected_meals"),
        n.cast("long").alias("days_seen"), F.when(n > 1, F.col("state.off") / (n - 1)).alias("mean_error"),
    )


SERVING_PERIODS_SQL = f"""
WITH placed AS (
  SELECT *, sold_at - lag(sold_at) OVER w < INTERVAL {BREAK_MINUTES} MINUTE AS goes_on FROM person_sales
  WINDOW w AS (PARTITION BY buyer_school_id ORDER BY sold_at)
), numbered AS (
  SELECT *, count(*) FILTER (goes_on IS DISTINCT FROM true) OVER (PARTITION BY buyer_school_id ORDER BY sold_at) AS period FROM placed
), slots AS (
  SELECT buyer_school_id, period, min(sold_at) AS first, max(sold_at) AS last, count(*) AS n
  FROM numbered GROUP BY buyer_school_id, period, time_bucket(INTERVAL {SLOT_MINUTES} MINUTE, sold_at)
)
SELECT buyer_school_id, CAST(min(first) AS TIMESTAMP), CAST(max(last) AS TIMESTAMP), sum(n), sum(n) / nullif(epoch_us(max(last)) - epoch_us(min(first)), 0) * {_MINUTE}, max(n)
FROM slots GROUP BY buyer_school_id, period"""

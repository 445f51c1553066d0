"""Reimbursement claims: extracted meals priced at the rate of their day, and what arrived too late.

Sales are added up per day and meal type before they meet the rates, so the join
works on a few rows per region and day, however many meals were sold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Count column of each tier of the rates. Tier 0 stands for all meals of a row, which have no rate of their own.
TIERS = {0: "total_meal_count", 1: "free_count", 2: "reduced_count", 3: "paid_count"}
SECONDS_A_DAY = 86_400


def priced_counts(extract: DataFrame, rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Meals of each state, region, day, meal type and tier with the rate in force, in cents.

    Of several rates in force the latest ``valid_from`` counts, then the greatest
    ``rate_id``; ``rate_cents`` is null if there is none. ``by`` names more columns to keep apart.
    """
    keys = ["state", "region", "sale_date", "meal_key", *by]
    sums = [F.struct(F.lit(n).alias("tier"), F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("meals")) for n, c in TIERS.items()]
    counts = (
        extract.withColumn("meal_key", F.lower("meal_type")).groupBy(*keys).agg(F.array(*sums).alias("tiers"))
        .select(*keys, F.inline("tiers"))
    )
    offered = rates.select(
        F.lower("meal_type").alias("rate_meal"), F.col("tier").alias("rate_tier"), "valid_from", "valid_to", "rate_id", "rate_cents"
    )
    in_force = (
        (F.col("meal_key") == F.col("rate_meal"))
        & (F.col("tier") == F.col("rate_tier"))
        & (F.col("valid_from") <= F.col("sale_date"))
        & (F.col("valid_to").isNull() | (F.col("sale_date") <= F.col("valid_to")))
    )
    return (
        counts.join(offered, in_force, "left")
        .groupBy(*keys, "tier", "meals")
        .agg(F.max_by("rate_cents", F.struct("valid_from", "rate_id")).alias("rate_cents"))
    )


def _sum(value: Column, where: Column) -> Column:
    return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("long")


def reimbursement_amounts(extract: DataFrame, rates: DataFrame) -> DataFrame:
    """Amounts in cents per state, region and month, and the meals that no rate covers."""
    amount, tier = F.col("meals") * F.col("rate_cents"), F.col("tier")
    return priced_counts(extract, rates).groupBy("state", "region", F.trunc("sale_date", "month").alias("sale_month")).agg(
        _sum(amount, tier == 1).alias("free_amount"),
        _sum(amount, tier == 2).alias("reduced_amount"),
        _sum(amount, tier == 3).alias("paid_amount"),
        _sum(amount, tier > 0).alias("total_amount"),
        _sum(F.col("meals"), (tier > 0) & F.col("rate_cents").isNull()).alias("unpriced_count"),
    )


def _late(sales: DataFrame, sale_id: str, day: str, arrived: str, method: str) -> DataFrame:
    """Sales that arrived after the month of their day had ended, in UTC whatever the session's time zone."""
    month_end = F.unix_date(F.add_months(F.trunc(day, "month"), 1)).cast("long") * SECONDS_A_DAY
    return sales.where(F.unix_seconds(arrived) >= month_end).select(
        F.col(sale_id).alias("sale_id"), F.lit(method).alias("entry_method"), F.lit(True).alias("late")
    )


def late_sales_restatement(extract: DataFrame, bulk_sales: DataFrame, person_sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Meals and cents per state, region and month that were there at the month's end, and those that came later."""
    late = _late(person_sales, "person_sale_id", "sale_date", "posted_at", "Person").union(
        _late(bulk_sales, "bulk_sale_id", "transaction_date", "entered_at", "Bulk")
    )
    marked = extract.join(late, ["sale_id", "entry_method"], "left").withColumn("late", F.coalesce("late", F.lit(False)))
    amount, tier = F.col("meals") * F.col("rate_cents"), F.col("tier")
    return priced_counts(marked, rates, by=["late"]).groupBy("state", "region", F.trunc("sale_date", "month").alias("sale_month")).agg(
        _sum(F.col("meals"), ~F.col("late") & (tier == 0)).alias("filed_count"),
        _sum(F.col("meals"), F.col("late") & (tier == 0)).alias("late_count"),
        _sum(amount, ~F.col("late") & (tier > 0)).alias("filed_amount"),
        _sum(amount, F.col("late") & (tier > 0)).alias("late_amount"),
    )


def reimbursement_subtotals(extract: DataFrame, rates: DataFrame) -> DataFrame:
    """Meals, cents and unpriced meals per campus, region, state and in all, by month and for all months.

    ``level`` names what a row totals; places finer than that are null, and so is the month of a
    row for all months. A campus that is null in the data is a group of its own.
    """
    places = ["state", "region", "campus"]
    levels = {"all": 0, "state": 1, "region": 2, "campus": 3}
    counts = priced_counts(extract, rates, by=["campus"]).withColumn("sale_month", F.trunc("sale_date", "month"))
    amount, tier = F.col("meals") * F.col("rate_cents"), F.col("tier")
    sums = [
        _sum(F.col("meals"), tier == 0).alias("meal_count"),
        _sum(amount, tier > 0).alias("total_amount"),
        _sum(F.col("meals"), (tier > 0) & F.col("rate_cents").isNull()).alias("unpriced_count"),
    ]
    # The finest groups are small enough to be added up eight ways.
    finest = counts.groupBy(*places, "sale_month").agg(*sums)
    sets = [[*places[:n], *month] for n in levels.values() for month in ([], ["sale_month"])]
    depth = 3 - F.grouping("state") - F.grouping("region") - F.grouping("campus")
    level = F.element_at(F.array(*map(F.lit, levels)), (depth + 1).cast("int"))
    totals = [F.sum(c).alias(c) for c in ("meal_count", "total_amount", "unpriced_count")]
    report = finest.groupingSets(sets, *places, "sale_month").agg(level.alias("level"), *totals)
    return report.where("meal_count is not null").select("level", *places, "sale_month", "meal_count", "total_amount", "unpriced_count")

"""Follow-up of flagged claims: what a manager or the review team looks at next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traycount.functions.dates import CLAIM_DATE_FORMATS, FEED_DATE_FORMATS, parse_date
from traycount.functions.text import school_key
from traycount.operators.broadcast import broadcast_if_small
from traycount.operators.first_match import first_per_key
from traycount.operators.hot_keys import join_hot_keys
from traycount.plans.attendance import MERGED_SUFFIX, SPLIT_FEED, attendance_lookup, tag_members
from traycount.plans.audit import AUDIT_CTES

#: The two sites that share a campus; each may have entered the other's meals.
SITES = ("Academy", "College Preparatory")
#: First and last of the weekly reviews that are replayed.
FIRST_RUN, LAST_RUN = dt.datetime(2024, 1, 15, 8, 30, tzinfo=dt.UTC), dt.datetime(2024, 6, 17, 8, 30, tzinfo=dt.UTC)
_DAY = ["school_name", "sale_date"]


def _dated_claims(claims: DataFrame) -> DataFrame:
    """Claims that can be compared with attendance, with their school key and date."""
    return claims.withColumns(
        {"school_name": school_key("campus", "site"), "sale_date": parse_date("sale_date", CLAIM_DATE_FORMATS)}
    ).where("school_name is not null and sale_date is not null")


def _present(attendance: DataFrame) -> DataFrame:
    return attendance_lookup(attendance).select("school_name", F.col("att_date").alias("sale_date"), "attendance")


def site_mixups(claims: DataFrame, attendance: DataFrame) -> DataFrame:
    """Over-claims beside the campus's other site, and whether its spare students could absorb them.

    A site other than ``SITES`` has no other one. Of several claims of the other site for the day
    and meal type, the first counts.
    """
    dated, present = _dated_claims(claims).withColumn("meal", F.lower("meal_type")), _present(attendance)
    other_site = F.when(F.col("site") == SITES[0], SITES[1]).when(F.col("site") == SITES[1], SITES[0])
    over = join_hot_keys(dated, present, _DAY).where("total_meal_count > attendance").select(
        "line_no", "school_name", (F.col("total_meal_count") - F.col("attendance")).alias("meals_over"),
        school_key("campus", other_site).alias("other_school"), "sale_date", "meal",
    )
    claimed = first_per_key(dated.where("meal is not null"), [*_DAY, "meal"], "line_no", ["total_meal_count"]).select(
        F.col("school_name").alias("other_school"), "sale_date", "meal", F.col("total_meal_count").alias("other_claimed")
    )
    there = present.select(F.col("school_name").alias("other_school"), "sale_date", "attendance")
    beside = join_hot_keys(join_hot_keys(over, claimed, ["other_school", "sale_date", "meal"], "left"), there, ["other_school", "sale_date"], "left")
    other_claimed = F.when(F.col("other_school").isNotNull(), F.coalesce("other_claimed", F.lit(0)))
    return beside.withColumn("other_claimed", other_claimed).withColumn("spare", F.col("attendance") - F.col("other_claimed")).select(
        "line_no", "school_name", "meals_over", "other_school", "other_claimed", "spare",
        F.coalesce(F.col("spare") >= F.col("meals_over"), F.lit(False)).alias("absorbed"),
    )


def flagged_day_menu_sales(claims: DataFrame, attendance: DataFrame, extract: DataFrame) -> DataFrame:
    """Menu item sales of each campus on the dates it is flagged for, over all its sites and meal types.

    The flagged dates are gathered in one row per campus, few enough to filter the sales where they are.
    """
    flagged = join_hot_keys(_dated_claims(claims), _present(attendance), _DAY).where("total_meal_count > attendance").groupBy("campus").agg(F.collect_set("sale_date").alias("flagged_on"))
    sold = extract.join(broadcast_if_small(flagged), "campus").where(F.array_contains("flagged_on", F.col("sale_date")))
    counts = ["free_count", "reduced_count", "paid_count", "total_meal_count"]
    return sold.groupBy("campus", "sale_date", "site", "meal_type", "menu_item").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def _known_from(first: dt.datetime) -> Column:
    """Number of the first weekly run, counted from ``first``, that starts after the row was loaded."""
    weeks = (F.unix_micros("loaded_at") - F.lit(int(first.timestamp()) * 1_000_000)) / (7 * 86_400 * 1_000_000)
    run = F.floor(weeks).cast("int") + 1
    return F.when(run < 0, 0).otherwise(run)


def _attendance_by_run(feed: DataFrame, first: dt.datetime, runs: int) -> DataFrame:
    """Per school and day, the attendance that each run looks up (null while none is known), as an array.

    Rows are first summed up by the run that first knows them. So a school day has at most
    ``runs`` steps of rows as sent and as many of folded members, however many rows it has.
    """
    dated = feed.withColumns(
        {"sale_date": parse_date("att_date", FEED_DATE_FORMATS), "absences": F.nanvl("absences", F.lit(None).cast("double")), "run": _known_from(first)}
    )
    known = tag_members(dated).where((F.col("run") < runs) & F.col("school_name").isNotNull() & F.col("sale_date").isNotNull())
    absences = F.when(F.col("feed") == SPLIT_FEED, F.bround("absences", 0)).otherwise(F.col("absences"))
    steps = (
        known.withColumn("school_name", F.coalesce(F.concat("_prefix", F.lit(MERGED_SUFFIX)), "school_name"))
        .groupBy(*_DAY, "run", F.col("_prefix").isNotNull().alias("folded"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.min_by(F.col("membership") - absences, "line_no").alias("attendance"),
            F.coalesce(F.sum("membership"), F.lit(0)).alias("membership"),
            F.coalesce(F.sum("absences"), F.lit(0.0)).alias("absences"),
        )
    )
    step = F.struct("run", "line_no", "attendance", "membership", "absences")
    both = steps.groupBy(*_DAY).agg(F.collect_list(F.when(~F.col("folded"), step)).alias("sent"), F.collect_list(F.when(F.col("folded"), step)).alias("members"))

    def looked_up(run: Column) -> Column:
        sent, members = (F.filter(c, lambda s: s.run <= run) for c in ("sent", "members"))
        first_sent = F.array_min(F.transform(sent, lambda s: F.struct(s.line_no.alias("line_no"), s.attendance.alias("attendance"))))
        membership = F.aggregate(members, F.lit(0).cast("long"), lambda total, s: total + s.membership)
        absent = F.aggregate(members, F.lit(0.0), lambda total, s: total + s.absences)
        folded = F.struct(F.array_min(F.transform(members, lambda s: s.line_no)).alias("line_no"), (membership - F.bround(absent, 0)).alias("attendance"))
        return F.array_min(F.array_compact(F.array(first_sent, F.when(F.size(members) > 0, folded)))).attendance

    return both.select(*_DAY, F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), looked_up).alias("by_run"))


def weekly_run_replay(claims: DataFrame, feed: DataFrame, first: dt.datetime = FIRST_RUN, last: dt.datetime = LAST_RUN) -> DataFrame:
    """Claims that any weekly audit flags on the rows loaded before it, with the first and last run to do so.

    Shows issues that surfaced late, and false alarms while attendance was incomplete. All runs are
    settled in one join, so the tables are read once. Rows without a load time are never known.
    """
    runs = (last - first).days // 7 + 1
    known = _dated_claims(claims).withColumn("run", _known_from(first)).where(F.col("run") < runs)
    excess = F.transform(
        F.sequence("run", F.lit(runs - 1)), lambda r: F.struct(r.alias("run"), (F.col("total_meal_count") - F.get("by_run", r)).alias("excess"))
    )
    flagged = join_hot_keys(known, _attendance_by_run(feed, first, runs), _DAY).withColumn("flags", F.filter(excess, lambda x: x.excess > 0)).where(F.size("flags") > 0)
    start, end = F.col("flags")[0], F.element_at("flags", -1)
    return flagged.select(
        "line_no", "school_name",
        F.date_add(F.lit(first.date()), start.run * 7).alias("first_run"), F.date_add(F.lit(first.date()), end.run * 7).alias("last_run"),
        F.size("flags").cast("long").alias("run_count"), start.excess.alias("first_over"), end.excess.alias("last_over"),
        (end.run == runs - 1).alias("still_open"),
    )


SITE_MIXUPS_SQL = f"""
WITH {AUDIT_CTES}, over AS (
  SELECT i.line_no, i.school_name, i.meals_over, i.att_date, lower(i.meal_type) AS meal,
         c.campus || ' ' || CASE c.site WHEN '{SITES[0]}' THEN '{SITES[1]}' WHEN '{SITES[1]}' THEN '{SITES[0]}' END AS other_school
  FROM issues i JOIN meal_claims c USING (line_no)
), beside AS (
  SELECT o.*, CASE WHEN other_school IS NOT NULL THEN coalesce((
           SELECT first(k.total_meal_count ORDER BY k.line_no) FROM keyed_claims k
           WHERE k.school_name = o.other_school AND k.sale_date = o.att_date AND lower(k.meal_type) = o.meal), 0) END AS other_claimed,
         l.attendance
  FROM over o LEFT JOIN lookup l ON l.school_name = o.other_school AND l.att_date = o.att_date
)
SELECT line_no, school_name, meals_over, other_school, other_claimed, attendance - other_claimed AS spare,
       coalesce(attendance - other_claimed >= meals_over, false) AS absorbed
FROM beside"""

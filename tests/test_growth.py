"""What keeps the sales jobs' memory and shuffles small on large tables."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from traycount import jobs
from traycount.operators.spread import spread_by
from traycount.plans import followup
from traycount.sources.tables import Tables


@pytest.fixture
def unmeasured(spark):
    """Tables are taken for large ones: nothing is broadcast unless the code says so."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _below(plan: str, node: str) -> str:
    """The part of the plan that feeds ``node``."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if node in line)
    depth = lines[at].index(node)
    end = next((i for i in range(at + 1, len(lines)) if len(lines[i]) - len(lines[i].lstrip(" :+-")) <= depth), len(lines))
    return "\n".join(lines[at + 1 : end])


def test_extract_is_written_compressed(spark, sf01, tmp_path):
    rows = jobs.sales_extract(spark, sf01, str(tmp_path / "out"))
    assert glob.glob(str(tmp_path / "out/csv/*.csv.gz"))
    text = spark.read.option("header", True).csv(str(tmp_path / "out/csv"))
    assert text.columns == rows.columns and text.count() == rows.count()


def test_sales_are_filtered_by_flagged_days_in_place(spark, unmeasured):
    day = dt.date(2024, 1, 8)
    claims = spark.createDataFrame([(1, "Oak", "Academy", "2024-01-08", "Lunch", 9)], "line_no long, campus string, site string, sale_date string, meal_type string, total_meal_count long")
    attendance = spark.createDataFrame([(1, "Oak Academy", day, 5.0)], "line_no long, school_name string, att_date date, attendance double")
    extract = spark.createDataFrame(
        [("Oak", day, "Academy", "Lunch", "Tray", 1, 0, 0, 1), ("Oak", None, "Academy", "Lunch", "Tray", 1, 0, 0, 1)],
        "campus string, sale_date date, site string, meal_type string, menu_item string, free_count long, reduced_count long, paid_count long, total_meal_count long",
    )
    found = followup.flagged_day_menu_sales(claims, attendance, extract)
    assert "BroadcastHashJoin [campus" in _plan(found)
    assert [(r.sale_date, r.free_count) for r in found.collect()] == [(day, 1)]


def test_partitions_follow_the_number_of_rows(spark):
    ids = spark.range(1000).select((F.col("id") % 100).alias("id"))
    assert spread_by(ids, "id", 20).rdd.getNumPartitions() == 51
    assert spread_by(ids, "id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_orphans_and_voids_sort_no_headers(spark, sf01, unmeasured):
    assert "Join" not in _plan(jobs.orphan_sale_lines(spark, sf01))
    voids = _plan(jobs.voided_person_lines(spark, sf01))
    assert "ShuffledHashJoin" in voids and "SortMergeJoin" not in voids

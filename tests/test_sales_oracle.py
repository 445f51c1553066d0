"""Sales jobs on hand-worked rows, and the two line reports against plain SQL."""

import datetime as dt

import pytest

from traycount import jobs
DAY, LATER = dt.date(2024, 2, 5), dt.date(2024, 2, 9)


def test_null_bound_is_an_error(spark, sf01):
    with pytest.raises(ValueError):
        jobs.sales_extract_region(spark, sf01, end=None)
    with pytest.raises(ValueError):
        jobs.sales_extract(spark, sf01, start=None)


def test_reversed_range_is_empty(spark, sf01):
    df = jobs.sales_extract_region(spark, sf01, start="2024-04-19", end="2024-04-17")
    assert df.count() == 0

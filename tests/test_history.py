"""Notice and staff histories against plain SQL, and staff versions across parts of an address."""

import pytest

from traycount import jobs
from traycount.plans import history
from traycount.sources.tables import Tables

from .conftest import assert_same_rows, compare_with_sql, duck, rows_of

CASES = [(jobs.notice_history, history.NOTICE_HISTORY_SQL), (jobs.staff_history, history.STAFF_HISTORY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, odd, job, sql):
    for tables in (sf01, odd):
        compare_with_sql(spark, tables, job, sql)


@pytest.mark.parametrize("part_records", [1, 7, 100])
def test_parts_of_an_address_join_up(spark, odd, part_records):
    got = history.staff_history(Tables(spark, odd).staff_roster, part_records)
    assert_same_rows(rows_of(got), duck(odd).execute(history.STAFF_HISTORY_SQL).fetchall(), got.columns)

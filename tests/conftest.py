import math
import os
import tempfile

import duckdb
import pytest

from traycount.sources.tables import SCHEMAS, table_path
from traycount.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, partitions=8, app="traycount-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield s


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row table set")
    return path


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    return (4, str(v))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, sql_rows, columns=None):
    a = sorted(tuple(_norm(v) for v in r) for r in spark_rows)
    b = sorted(tuple(_norm(v) for v in r) for r in sql_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row (columns {columns}):\nspark {x}\nsql   {y}"


def compare_with_sql(spark, tables_dir, job, sql):
    df = job(spark, tables_dir)
    con = duck(tables_dir)
    expected = con.execute(sql).fetchall()
    got = rows_of(df)
    assert_same_rows(got, expected, df.columns)
    return df, got

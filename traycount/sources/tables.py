"""Declared schemas of the programme tables and a reader that applies them.

Reading with a declared schema keeps types stable whatever the files say and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _I, _F, _TS, _DT = (
    T.LongType(),
    T.StringType(),
    T.DoubleType(),
    T.IntegerType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "code_values": _schema(
        ("code_id", _L), ("code_set", _S), ("code", _S), ("parent_id", _L), ("category", _S), ("flag", _I)
    ),
    "schools": _schema(("school_id", _L), ("campus", _S), ("region_id", _L)),
    "attendance_feed": _schema(
        ("line_no", _L),
        ("source_file", _S),
        ("feed", _S),
        ("school_name", _S),
        ("att_date", _S),
        ("membership", _L),
        ("absences", _D),
        ("attendance", _D),
        ("loaded_at", _TS),
    ),
    "meal_claims": _schema(
        ("line_no", _L),
        ("source_file", _S),
        ("campus", _S),
        ("site", _S),
        ("region", _S),
        ("sale_date", _S),
        ("meal_type", _S),
        ("total_meal_count", _L),
        ("loaded_at", _TS),
    ),
    "staff_roster": _schema(
        ("roster_seq", _L),
        ("display_name", _S),
        ("email", _S),
        ("campus", _S),
        ("region", _S),
        ("job_title", _S),
        ("sent_at", _TS),
    ),
    "app_users": _schema(
        ("user_id", _L), ("display_name", _S), ("email", _S), ("job_title", _S), ("modified_on", _S)
    ),
    "role_grants": _schema(("role_assignment_id", _L), ("role_id", _L), ("user_id", _L)),
    "role_exceptions": _schema(("exception_id", _L), ("email", _S), ("role_id", _L), ("expiration_date", _DT)),
    "bulk_sales": _schema(
        ("bulk_sale_id", _L),
        ("school_id", _L),
        ("meal_type_id", _L),
        ("menu_item_id", _L),
        ("transaction_date", _DT),
        ("entered_at", _TS),
    ),
    "bulk_sale_lines": _schema(("bulk_sale_id", _L), ("price_type_id", _L), ("meal_count", _L)),
    "person_sales": _schema(
        ("person_sale_id", _L),
        ("buyer_school_id", _L),
        ("buyer_grade_id", _L),
        ("sale_date", _DT),
        ("sold_at", _TS),
        ("posted_at", _TS),
    ),
    "person_sale_lines": _schema(
        ("person_sale_id", _L),
        ("line_no", _I),
        ("meal_type_id", _L),
        ("menu_item_id", _L),
        ("price_type_id", _L),
        ("is_meal", _I),
        ("sale_count", _L),
    ),
    "reimbursement_rates": _schema(
        ("rate_id", _L), ("meal_type", _S), ("tier", _I), ("valid_from", _DT), ("valid_to", _DT), ("rate_cents", _L)
    ),
    "notice_log": _schema(("notice_id", _L), ("school_name", _S), ("run_date", _DT), ("recipient", _S), ("outcome", _S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one programme table from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).meal_claims`` scans that table."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` (any depth) as rows of table ``name``.

    The declared schema is applied, so new files never change the stream's
    columns; ``max_files_per_batch`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)

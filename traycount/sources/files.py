"""Readers for delimited exchange files: claims and contact CSVs, tab-separated feeds.

Files are read as text columns and cast by name to a declared schema with
``try_cast``, so a bad cell becomes null instead of failing the load.  Header
names are cleaned first: a UTF-8 byte-order mark and surrounding spaces are
removed, and names are matched to the schema through an optional mapping
(for instance ``SCHOOLNAME`` to ``school_name``).  Each feed is read on its
own because one CSV read over several files maps columns by position.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"


def clean_header(name: str) -> str:
    return name.replace(BOM, "").strip()


def read_text_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    columns: Mapping[str, str] | None = None,
    with_source: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read a delimited file with a header into ``schema``; absent columns become null.

    ``columns`` maps cleaned header names (case ignored) to schema names;
    without it, names match the schema ignoring case.  ``with_source`` adds
    ``source_file``, the path each row was read from.  Without ``multi_line``,
    values may hold no line breaks, and several tasks share a large file.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
    )
    lookup = {k.lower(): v for k, v in (columns or {}).items()}
    wanted = {f.name.lower(): f for f in schema.fields}
    found: dict[str, str] = {}
    for c in raw.columns:
        cleaned = clean_header(c)
        target = lookup.get(cleaned.lower(), cleaned)
        if target.lower() in wanted:
            found[wanted[target.lower()].name] = c
    cols = []
    for f in schema.fields:
        if f.name in found:
            src = F.col(f"`{found[f.name]}`")
            cols.append(src.try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    if with_source:
        cols.append(F.col("_metadata.file_path").alias("source_file"))
    return raw.select(*cols)


def read_optional_text_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    columns: Mapping[str, str] | None = None,
    with_source: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Like ``read_text_table``, but a missing file gives an empty table instead of an error."""
    try:
        return read_text_table(spark, path, schema, sep, columns, with_source, multi_line)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            empty = T.StructType(list(schema.fields) + ([T.StructField("source_file", T.StringType())]
                                                       if with_source else []))
            return spark.createDataFrame([], empty)
        raise


# Header names of the regional attendance files and the columns they fill.
FEED_COLUMNS = {
    "SCHOOLNAME": "school_name",
    "ATTDATE": "att_date",
    "MEMBERSHIP": "membership",
    "ABSENCES": "absences",
    "ATTENDANCE": "attendance",
}
FEED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("school_name", T.StringType()),
        T.StructField("att_date", T.StringType()),
        T.StructField("membership", T.LongType()),
        T.StructField("absences", T.DoubleType()),
        T.StructField("attendance", T.DoubleType()),
    ]
)


def read_feed_files(
    spark: SparkSession,
    feeds: Mapping[str, str],
    optional: tuple[str, ...] = (),
    columns: Mapping[str, str] = FEED_COLUMNS,
    multi_line: bool = True,
) -> DataFrame:
    """Tab-separated feed files, one per feed name, stacked by column name with a ``feed`` column.

    Feeds named in ``optional`` may be missing; any other missing file fails.
    Within the result, feeds keep the order given and rows their file order
    through ``line_no`` (feed rank, then position), unless the files number their
    lines themselves in a ``line_no`` column.  ``multi_line`` is as in ``read_text_table``.
    """
    parts = []
    for rank, (name, path) in enumerate(feeds.items()):
        reader = read_optional_text_table if name in optional else read_text_table
        df = reader(spark, path, FEED_FILE_SCHEMA, "\t", columns, with_source=True, multi_line=multi_line)
        # Feed rank in the top bits, then the scan position (partition, row).
        pos = F.monotonically_increasing_id()
        parts.append(
            df.select(
                F.coalesce("line_no", F.lit(rank).cast("long") * F.lit(1 << 56) + pos).alias("line_no"),
                "source_file",
                F.lit(name).alias("feed"),
                *[F.col(f.name) for f in FEED_FILE_SCHEMA.fields[1:]],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out

"""Parsing the text lines of an archived semicolon-separated raw zone.

Each file's first line is its header; data lines are mapped to columns by
that header, so files written before a field existed still parse. A line
that cannot be parsed is never dropped silently: it is classified
('empty', 'field_count' or 'bad_number') and routed to a quarantine.

Fields are split with one regular expression that reads either a quoted
field (``"..."`` with ``""`` for a quote, possibly cut short) or an
unquoted run of non-separators, so all parsing stays in the JVM. Only a quote
at the start of a field opens a quoted one; elsewhere it is plain text. Text
between a closing quote and the next separator belongs to the field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.functions.codes import DECIMAL_PATTERN, INTEGER_PATTERN
from aerolens.schemas import ARCHIVED_FIELDS

# One field with the separator before it; lines get a leading separator. The
# possessive loops never backtrack, so a long field cannot exhaust the stack.
FIELD_PATTERN = r';("(?:[^"]++|"")*+"?[^;]*+|[^;]*+)'
QUOTED_PATTERN = r'^"((?:[^"]++|"")*+)"?([^;]*+)$'

PARSED_COLUMNS = ["file_path", "line_no"] + [n for n, _ in ARCHIVED_FIELDS] + ["snapshot_dir", "tech_day"]


def without_one_cr(c: Column) -> Column:
    """The text with one trailing carriage return removed."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(c: Column) -> Column:
    """Split a line on ';' outside double quotes, unquoting quoted fields."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), c), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        body = F.replace(F.regexp_extract(f, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
        return F.when(f.startswith('"'), F.concat(body, F.regexp_extract(f, QUOTED_PATTERN, 2))).otherwise(f)

    return F.transform(raw, unquote)


def snapshot_dir(path: Column) -> Column:
    """The path up to and including the folder whose name ends in '.csv'."""
    return F.regexp_extract(path, r"^(.*?\.csv)/", 1)


def tech_day_text(path: Column) -> Column:
    return F.regexp_extract(path, r"tech_day=([^/]*)", 1)


def unpadded_date(text: Column) -> Column:
    """Parse 'Y-M-D' with unpadded month and day; NULL when malformed."""
    parts = F.split(text, "-")
    padded = F.concat_ws("-", parts[0], F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0"))
    return F.when(F.size(parts) == 3, F.try_to_date(padded, "yyyy-MM-dd"))


def _valid(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DoubleType):
        return value.rlike(DECIMAL_PATTERN)
    type_name = "bigint" if isinstance(dtype, T.LongType) else "int"
    return value.rlike(INTEGER_PATTERN) & value.try_cast(type_name).isNotNull()


def classified_lines(archived: DataFrame) -> DataFrame:
    """Every data line with its header, fields and parse status (NULL when it parses)."""
    lines = archived.select("file_path", "line_no", "line", without_one_cr(F.col("line")).alias("text"))
    headers = lines.where(F.col("line_no") == 1).select(
        "file_path", F.split(F.col("text"), ";").alias("names")
    )
    data = lines.where(F.col("line_no") > 1).join(headers, "file_path", "left")
    data = data.withColumn("fields", split_fields(F.col("text")))
    bad_number = F.lit(False)
    for name, dtype in ARCHIVED_FIELDS:
        if isinstance(dtype, T.StringType):
            continue
        pos = F.array_position(F.col("names"), name).cast("int")
        value = F.try_element_at(F.col("fields"), F.when(pos > 0, pos))
        bad_number = bad_number | F.coalesce((value != "") & ~_valid(value, dtype), F.lit(False))
    status = (
        F.when(F.col("text") == "", "empty")
        .when(F.col("names").isNull() | (F.size("fields") != F.size("names")), "field_count")
        .when(bad_number, "bad_number")
    )
    return data.withColumn("reason", status)


def _typed_columns() -> list[Column]:
    cols = []
    for name, dtype in ARCHIVED_FIELDS:
        pos = F.array_position(F.col("names"), name).cast("int")
        value = F.try_element_at(F.col("fields"), F.when(pos > 0, pos))
        value = F.when(value != "", value)
        cols.append((value if isinstance(dtype, T.StringType) else value.try_cast(dtype)).alias(name))
    return cols


def parsed_rows(classified: DataFrame) -> DataFrame:
    """Typed flight rows of the lines that parse, with their file and folder."""
    ok = classified.where(F.col("reason").isNull())
    return ok.select(
        "file_path", "line_no", *_typed_columns(),
        snapshot_dir(F.col("file_path")).alias("snapshot_dir"), tech_day_text(F.col("file_path")).alias("tech_day"),
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def raw_zone_readback(archived: DataFrame) -> DataFrame:
    return parsed_rows(classified_lines(archived))


def archive_line_quarantine(archived: DataFrame) -> DataFrame:
    return quarantined_lines(classified_lines(archived))


def archive_snapshot_inventory(archived: DataFrame) -> DataFrame:
    """Per snapshot folder: files, data lines, parsed and quarantined lines, fix-time span."""
    files = archived.groupBy(snapshot_dir(F.col("file_path")).alias("snapshot_dir")).agg(
        F.countDistinct("file_path").alias("n_files")
    )
    c = classified_lines(archived)
    time_pos = F.array_position(F.col("names"), "time").cast("int")
    time_value = F.try_element_at(F.col("fields"), F.when(time_pos > 0, time_pos))
    c = c.withColumn("_time", F.when(F.col("reason").isNull() & (time_value != ""), time_value.try_cast("bigint")))
    lines = c.groupBy(snapshot_dir(F.col("file_path")).alias("snapshot_dir")).agg(
        F.count("*").alias("n_data_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_parsed"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_quarantined"),
        F.min("_time").alias("min_time"),
        F.max("_time").alias("max_time"),
    )
    out = files.join(lines, "snapshot_dir", "left")
    return out.select(
        "snapshot_dir", "n_files",
        *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in ["n_data_lines", "n_parsed", "n_quarantined"]],
        "min_time", "max_time",
    )


def archive_schema_drift(archived: DataFrame) -> DataFrame:
    """Distinct header layouts, their column count, files and first and last day of use."""
    day = unpadded_date(tech_day_text(F.col("file_path")))
    headers = archived.where(F.col("line_no") == 1).select(
        without_one_cr(F.col("line")).alias("header"), F.col("file_path"), day.alias("day")
    )
    return headers.groupBy("header").agg(
        F.count("*").alias("n_files"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    ).select("header", F.size(F.split(F.col("header"), ";")).alias("n_columns"), "n_files", "first_day", "last_day")

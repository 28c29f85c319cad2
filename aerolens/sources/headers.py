"""CSV files whose columns differ from file to file, read as one table.

Each file names its columns in its own first line. Files with the same first
line are read together, and the parts are united by column name.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def header_layouts(spark: SparkSession, path: str | list[str], keep: Column | None = None, **text_options) -> list[tuple[str, list[str]]]:
    """Distinct first lines and the files that start with each, in order of the lines.

    ``keep`` may pick files by their partition columns. Only the first block
    of each file is read. The driver gets the files' names, which it lists
    for any scan, not their content.
    """
    try:
        lines = spark.read.options(lineSep="\n", **text_options).text(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    lines = lines if keep is None else lines.where(keep)
    first = lines.where(F.input_file_block_start() == 0).groupBy(F.col("_metadata.file_path").alias("file")).agg(F.first("value").alias("line"))
    found = first.groupBy(F.rtrim("line", F.lit("\r")).alias("line")).agg(F.sort_array(F.collect_list("file")).alias("files"))
    return sorted((r["line"], [unquote(f) for f in r["files"]]) for r in found.collect())  # Spark names files as URIs


def column_names(line: str, options: dict[str, str]) -> list[str]:
    """The column names of a header line; a byte-order mark before them is dropped."""
    return next(csv.reader([line.removeprefix("﻿")], delimiter=options.get("sep", ","), quotechar=options.get("quote", '"')), [])


def read_csv_by_header(
    spark: SparkSession, path: str | list[str], schema: T.StructType, options: dict[str, str],
    further: bool = False, partitions: Sequence[T.StructField] = (), keep: Column | None = None,
) -> DataFrame:
    """Read CSV files with header lines into the columns of ``schema``, found by name in each file.

    A column that a file lacks is NULL there; of a name that a file has twice,
    the first counts. Columns that ``schema`` doesn't name are left out, or,
    with ``further``, kept as text after the others, in order of name. Values
    that don't fit their type are NULL. In a file with Windows line ends, those
    inside a text become plain ones. ``partitions`` are the fields that
    folder names hold (with ``path`` as their root), and ``keep`` filters on
    them before any file is opened.
    """
    fields = {f.name: f.dataType for f in schema.fields}
    based = {"basePath": path} if partitions else {}
    layouts = [(column_names(line, options), files) for line, files in header_layouts(spark, path, keep, **based)]
    extra = sorted({n for names, _ in layouts for n in names} - set(fields)) if further else []
    wanted = [*fields.items(), *[(n, T.StringType()) for n in extra], *[(p.name, p.dataType) for p in partitions]]
    out = spark.createDataFrame([], T.StructType([T.StructField(n, t) for n, t in wanted]))
    for names, files in layouts:
        first = {n: i for i, n in reversed(list(enumerate(names)))}
        placed = [T.StructField(f"_c{i}", fields.get(n, T.StringType()) if first[n] == i else T.StringType()) for i, n in enumerate(names)]
        rows = spark.read.schema(T.StructType([*placed, *partitions])).options(**options, **based).csv(files)
        columns = {n: F.col(f"_c{i}") for n, i in first.items()} | {p.name: F.col(p.name) for p in partitions}
        out = out.unionByName(rows.select(*[columns.get(n, F.lit(None)).cast(t).alias(n) for n, t in wanted]))
    return out

"""File discovery: path templates filled from a run date, and counting input files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def render_template(template: str, run_date: str | dt.date) -> str:
    """Fill ``{yyyy}``, ``{mm}``, ``{dd}`` and ``{yyyy-mm-dd}`` placeholders from a run date."""
    day = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    return (
        template.replace("{yyyy-mm-dd}", day.isoformat())
        .replace("{yyyy}", f"{day.year:04d}")
        .replace("{mm}", f"{day.month:02d}")
        .replace("{dd}", f"{day.day:02d}")
    )


def scan_templated_prefix(
    spark: SparkSession, root: str, template: str, run_date: str | dt.date, reader
) -> DataFrame:
    """Read only the files whose path below ``root`` starts with the filled template.

    ``reader`` is a function of a path glob returning a DataFrame, such as a typed JSON scan; only
    files matching the glob are listed and read.
    """
    prefix = render_template(template, run_date)
    return reader(f"{root.rstrip('/')}/{prefix}*")


def count_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Number of non-empty files at any depth below ``root`` whose names match ``glob``.

    The listing is distributed; file contents are not loaded.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path")
    )
    return files.agg(F.count("path").alias("file_count"))

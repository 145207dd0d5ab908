"""Table access shared by the readers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sparkmine.runtime import run_folder


class Parsed(NamedTuple):
    """Clean rows and the rows set aside, each quarantined row with a ``reason``."""

    rows: DataFrame
    quarantine: DataFrame


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(parsed: Parsed, name: str, out_dir: str | None = None) -> DataFrame:
    """Write clean rows and rejects under ``out_dir`` (a new run folder by default); the clean rows, read back."""
    spark = parsed.rows.sparkSession
    folder = run_folder(spark, f"parsed-{name}", out_dir)
    write_parsed(parsed, folder, name)
    return spark.read.parquet(f"{folder}/{name}")


def write_parsed(parsed: Parsed, out_dir: str, name: str) -> None:
    """Write the clean rows to ``<out_dir>/<name>`` and rejects to ``<out_dir>/<name>_quarantine``."""
    parsed.rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    parsed.quarantine.write.mode("overwrite").parquet(f"{out_dir}/{name}_quarantine")

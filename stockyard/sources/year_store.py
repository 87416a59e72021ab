"""Stored tables by year, in which single years can be replaced.

A new version writes only the years that change. Its manifest names a folder for every
year: new folders for those, and the earlier version's for all others. Versions are
published as described in ``stockyard.sources.versions``, so readers see all new years
at once or none, and no file is overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.sources import versions
from stockyard.sources.delimited_files import write_table

MANIFEST = "year int, folder string, before string, basis string"
#: Names the year folders; the rows keep their own ``year`` column.
FOLDER = "of_year"


@dataclass(frozen=True)
class Year:
    """Where a year's rows lie, where they lay before, and what they were made from, if that was noted."""

    folder: str
    before: str | None = None
    basis: str | None = None


def stored_years(spark: SparkSession, location: str) -> dict[int, Year]:
    """The years of the latest version under ``location``; none if nothing is stored."""
    path = versions.latest(spark, location)
    if path is None:
        return {}
    rows = spark.read.schema(MANIFEST).parquet(f"{path}/manifest").collect()
    return {row["year"]: Year(row["folder"], row["before"], row["basis"]) for row in rows}


def read_years(spark: SparkSession, location: str, schema, years=None) -> DataFrame:
    """The stored rows of ``years``, or of all; a year that isn't stored has none."""
    stored = stored_years(spark, location)
    folders = [stored[year].folder for year in sorted(stored if years is None else stored.keys() & set(years))]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{location.rstrip('/')}/{folder}" for folder in folders])


def replace_years(spark: SparkSession, location: str, rows: DataFrame, changes: DataFrame | None = None, bases=None) -> None:
    """Publish a version in which the years of ``rows`` are replaced by them and all others stay.

    ``changes`` is stored beside the rows, for those who keep something up to date with
    this table (see ``read_changes``). ``bases`` notes for each year what it was made from.
    """
    stored = stored_years(spark, location)

    def write(path: str) -> None:
        write_table(rows.withColumn(FOLDER, F.col("year")), f"{path}/rows", partition_by=[FOLDER])
        if changes is not None:
            write_table(changes, f"{path}/changes")
        version = path.rsplit("/", 1)[-1]
        years = [r[0] for r in spark.read.parquet(f"{path}/rows").select(FOLDER).distinct().collect()]
        written = {y: Year(f"{version}/rows/{FOLDER}={y}", stored[y].folder if y in stored else None, (bases or {}).get(y)) for y in years}
        entries = [(y, year.folder, year.before, year.basis) for y, year in (stored | written).items()]
        spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("errorifexists").parquet(f"{path}/manifest")

    versions.publish(spark, location, write)


def read_changes(spark: SparkSession, location: str, year: Year) -> DataFrame:
    """The ``changes`` stored with the version that wrote ``year``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{year.folder.split('/')[0]}/changes")

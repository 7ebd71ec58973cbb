"""Writers: tables of a run folder, CSV report folders, and existence checks.

A job writes each result as Parquet below its run folder and reads it back, so
later steps start from the written table instead of re-running the lineage.

A run folder keeps a list of its tables, and tables are read through that list
only. So a run never sees a table of another run, nor one whose writing was cut
short. Each write of a table gets a folder of its own: whoever still reads the
table that it replaces reads on undisturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIST = "written_tables"
PIECE_SETTING = "spark.sql.files.maxPartitionBytes"
PIECE = "16m"


class MissingTablesError(RuntimeError):
    """Raised when a job needs tables that no earlier step has written."""


@contextmanager
def small_pieces(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(PIECE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(PIECE_SETTING, PIECE)
    try:
        yield
    finally:
        spark.conf.unset(PIECE_SETTING)


def save_table(df: DataFrame, folder: str, name: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` as table ``name`` of the run in ``folder``, in place of an older one, and return the written table.

    Lines take up to thirty times more room in memory than in a Parquet file. So files are read in pieces of ``PIECE``
    here, unless the session has a setting of its own: what a task then deals out to others fits in its memory.
    """
    spark, folder, version = df.sparkSession, folder.rstrip("/"), uuid.uuid4().hex[:12]
    path = f"{folder}/{name}/{version}"
    with small_pieces(spark):
        df.write.partitionBy(*partition_by).parquet(path)
    entry = spark.range(0, 1, 1, 1).select(F.lit(version).alias("version"))
    entry.write.mode("overwrite").parquet(f"{folder}/{LIST}/table_name={name}")
    return spark.read.parquet(path).select(*df.columns)


def written_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and version of each table that the run in ``folder`` has written; a new write is a new version."""
    try:
        rows = spark.read.schema("version string, table_name string").parquet(f"{folder.rstrip('/')}/{LIST}").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["table_name"]: r["version"] for r in rows}


def require_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, str]:
    """The list of the run's tables; fails and names those of ``names`` that it lacks."""
    written = written_tables(spark, folder)
    if missing := sorted(set(names) - set(written)):
        raise MissingTablesError(f"missing tables in {folder}: {', '.join(missing)}")
    return written


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of the run in ``folder``; fails if that run has not written it."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}/{require_tables(spark, folder, [name])[name]}")


def table_counts(spark: SparkSession, folder: str, names: Iterable[str]) -> DataFrame:
    """One row per table of the run in ``folder``: its name and row count."""
    counts = [read_table(spark, folder, n).agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, counts)


def export_csv(df: DataFrame, folder: str, name: str, single_file: bool = False) -> str:
    """Write a report table as a CSV folder with a header row.

    ``single_file`` coalesces to one part; use it only for report tables whose
    size is bounded (a few thousand rows), never for line-level tables.
    """
    path = f"{folder.rstrip('/')}/{name}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path

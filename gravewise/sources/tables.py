"""Loading the cemetery record tables from a folder of Parquet files.

Each table lives at ``<root>/<name>.parquet``.  Reads are lazy: Catalyst pushes
filters and the needed columns down into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_TABLES = (
    "cemeteries", "sections", "plots", "persons", "burials", "headstones",
    "genealogy_links", "media_attachments", "landing_lines", "survey_points",
    "portal_hits", "lsn_polls", "paths",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).plots`` reads ``plots.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

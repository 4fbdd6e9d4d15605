"""Readers for landed CSV files on storage (the same rules as for landed lines).

Schemas are explicit (no inference pass over the data) and malformed rows are
kept in a reject column instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.functions.dates import parse_register_date
from gravewise.functions.text import collapse_spaces

TREE_SCHEMA = ("person_id string, full_name string, birth_year int, death_year int, "
               "district string, tree_source string")
EXTRACT_SCHEMA = ("record_id string, name string, birth_year int, death_year int, "
                  "place string, source_db string")
REGISTER_SCHEMA = ("record_id string, name string, death_date_raw string, cemetery string, "
                   "_corrupt_record string")
CAD_SCHEMA = "PLOT_ID string, SECTOR string, X_COORD string, Y_COORD string"


def read_tree_csv(spark: SparkSession, path: str, fill_unknown: bool = True) -> DataFrame:
    """Family-tree CSV with a header; missing text becomes 'UNKNOWN' and missing
    years 0 when ``fill_unknown`` (the linking job's convention)."""
    df = spark.read.schema(TREE_SCHEMA).option("header", True).csv(path)
    return df.na.fill("UNKNOWN").na.fill(0) if fill_unknown else df


def read_extract_csv(spark: SparkSession, path: str, fill_unknown: bool = True) -> DataFrame:
    df = spark.read.schema(EXTRACT_SCHEMA).option("header", True).csv(path)
    return df.na.fill("UNKNOWN").na.fill(0) if fill_unknown else df


def known_names(df: DataFrame, name_col: str) -> DataFrame:
    """Drop rows whose name is the 'UNKNOWN' placeholder."""
    return df.filter(F.col(name_col) != "UNKNOWN")


def read_register_csv(spark: SparkSession, path: str, header: bool = False
                      ) -> tuple[DataFrame, DataFrame]:
    """Positional burial-register CSV: (records, rejects).

    Rows with other than four fields land in the reject output with their raw
    text; leading spaces of fields are dropped and quotes are lenient.
    """
    raw = (spark.read.schema(REGISTER_SCHEMA)
           .option("header", header).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record")
           .option("ignoreLeadingWhiteSpace", True).option("escape", '"')
           .csv(path)
           .withColumn("_file", F.input_file_name()))
    raw = raw.cache()
    good = raw.filter(F.col("_corrupt_record").isNull()).select(
        "record_id", collapse_spaces(F.col("name")).alias("full_name"),
        parse_register_date(F.col("death_date_raw")).alias("death_date"), "cemetery",
        F.col("_file").alias("file_name"))
    bad = raw.filter(F.col("_corrupt_record").isNotNull()).select(
        F.col("_file").alias("file_name"), F.col("_corrupt_record").alias("line"),
        F.lit("field_count").alias("reason"))
    return good, bad


def read_cad_csv(spark: SparkSession, path: str) -> DataFrame:
    """CAD export with header (a byte-order mark is handled by the reader);
    a missing path gives an empty result."""
    try:
        return spark.read.schema(CAD_SCHEMA).option("header", True).csv(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], CAD_SCHEMA)
        raise

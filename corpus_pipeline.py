"""From raw documents to token ids for training, in stages.

Each stage takes (spark, docs, root) and returns a DataFrame.  Its result is
written as Parquet and read again as the documents of the next one; all but the
last keep the columns of the documents they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gravewise.llm import exact_dedup, language, mixing, pieces, simhash
from gravewise.llm.batches import read_table
from gravewise.session import scratch_path


def drop_unidentified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told, learnt from the labelled ones."""
    return language.keep_identified(docs, language.sample_words(docs.filter(~language.held_out())))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints differ in 3 bits or fewer."""
    return simhash.keep_one_of_each_group(docs, shingle=3, radius=3)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sources in their target proportions; documents of small sources repeat."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return pieces.encode_documents(docs, pieces.default_model())


STAGES = [
    ("identify languages", drop_unidentified),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

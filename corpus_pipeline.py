"""From raw documents to packed training sequences: every stage is written before the next one reads it."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.line_cleaning import cleaned_documents
from barsmith.llm.near_duplicates import without_near_duplicates
from barsmith.llm.packing import pack_documents
from barsmith.llm.quality_model import good_documents
from barsmith.llm.source_mixing import mixed_documents
from barsmith.session import output_path, read_table


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that are too short, repetitive or mostly bad lines."""
    return cleaned_documents(docs)


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier, fitted on the labelled ones, finds poor."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order in which every source keeps to its target weight."""
    return mixed_documents(docs)


def in_written_order(docs: DataFrame) -> DataFrame:
    """``docs``, as read from Parquet files that Spark wrote, in the order of writing.

    Spark reads large files first, so the order comes from the part number in
    the file's name and the row's place in the file.
    """
    place = {"_part": F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long"),
             "_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}
    return docs.withColumns(place).repartitionByRange(*place).sortWithinPartitions(*place).drop(*place)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them, each task its own stretch of the mix."""
    return pack_documents(in_written_order(docs))


STAGES = [("quality rules", clean), ("quality classifier", classify), ("near-duplicates", deduplicate),
          ("source mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = os.path.join(output_path(spark, "corpus", sf_dir), uuid.uuid4().hex)
    for number, (name, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

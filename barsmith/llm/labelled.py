"""Bounded samples of labelled documents and reproducible held-out parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """Whether a document's id falls into the held-out part; a null id does not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``_id, label`` of every document with label 0 or 1; one with several labels has the smallest."""
    return (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
            .groupBy(F.col("doc_id").alias("_id")).agg(F.min(label).cast("int").alias("label")))


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, text, label`` of all labelled documents."""
    return docs.select("doc_id", "text").join(known_labels(labels, label), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "label")


def class_counts(docs: DataFrame, labels: DataFrame, label: str) -> tuple[int, int]:
    """How many documents have label 0 and how many label 1."""
    found = dict(labelled_documents(docs, labels, label).groupBy("label").count().collect())
    return found.get(0, 0), found.get(1, 0)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``per_class`` documents with label 0 and as many with label 1.

    Rows are taken in the order of a hash of their ids, which are few enough to broadcast.
    """
    known = known_labels(labels, label)
    picked = [known.filter(F.col("label") == y).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for y in (0, 1)]
    return (docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", "label"))

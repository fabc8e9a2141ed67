"""Weighted rendezvous hashing of records over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.numbering import number_rows
from barsmith.session import read_table

SHARDS = 40


def rendezvous_shard(key: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard that wins the record with these key columns.

    Every shard draws an exponential waiting time from the hash of key and
    shard number, divided by its weight; the shortest wins.  A shard's draw
    does not depend on the others, so a new shard takes records only into
    itself and a removed one gives up only its own.  Null keys hash like any value.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    uniform = lambda shard: (F.shiftrightunsigned(F.xxhash64(*key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
    draws = [F.struct((-F.log(uniform(s)) / float(w)).alias("wait"), F.lit(s).alias("shard")) for s, w in enumerate(weights)]
    return F.array_min(F.array(*draws))["shard"]


def assign_shards(df: DataFrame, key: Sequence[str], weights: Sequence[float], name: str = "shard") -> DataFrame:
    """``df`` with its shard number in a column ``name``; rows with equal keys share a shard."""
    return df.withColumn(name, rendezvous_shard(key, weights))


def write_shards(df: DataFrame, key: Sequence[str], weights: Sequence[float], path: str, files_per_shard: int = 1) -> None:
    """Write ``df`` as Parquet, one folder a shard, each in ``files_per_shard`` files."""
    spread = F.pmod(F.xxhash64(*key), F.lit(files_per_shard))
    (assign_shards(df, key, weights).repartition(len(weights) * files_per_shard, "shard", spread)
     .write.partitionBy("shard").mode("overwrite").parquet(path))


def document_shards(spark: SparkSession, base_dir: str, shards: int = SHARDS) -> DataFrame:
    """Every document's shard among ``shards`` equal ones, its slot there, and its shard after adding one.

    A null text has size 16 and checksum 0, as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    rows = assign_shards(assign_shards(rows, ["doc_id"], [1.0] * shards), ["doc_id"], [1.0] * (shards + 1), "grown_shard")
    numbered = number_rows(rows, "shard", ["doc_id", "text_crc32", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

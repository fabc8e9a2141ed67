r"""Draws documents that resemble a target text collection, by importance resampling over hashed word runs.

A feature is a run of one to three words; its bucket is the CRC-32 of its
bytes modulo ``BUCKETS``.  Buckets that are more frequent in the target than in
the documents raise a document's weight.  A seeded Gumbel number is added, so
taking the highest scores equals drawing without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.numbering import number_sorted
from barsmith.llm.text_hashing import LOWER, hashes, mix, slices, utf8, words
from barsmith.session import cut_lineage, read_table

BUCKETS = 10_000
RUNS = 3                  # words in the longest feature
MIN_WORDS = 20            # shorter documents are never drawn
PERCENT = 5               # of the documents long enough
#: Features longer than this are rare and hashed one by one.
LONG = 64
SLICE = 1 << 20          # bytes of text taken at a time
#: Byte classes: digits, small letters and everything beyond ASCII form words.
KINDS = np.array([b >= 128 or chr(b).isdigit() or chr(b).islower() for b in range(256)], np.uint8)


def crc_table() -> np.ndarray:
    """CRC-32 of the reflected polynomial 0xEDB88320 for every byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = crc_table()


def crc32_runs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of each byte run, all runs of one length as a matrix whose columns are taken one after another."""
    out = np.empty(len(starts), np.uint32)
    group = np.minimum(sizes, LONG + 1).astype(np.uint8)
    order = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[order], np.arange(LONG + 2))
    for size in range(LONG + 1):
        rows = order[edges[size]:edges[size + 1]]
        if len(rows):
            crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
            for column in data[starts[rows] + np.arange(size)[:, None]]:
                crc = CRC[(crc ^ column) & 255] ^ (crc >> 8)
            out[rows] = ~crc
    for i in order[edges[LONG + 1]:]:
        out[i] = zlib.crc32(data[starts[i]:starts[i] + sizes[i]])
    return out


def feature_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of some texts, which text it is in, and the number of words of each text."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, first = words(data, offsets, KINDS)
    count = np.diff(first)
    text = np.repeat(np.arange(len(column)), count)
    size = ends - starts
    at = np.cumsum(size + 1) - size - 1                      # the words side by side, with one space after each
    joined = np.full(int((size + 1).sum()), 32, np.uint8)
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    joined[np.repeat(at, size) + inside] = data[np.repeat(starts, size) + inside]
    word, key = hashes(data, starts, ends), np.zeros(len(size), np.uint64)
    keys, runs, texts = [], [], []
    for more in range(min(RUNS, len(word))):
        here = np.flatnonzero(text[:len(text) - more] == text[more:])
        key[here] = mix(key[here] * np.uint64(31) + word[here + more] + np.uint64(1))
        keys.append(key[here])
        runs.append(np.stack([at[here], at[here + more] + size[here + more] - at[here]]))
        texts.append(text[here])
    if not keys:
        return np.empty(0, np.int64), text, count
    _, one, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    buckets = crc32_runs(joined, *np.concatenate(runs, 1)[:, one]) % BUCKETS
    return buckets.astype(np.int64)[place], np.concatenate(texts), count


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, limit=SLICE):
                total += np.bincount(feature_buckets(part.column("text"))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the source, one added to every count."""
    s, t = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def resampling_scores(docs: DataFrame, gains: np.ndarray, seed: int = 42) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row of ``docs``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE):
                buckets, text, count = feature_buckets(part.column("text"))
                weight = np.bincount(text, gains[buckets], part.num_rows) if len(buckets) else np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in (
                    count, np.bincount(text, minlength=part.num_rows) if len(buckets) else 0 * count, weight))], ["doc_id", "n_words", "n_features", "weight"])

    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((number.cast("double") + 0.5) / 4294967296)))
    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
            .withColumn("score", F.col("weight") + gumbel))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = 42) -> DataFrame:
    """Rank the ``percent`` of ``docs`` (doc_id, text) drawn for their likeness to the texts of ``target``.

    One row per document: n_features, weight, score and ``rank``, which counts
    the drawn documents by falling score, then doc_id, and is null for the
    others.  Documents with under ``MIN_WORDS`` words are scored but not drawn.
    Null and empty texts have no features and weight 0.  Repeated rows are
    ranked each, a null doc_id comes first in a tie, and other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scores = cut_lineage(resampling_scores(docs, gains, seed).withColumn("_long", F.col("n_words") >= MIN_WORDS))     # sorting reads it twice
    numbered = number_sorted(scores, [F.desc("_long"), F.desc("score"), F.asc("doc_id")], "_place")
    drawn = numbered.filter("_long").count() * percent // 100
    rank = F.when(F.col("_long") & (F.col("_place") < drawn), F.col("_place") + 1)
    return numbered.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the twentieth part drawn for it."""
    return draw_like_target(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))

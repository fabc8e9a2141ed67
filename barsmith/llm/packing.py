"""Harmonic packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.text_hashing import slices
from barsmith.llm.tokenizing import encoder
from barsmith.session import read_table

CAPACITY = 1024
#: From this class on a rest is packed whole: its bins are then at least 16/17 full.
WHOLE_FROM = 16
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def cut_lengths(n: int, capacity: int = CAPACITY, whole_from: int = WHOLE_FROM) -> list[tuple[int, int]]:
    """Piece lengths of a document of ``n`` tokens, each with its class.

    Class k takes pieces of at most capacity / k tokens, k to a sequence.
    Full sequences are cut off first.  What is left gives the longest piece
    that fills its share of a sequence exactly, until the rest is so short
    that packing it whole wastes under 1 / ``whole_from`` of its sequence.
    """
    pieces = [(capacity, 1)] * (n // capacity)
    rest = n % capacity
    while rest:
        k = capacity // rest
        if k < whole_from and capacity % rest:
            share = capacity // (k + 1)
            pieces.append((share, k + 1))
            rest -= share
        else:
            pieces.append((rest, k))
            rest = 0
    return pieces


class OpenBins:
    """One open sequence per class; every class fills its sequences with a fixed number of pieces."""

    def __init__(self, first_id: int):
        self.next_id = first_id
        self.open: dict[int, list[int]] = {}

    def place(self, length: int, k: int) -> tuple[int, int]:
        """Sequence and offset of the next piece of class ``k``."""
        bin_ = self.open.get(k)
        if bin_ is None:
            bin_ = self.open[k] = [self.next_id, 0, 0]
            self.next_id += 1
        at = bin_[0], bin_[1]
        bin_[1] += length
        bin_[2] += 1
        if bin_[2] == k:
            del self.open[k]
        return at


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack every token into sequences of ``capacity`` tokens.

    One row per piece of a document: where it starts in its document, its
    ``ids`` (little-endian unsigned 32-bit), its sequence and its offset there.
    Each task packs its own rows, so nothing is shuffled and neighbouring
    documents stay together.  Sequence ids hold the task's partition number in
    their upper bits.  A null or empty text has the end token only; repeated
    rows are packed each time; null ids are kept; other columns are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        bins = OpenBins(TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text").to_pylist())):
                    ids += end
                    start, n = 0, len(ids) // 4
                    for length, k in cut_lengths(n, capacity):
                        rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], n, *bins.place(length, k)))
                        start += length
                columns = [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into 1024-token sequences; ids are summed up by their CRC-32."""
    return pack_documents(read_table(spark, base_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")

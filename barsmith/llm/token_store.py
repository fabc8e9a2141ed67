"""A compressed store of tokenised documents: one Huffman code for the whole corpus.

A store is a folder with two Parquet tables.  ``code`` has one row: the length
of each token id's canonical code.  ``blocks`` holds the documents in ascending
doc_id order, some ten thousand tokens a row: ``first_token`` (tokens of the
whole store before the block), ``doc_ids``, ``n_tokens`` of each document, the
packed ``payload`` and ``checkpoints``, the bit offset of every 256th token.
Any block can be read without the others, and from any checkpoint on.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.huffman import Decoder, canonical_codes, code_lengths, pack
from barsmith.llm.text_hashing import slices
from barsmith.llm.tokenizing import encoder
from barsmith.session import cut_lineage, output_path, read_table

BLOCK_TOKENS = 1 << 16
GROUP = 16                # blocks decoded together
COUNTS = -1               # in place of ``before``, marks a task's counts
TOKENS = "part int, before long, doc_ids array<long>, n_tokens array<int>, ids binary"
BLOCKS = "first_token long, doc_ids array<long>, n_tokens array<int>, checkpoints array<int>, payload binary"


def _columns(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _token_blocks(tokenizer: str | None, end_id: int):
    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("n_tokens", pa.list_(pa.int32())), ("ids", pa.binary())])

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, codec = encoder(tokenizer).encode, pa.Codec("zstd", 1)
        end, part, before = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        held: list[tuple[int, bytes]] = []
        size, counts = 0, np.zeros(0, np.int64)

        def block() -> pa.RecordBatch:
            nonlocal counts
            raw = b"".join(ids for _, ids in held)
            more = np.bincount(np.frombuffer(raw, "<u4"))
            if len(more) > len(counts):
                counts, more = more, counts
            counts[:len(more)] += more
            return _columns([(part, before, [d for d, _ in held], [len(ids) // 4 for _, ids in held],
                              codec.compress(raw, asbytes=True))], schema)
        for batch in batches:
            for rows in slices(batch):
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encode(rows.column("text").to_pylist())):
                    held.append((doc_id, ids + end))
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_TOKENS:
                        yield block()
                        before, size, held = before + size, 0, []
        if held:
            yield block()
        used = np.flatnonzero(counts)                      # the last row of a task tells how often it has met each id
        yield _columns([(part, COUNTS, used, [], counts[used].tobytes())], schema)
    return tokenise


def _ids(row_ids: bytes, n_tokens: list[int]) -> np.ndarray:
    return np.frombuffer(pa.Codec("zstd").decompress(row_ids, 4 * sum(n_tokens), asbytes=True), "<u4")


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, counts in zip(batch.column("doc_ids").to_pylist(), batch.column("ids").to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(np.frombuffer(counts, np.int64))], ["id", "n"])


def _compress(lengths: np.ndarray, starts: dict[int, int]):
    schema = pa.schema([("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())),
                        ("checkpoints", pa.list_(pa.int32())), ("payload", pa.binary())])

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = canonical_codes(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                payload, checkpoints = pack(_ids(row["ids"], row["n_tokens"]), codes, lengths)
                yield _columns([(starts[row["part"]] + row["before"], row["doc_ids"], row["n_tokens"], checkpoints, payload)], schema)
    return compress


def write_token_store(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Tokenise ``docs`` (doc_id, text), append ``end_id`` to each, and write the store to ``path``.

    Texts are tokenised once; their ids are counted for the code, checkpointed
    and then packed.  Only the counts by id and one total per partition reach the driver.
    Null texts have the end token only, repeated rows are all stored, and a null doc_id comes first.
    """
    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = cut_lineage(ordered.mapInArrow(_token_blocks(tokenizer, end_id), TOKENS))
    counts = (rows.filter(F.col("before") == COUNTS).select("doc_ids", "ids").mapInArrow(_count_rows, "id int, n long")
              .groupBy("id").agg(F.sum("n")).collect())
    tokens = rows.filter(F.col("before") != COUNTS)
    table = np.zeros(max((r[0] for r in counts), default=0) + 1, np.int64)
    table[[r[0] for r in counts]] = [r[1] for r in counts]
    lengths = code_lengths(table)
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    totals = dict(tokens.groupBy("part").agg(F.sum(size)).collect())
    starts, before = {}, 0
    for part in sorted(totals):
        starts[part], before = before, before + totals[part]
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(os.path.join(path, "code"))
    tokens.mapInArrow(_compress(lengths, starts), BLOCKS).write.option("compression", "none").parquet(os.path.join(path, "blocks"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (tokens before it), n_tokens and ids (little-endian unsigned 32-bit)."""
    lengths = np.frombuffer(spark.read.parquet(os.path.join(path, "code")).first()[0], np.uint8)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP):
                rows = batch.slice(at, GROUP).to_pylist()
                ids = decoder.unpack([r["payload"] for r in rows], [np.array(r["checkpoints"]) for r in rows],
                                     [sum(r["n_tokens"]) for r in rows])
                sizes = np.concatenate([r["n_tokens"] for r in rows]).astype(np.int64)
                starts = np.concatenate([r["first_token"] + np.cumsum([0, *r["n_tokens"][:-1]]) for r in rows])
                offsets = np.concatenate([[0], np.cumsum(sizes)]) * 4
                values = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.concatenate(ids))])
                yield pa.RecordBatch.from_arrays([pa.array([d for r in rows for d in r["doc_ids"]], pa.int64()), pa.array(starts, pa.int64()),
                                                  pa.array(sizes), values.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return spark.read.parquet(os.path.join(path, "blocks")).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens as read back from a new store, summed up by their CRC-32."""
    path = os.path.join(output_path(spark, "token-store", base_dir), uuid.uuid4().hex)
    write_token_store(read_table(spark, base_dir, "documents"), path, end_id=2)
    return read_token_store(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")

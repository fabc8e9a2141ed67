"""Near-duplicate documents by BagMinHash signatures, banding and exact multiset overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.text_hashing import BY_SPACE, hashes, mix, slices, utf8, words
from barsmith.session import cut_lineage, read_table

SHINGLE = 5
SIMILARITY = 0.8
#: 36 bands of 7 values: texts of similarity 0.8 share a band with probability 0.9998.
BANDS, BAND_VALUES = 36, 7
SIZE = BANDS * BAND_VALUES
#: Texts of one band that are compared with each other in one task.
CHUNK = 512
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
_U = np.uint64


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of SHINGLE words, and its text; a shorter text is one shingle, an empty one has none."""
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets, BY_SPACE)
    h = hashes(data, starts, ends)
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(h)) - first[:-1][text]
    out = np.zeros(len(h), _U)
    for i in range(SHINGLE):
        inside = place + i < sizes[text]
        out[:len(h) - i] += np.where(inside[:len(h) - i], h[i:] * _ODD[i], _U(0))
    kept = (place == 0) | (place <= sizes[text] - SHINGLE)
    return mix(out[kept]), text[kept]


def bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles by text: (text, shingle, count), in ascending order."""
    found, text = shingles(column)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (text[1:] != text[:-1])])[:len(found)])
    return text[new], found[new], np.diff(np.append(new, len(found)))


def _uniform(seed: np.ndarray, step: np.ndarray | int, salt: int) -> np.ndarray:
    return ((mix(seed + _U(salt) + np.asarray(step, _U) * _ODD[1]) >> _U(11)).astype(np.float64) + 0.5) / 2.0 ** 53


def signatures(column: pa.Array, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """BagMinHash of each text: two texts agree in a place with the probability of their weighted Jaccard similarity.

    A shingle that occurs w times covers the weights 0 to w.  These are split
    into the intervals [0, 1), [1, 2), [2, 4), [4, 8) and so on, and every
    interval has a Poisson process of its own whose rate is its width.  A point
    has a time, a weight inside the interval and a place in the signature.  It
    counts if its weight is below w, and each place keeps its earliest point.
    Points come in order of time, so a process ends once all places of its text
    are filled by earlier points.  Returns the earliest times and which texts have words.
    """
    text, shingle, count = bags(column)
    out = np.full(len(column) * size, np.inf)
    has_words = np.bincount(text, minlength=len(column)) > 0
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1      # intervals that reach below the count
    item = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(low, 1).astype(np.float64)
    seed, owner, weight = mix(shingle[item] + level.astype(_U) * _ODD[2]), text[item], count[item]
    total = np.bincount(text, count, len(column))
    limit = size * (np.log(size) + 4) / np.maximum(total, 1)
    step = np.zeros(len(seed), _U)
    time = -np.log(_uniform(seed, step, 1)) / width
    waiting = np.arange(len(seed))
    while len(waiting):
        active = waiting[time[waiting] <= limit[owner[waiting]]]
        while len(active):
            s, n = seed[active], step[active]
            counts = low[active] + np.floor(_uniform(s, n, 2) * width[active]) < weight[active]
            place = (_uniform(s, n, 3) * size).astype(np.int64)
            np.minimum.at(out, (owner[active] * size + place)[counts], time[active][counts])
            step[active] = n + _U(1)
            time[active] -= np.log(_uniform(s, n + _U(1), 1)) / width[active]
            active = active[time[active] <= limit[owner[active]]]
        open_ = np.isinf(out.reshape(-1, size)).any(1)
        limit[open_] *= 1.5
        waiting = waiting[open_[owner[waiting]]]
    return out.reshape(-1, size), has_words


def band_keys(column: pa.Array) -> list[np.ndarray | None]:
    """One number per band of each text's signature; none for a text without words."""
    times, has_words = signatures(column)
    values = mix(times.view(_U)).reshape(len(times), BANDS, BAND_VALUES)
    keys = np.zeros((len(times), BANDS), _U) + np.arange(BANDS, dtype=_U)
    for i in range(BAND_VALUES):
        keys = mix(keys * _ODD[0] + values[:, :, i])
    return [k if full else None for k, full in zip(keys.view(np.int64), has_words)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=1 << 20):
            keys = pa.array(band_keys(part.column("text")), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("same"), keys], ["doc_id", "same", "bands"])


def _bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as a sorted set of 32-bit numbers; the k-th copy of a shingle has a number of its own."""
    for batch in batches:
        for part in slices(batch):
            text, shingle, count = bags(part.column("text"))
            item = np.repeat(np.arange(len(text)), count)
            copy = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
            value = (mix(shingle[item] + copy.astype(_U) * _ODD[3]) >> _U(32)).astype(np.uint32)
            first = np.searchsorted(text[item], np.arange(part.num_rows + 1))
            rows = [np.unique(value[a:b]).tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, pa.binary())], ["id", "bag"])


def _verify(similarity: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("bag"), batch.column("other")):
                x, y = np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)
                both = 0
                if min(len(x), len(y)) >= similarity * max(len(x), len(y)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(both >= similarity * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return verify


def _compare(similarity: float):
    """All links between the different components of one group of texts, by counting shared numbers for all pairs at once."""
    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        bag = [np.frombuffer(b, np.uint32) for b in group.column("bag").to_pylist()]
        size = np.array([len(b) for b in bag])
        component = group.column("component").to_numpy()
        value, column, seen = np.unique(np.concatenate(bag), return_inverse=True, return_counts=True)
        shared = np.cumsum(seen > 1) - 1                   # numbers of a single text cannot add to an overlap
        row, column = np.repeat(np.arange(len(bag)), size)[seen[column] > 1], shared[column[seen[column] > 1]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        overlap = np.zeros((len(bag), len(bag)), np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [low, low + 4096])
            block = np.zeros((len(bag), 4096), np.float32)
            block[row[a:b], column[a:b] - low] = 1
            overlap += block @ block.T
        close = (overlap >= similarity * (size[:, None] + size[None, :] - overlap)) & (component[:, None] != component[None, :])
        i, j = np.nonzero(np.triu(close, 1))
        ids = group.column("id").to_numpy()
        return pa.table({"a": pa.array(ids[i], pa.int64()), "b": pa.array(ids[j], pa.int64())})
    return compare


def _linked(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``id, component`` of the texts in ``members`` (band, id) that similar texts link.

    First every band picks one text as its pivot and compares it with the
    others, which joins most copies with one comparison each.  Bands that then
    still hold several components compare the rest in full, in groups of at
    most about two times CHUNK texts that a task holds; only links leave a group.
    """
    pivots = members.groupBy("band").agg(F.min(F.struct(F.xxhash64("id", "band"), "id"))["id"].alias("pivot"))
    pairs = members.join(pivots, "band").filter("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    other = texts.select(F.col("id").alias("b"), F.col("bag").alias("other"))
    links = cut_lineage(pairs.join(texts.withColumnRenamed("id", "a"), "a").join(other, "b").select("a", "b", "bag", "other")
                        .mapInArrow(_verify(similarity), "a long, b long"))
    joined = connected_components(links)
    placed = members.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rest = (placed.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
            .filter("low < high").select("band", F.ceil(F.col("n") / CHUNK).alias("chunks")))
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks"))
    groups = (placed.join(rest, "band").withColumns({"own": chunk, "with": F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))})
              .select("band", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("two"), "id", "component")
              .join(texts, "id"))
    more = groups.groupBy("band", "one", "two").applyInArrow(_compare(similarity), "a long, b long")
    return connected_components(links.union(more))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` of every row: documents linked by pairs of at least ``similarity`` share a class.

    Similarity is the weighted Jaccard of the texts' 5-word shingles, each
    counted as often as it occurs.  The class is named by its least doc_id.
    Equal texts are first reduced to one.  Texts without words are alike only
    if equal; null texts count as empty, and rows without a doc_id are classed
    with null unless an equal text has one.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("same", F.md5("text"))
    sketches = cut_lineage(rows.mapInArrow(_sketch, "doc_id long, same string, bands array<long>"))
    texts = cut_lineage(sketches.filter("doc_id is not null").groupBy("same").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                        .select("same", F.col("first.doc_id").alias("id"), F.col("first.bands").alias("bands")))
    banded = texts.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("band")
    members = cut_lineage(banded.join(shared, "band").select("band", "id"))
    wanted = members.select("id").distinct()
    bag = cut_lineage(rows.select(F.col("doc_id").alias("id"), "text").join(wanted, "id", "left_semi").dropDuplicates(["id"])
                      .mapInArrow(_bag, "id long, bag binary"))
    linked = _linked(members, bag, similarity)
    classes = texts.join(linked, "id", "left").select(F.col("same").alias("_same"), F.coalesce("component", "id").alias("class_id"))
    return sketches.select("doc_id", "same").join(classes, F.col("same") == F.col("_same"), "left").select("doc_id", "class_id")


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class, one with the least doc_id; rows without a doc_id stay."""
    copies = near_duplicate_classes(docs).filter("doc_id != class_id").select(F.col("doc_id").alias("_copy")).distinct()
    firsts = docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")
    again = docs.filter("doc_id is not null").groupBy(F.col("doc_id").alias("_again")).count().filter("count > 1")
    repeated = F.col("doc_id") == F.col("_again")
    return firsts.join(again, repeated, "left_anti").unionByName(firsts.join(again, repeated, "left_semi").dropDuplicates(["doc_id"]))

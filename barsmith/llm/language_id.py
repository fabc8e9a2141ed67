"""Language identification with n-gram filters that answer for all languages at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.labelled import held_out
from barsmith.llm.text_hashing import LOWER, slices, utf8
from barsmith.session import read_table

GRAM = 4
#: Labelled documents read to build the filters: at most this many a language, taken by the hash of their ids.
SAMPLE = 3000
#: An n-gram belongs to a language if it makes up at least this share of the language's n-grams.
MIN_SHARE = 1e-5
HASHES = 3
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

#: Letters in small ASCII form, all other ASCII characters as a space; bytes of other letters stay.
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 4-byte n-grams inside the texts as 32-bit numbers, and the row of each; spaces are kept single."""
    data, offsets = utf8(column)
    row = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(offsets))
    data = LETTERS[data]
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] != 32) | (data[:-1] != 32) | (row[1:] != row[:-1])
    data, row = data[kept].astype(np.uint32), row[kept]
    n = max(0, len(data) - GRAM + 1)
    out = np.zeros(n, np.uint32)
    for i in range(GRAM):
        out |= data[i:i + n] << np.uint32(8 * i)
    inside = row[:n] == row[len(row) - n:]
    return out[inside], row[:n][inside]


class LanguageFilters:
    """Bloom filters of all languages laid side by side: one cell holds a bit for each language.

    Reading HASHES cells and keeping the bits that all of them share gives
    every language that has the n-gram.  ``false_rate`` is how often each
    language's bit is set for an n-gram that it lacks.
    """

    def __init__(self, languages: list[str], members: list[np.ndarray], cells_per_gram: int = 16):
        self.languages = languages
        size = max(1024, cells_per_gram * max((len(m) for m in members), default=0))
        self.shift = np.uint64(64 - int(np.ceil(np.log2(size))))
        self.slices = [np.zeros(1 << (64 - int(self.shift)), np.uint64) for _ in range(0, max(len(languages), 1), 64)]
        for i, found in enumerate(members):
            for cells in self._cells(found):
                self.slices[i // 64][cells] |= np.uint64(1 << i % 64)
        filled = np.array([((self.slices[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
        self.false_rate = filled ** HASHES

    def _cells(self, found: np.ndarray) -> list[np.ndarray]:
        return [((found.astype(np.uint64) + np.uint64(1)) * f) >> self.shift for f in _FACTORS]

    def hits(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many n-grams of each text each language has, by (row, language), and the texts' n-gram counts."""
        found, row = grams(column)
        cells = self._cells(found)
        total = np.bincount(row, minlength=len(column))
        out = np.zeros((len(column), len(self.languages)))
        for part, bits in enumerate(self.slices):
            both = bits[cells[0]] & bits[cells[1]] & bits[cells[2]]
            for i in range(64 * part, min(64 * part + 64, len(self.languages))):
                out[:, i] = np.bincount(row, weights=(both >> np.uint64(i % 64)) & np.uint64(1), minlength=len(column))
        return out, total

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language and its share of the evidence (0 to 1)."""
        hits, total = self.hits(column)
        share = np.clip((hits / np.maximum(total, 1)[:, None] - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = share.argmax(1)
        weight = share ** 8                                # languages share many n-grams; the gap decides
        return best, np.where(total > 0, weight.max(1) / np.maximum(weight.sum(1), 1e-300), 0.0).clip(0, 1)


def learn_filters(labelled: DataFrame, sample: int = SAMPLE, min_share: float = MIN_SHARE) -> LanguageFilters:
    """Filters from ``labelled`` (doc_id, text, lang), of which ``sample`` rows a language are read.

    Rows without a language are ignored.  The driver gets only n-grams that
    reach ``min_share``, at most 1 / ``min_share`` a language.
    """
    labelled = labelled.filter(F.col("lang").isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters([], [])
    limit = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 20)) / float(1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                langs = np.array(part.column("lang").to_pylist(), object)
                found, row = grams(part.column("text"))
                for lang in set(langs):
                    ids, n = np.unique(found[(langs == lang)[row]], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(ids), pa.string()), pa.array(ids, pa.int64()), pa.array(n, pa.int64())], ["lang", "gram", "n"])

    counts = (labelled.select("doc_id", "text", "lang").filter(draw < limit[F.col("lang")]).select("text", "lang")
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    counts = cut_small(counts, min_share)
    languages = sorted(sizes)
    found = counts.toPandas()
    return LanguageFilters(languages, [found.gram[found.lang == lang].to_numpy(np.uint64) for lang in languages])


def cut_small(counts: DataFrame, min_share: float) -> DataFrame:
    """The n-grams that make up at least ``min_share`` of their language."""
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    return counts.join(totals, "lang").filter(F.col("n") >= min_share * F.col("total")).select("lang", "gram")


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id, lang_pred, score`` of each row; a text that is null or has no letter is ``und`` with score 0."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*filters.languages, "und"], object)
        for batch in batches:
            for part in slices(batch):
                best, score = filters.predict(part.column("text")) if filters.languages else (np.zeros(len(part), int), np.zeros(len(part)))
                known = np.array(part.column("letters").to_pylist(), bool) & (len(filters.languages) > 0)
                best, score = np.where(known, best, len(names) - 1), np.where(known, score, 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select(F.col("doc_id").cast("long"), "text", letters).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the four fifths that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    filters = learn_filters(docs.filter(~held_out(5, 0)))
    return identify_languages(docs, filters).withColumn("held_out", held_out(5, 0)).select("doc_id", "held_out", "lang_pred", "score")

"""Toxic spans tagged by a linear-chain conditional random field, summed up to document scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.labelled import held_out, labelled_sample
from barsmith.llm.text_hashing import BY_KIND, hashes, slices, utf8, words
from barsmith.session import cut_lineage, read_table

CHAIN = 32                # tokens tagged together; longer texts are several chains
PREFIX = 5                # bytes of a word's beginning, which inflected forms share
_BITS = 18                # words and beginnings are hashed to 2 ** _BITS weights each
#: Labelled documents the model is fitted on: at most this many of each class.
SAMPLE_PER_CLASS = 2500
#: Labelled documents that toxic terms are counted in: at most this many of each class, so that their ids can be broadcast.
TERM_SAMPLE_PER_CLASS = 100_000
#: A term marks toxic documents if it is this many times as frequent there as in clean ones, and in at least so many documents altogether.
MIN_DOCUMENTS, MIN_RATIO = 5, 20
#: Terms that may pass by chance, expected over the whole vocabulary.
CHANCE = 1
THRESHOLD = 0.7
SPANS = "array<struct<start: int, end: int>>"


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every token's word and beginning (ASCII case ignored), first token of each text, token starts and ends.

    The lowest bit tells words (1) from beginnings (0).
    """
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets, BY_KIND)
    word = hashes(data, starts, ends, fold=True) | np.uint64(1)
    begin = hashes(data, starts, np.minimum(ends, starts + PREFIX), fold=True) & ~np.uint64(1)
    return word, begin, first, starts, ends


def weight_rows(terms: np.ndarray) -> np.ndarray:
    """The row of each hashed term in a table of weights."""
    return (terms >> np.uint64(64 - _BITS)).astype(np.int32)


@dataclass
class ToxicTerms:
    """Words and beginnings that mark toxic documents: their hashes in ascending order, and how many toxic documents have each."""
    terms: np.ndarray
    documents: np.ndarray

    def support(self, found: np.ndarray) -> np.ndarray:
        """Toxic documents with each of the terms ``found``; 0 for terms that do not mark them."""
        if not len(self.terms):
            return np.zeros(len(found), np.int64)
        at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        return np.where(self.terms[at] == found, self.documents[at], 0)


def learn_terms(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = TERM_SAMPLE_PER_CLASS) -> ToxicTerms:
    """The terms that mark toxic documents, counted over a bounded sample of the labelled ``docs``, whose texts are not shuffled.

    With a share s of toxic documents, a term that has nothing to do with them
    is in t toxic and c clean ones with a chance of at most exp(-d), where
    d = t ln(t / ((t + c) s)) + c ln(c / ((t + c) (1 - s))).
    Only terms whose chance is small against the number of terms are taken.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                word, begin, first, *_ = features(part.column("text"))
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                toxic = part.column("label").to_numpy() == 1
                for feature in (word, begin):
                    terms, at = np.unique(feature, return_inverse=True)
                    pairs = np.unique(at * part.num_rows + text)
                    bad = toxic[pairs % part.num_rows]
                    seen = [np.bincount(pairs[bad == y] // part.num_rows, minlength=len(terms)) for y in (True, False)]
                    yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), *map(pa.array, seen)], ["term", "t", "c"])

    sample = labelled_sample(docs, labels, label, per_class)
    found = dict(sample.groupBy("label").count().collect())
    clean, toxic = found.get(0, 0), found.get(1, 0)
    if not clean or not toxic:
        return ToxicTerms(np.empty(0, np.uint64), np.empty(0, np.int64))
    counts = cut_lineage(sample.mapInArrow(count, "term long, t long, c long")
                         .groupBy("term").agg(F.sum("t").alias("t"), F.sum("c").alias("c")).filter(F.col("t") + F.col("c") >= MIN_DOCUMENTS))
    t, c, share = F.col("t"), F.col("c"), toxic / (toxic + clean)
    distance = t * F.log(t / ((t + c) * share)) + F.when(c > 0, c * F.log(c / ((t + c) * (1 - share)))).otherwise(0)
    found = (counts.filter((t > 0) & (t * clean >= MIN_RATIO * toxic * c) & (distance >= float(np.log(max(counts.count(), 1) / CHANCE))))
             .select("term", "t").toPandas())
    terms = found.term.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    return ToxicTerms(terms[order], found.t.to_numpy(np.int64)[order])


def chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers by chain and place, and which places hold a token."""
    sizes = np.diff(first)
    parts = -(-sizes // CHAIN)
    inside = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(first[:-1], parts) + CHAIN * inside
    length = np.minimum(np.repeat(sizes, parts) - CHAIN * inside, CHAIN)
    place = np.arange(CHAIN)[None, :]
    return start[:, None] + np.minimum(place, length[:, None] - 1), place < length[:, None]


@dataclass
class ToxicityField:
    """Weights of words, of word beginnings, and of the four transitions between clean (0) and toxic (1).

    ``marks`` are the weights that all words and all beginnings in ``terms``
    share, so terms that no document of the sample has are known too.
    """
    word: np.ndarray
    begin: np.ndarray
    bias: float
    steps: np.ndarray
    marks: np.ndarray
    terms: ToxicTerms

    def emissions(self, word: np.ndarray, begin: np.ndarray, marked: np.ndarray) -> np.ndarray:
        """From the weight rows of words and beginnings, and which of the two are in ``terms`` (bits 1 and 2)."""
        return self.word[word] + self.begin[begin] + self.bias + np.array([0, *self.marks, self.marks.sum()])[marked]

    def marginals(self, emission: np.ndarray, valid: np.ndarray, moves: np.ndarray | None = None) -> np.ndarray:
        """Forward-backward over all chains at once: P(toxic) of each place; adds expected transitions to ``moves``."""
        factor = np.exp(np.clip(emission, -30, 30)).T
        move = np.exp(self.steps)
        n = len(emission)
        ahead, back = np.empty((CHAIN, 2, n)), np.ones((CHAIN, 2, n))
        for t in range(CHAIN):
            zero, one = (move.T @ ahead[t - 1]) if t else np.ones((2, n))
            one = one * factor[t]
            total = zero + one
            ahead[t, 0], ahead[t, 1] = zero / total, one / total
        for t in range(CHAIN - 1, 0, -1):
            later = back[t].copy()
            later[1] *= factor[t]
            step = move @ later
            back[t - 1] = np.where(valid[:, t], step / step.sum(0), 1)
            if moves is not None:
                pair = ahead[t - 1][:, None] * move[:, :, None] * later[None]
                moves += pair @ (valid[:, t] / pair.sum((0, 1))) if n else 0
        toxic = ahead[:, 1] * back[:, 1]
        return (toxic / (toxic + ahead[:, 0] * back[:, 0])).T


def token_labels(word: np.ndarray, begin: np.ndarray, first: np.ndarray, toxic: np.ndarray, terms: ToxicTerms) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of labelled documents are toxic, and which are in ``terms`` by word (bit 1) and by beginning (bit 2).

    In each toxic document the tokens are labelled whose word or beginning is
    the most widespread among those that mark toxic documents.
    """
    text = np.repeat(np.arange(len(toxic)), np.diff(first))
    out, marked = np.zeros(len(word), bool), np.zeros(len(word), np.uint8)
    for bit, feature in ((1, word), (2, begin)):
        support = terms.support(feature)
        marked |= np.where(support > 0, bit, 0).astype(np.uint8)
        support = support * toxic[text]
        most = np.zeros(len(toxic), np.int64)
        np.maximum.at(most, text, support)
        out |= (support > 0) & (2 * support >= most[text])
    return out, marked


def fit_field(word: np.ndarray, begin: np.ndarray, first: np.ndarray, labels: np.ndarray, marked: np.ndarray, terms: ToxicTerms,
              rounds: int = 100, rate: float = 0.5, decay: float = 1e-3) -> ToxicityField:
    """Maximum-likelihood weights by adaptive gradient steps on all chains with a toxic token and five times as many others.

    In the first half of the steps only the shared weights move.  Else those of
    single terms would take over part of what terms outside the sample need.
    """
    at, valid = chains(first)
    toxic = (labels[at] & valid).any(1)
    others = np.flatnonzero(~toxic)
    use = np.concatenate([np.flatnonzero(toxic), others[::max(1, len(others) // max(1, 5 * toxic.sum()))]])
    at, valid = at[use], valid[use]
    y = labels[at] & valid
    w, b, m = word[at], begin[at], marked[at]
    field = ToxicityField(np.zeros(1 << _BITS), np.zeros(1 << _BITS), -2.0, np.zeros((2, 2)), np.zeros(2), terms)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1].astype(int), y[:, 1:].astype(int)), valid[:, 1:])
    sums = [np.full(1 << _BITS, 1e-6), np.full(1 << _BITS, 1e-6), 1e-6, np.full((2, 2), 1e-6), np.full(2, 1e-6)]
    for turn in range(rounds):
        moves = np.zeros((2, 2))
        p = field.marginals(field.emissions(w, b, m), valid, moves)
        error = (y - p) * valid
        slopes = [np.bincount(w.ravel(), error.ravel(), 1 << _BITS) - decay * field.word,
                  np.bincount(b.ravel(), error.ravel(), 1 << _BITS) - decay * field.begin, error.sum(), seen - moves,
                  np.array([error[m & bit > 0].sum() for bit in (1, 2)]) - decay * field.marks]
        steps = []
        for i, slope in enumerate(slopes):
            sums[i] = sums[i] + slope * slope
            steps.append(rate * slope / np.sqrt(sums[i]))
        if 2 * turn >= rounds:
            field.word, field.begin = field.word + steps[0], field.begin + steps[1]
        field.bias, field.steps, field.marks = float(field.bias + steps[2]), field.steps + steps[3], field.marks + steps[4]
    field.word, field.begin = field.word.astype(np.float32), field.begin.astype(np.float32)
    return field


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityField:
    """A field for ``docs`` that ``labels`` call toxic (1) or clean (0).

    The terms that mark toxic documents come from a large bounded sample, the weights from a small one.
    """
    terms = learn_terms(docs, labels, label)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                word, begin, first, *_ = features(part.column("text"))
                columns = weight_rows(word), weight_rows(begin), *token_labels(word, begin, first, part.column("label").to_numpy() == 1, terms)
                rows = [[c[a:b].tobytes() for a, b in zip(first, first[1:])] for c in columns]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.binary()) for c in rows)],
                                                 ["doc_id", "word", "begin", "toxic", "marked"])

    found = (labelled_sample(docs, labels, label, per_class).withColumn("doc_id", F.col("doc_id").cast("long"))
             .mapInArrow(read, "doc_id long, word binary, begin binary, toxic binary, marked binary").toPandas().sort_values("doc_id", kind="stable"))
    word, begin, toxic, marked = (np.frombuffer(b"".join(found[c]), kind) for c, kind in
                                  (("word", np.int32), ("begin", np.int32), ("toxic", bool), ("marked", np.uint8)))
    first = np.concatenate([[0], np.cumsum(found.marked.map(len).to_numpy(np.int64))]).astype(np.int64)
    return fit_field(word, begin, first, toxic, marked, terms)


def tag_texts(column: pa.Array, field: ToxicityField) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """A text's score, the marginal of its most toxic token, and its toxic spans as character offsets.

    The most toxic token decides because small marginals would add up in long clean texts.
    """
    word, begin, first, starts, ends = features(column)
    score, spans = np.zeros(len(column)), [[] for _ in range(len(column))]
    if not len(word):
        return score, spans
    at, valid = chains(first)
    marked = (field.terms.support(word) > 0) + 2 * (field.terms.support(begin) > 0)
    p = field.marginals(field.emissions(weight_rows(word), weight_rows(begin), marked)[at], valid)
    flat = np.zeros(len(word))
    flat[at[valid]] = p[valid]
    text = np.repeat(np.arange(len(column)), np.diff(first))
    np.maximum.at(score, text, flat)
    bad = np.flatnonzero(flat > 0.5)
    if len(bad):
        data, offsets = utf8(column)
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        runs = np.flatnonzero((np.diff(bad, prepend=-9) > 1) | (np.diff(text[bad], prepend=-1) > 0))
        for a, b in zip(bad[runs], bad[np.append(runs[1:], len(bad)) - 1]):
            zero = chars[offsets[text[a]]]
            spans[text[a]].append((int(chars[starts[a]] - zero), int(chars[ends[b]] - zero)))
    return score, spans


def tag_documents(docs: DataFrame, field: ToxicityField) -> DataFrame:
    """``doc_id, score, spans`` of every row; a null or empty text scores 0 and has no spans."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                score, spans = tag_texts(part.column("text"), field)
                rows = [[{"start": a, "end": b} for a, b in s] for s in spans]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array(rows, kind)], ["doc_id", "score", "spans"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tag, f"doc_id long, score double, spans {SPANS}")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score and toxic spans of every document; a third of them is held out from learning."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    field = learn_toxicity(docs, labels.filter(~held_out(3, 1)))
    return (tag_documents(docs, field).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
            .select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted", "spans"))

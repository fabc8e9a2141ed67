"""Corpus operators on small tables built here; all texts are made up for the tests."""

import os
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barsmith.llm import huffman, language_id, near_duplicates, packing, quality_model, sharding, source_mixing, token_store, toxicity, vector_search
from barsmith.llm.components import connected_components
from barsmith.llm.line_cleaning import bad_line, clean_lines, cleaned_documents
from barsmith.llm.numbering import number_rows
from barsmith.llm.tokenizing import encoder

RNG = np.random.default_rng(3)
PLAIN = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
WORDS = ["stone", "river", "small", "green", "walks", "under", "light", "paper", "quiet", "house", "seven", "found"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label int, count long, id string"


def prose(n, rng=RNG, words=WORDS):
    return " ".join(f"{w}{rng.integers(90)}" for w in rng.choice(words, n)) + "."


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, blank, very long and repeated texts, repeated rows, and columns named like internal ones."""
    rows = [(1, prose(80), "en", "a"), (2, None, None, None), (3, "", "en", "a"), (4, " \n\t ", "en", "b"), (None, prose(60), "en", "b"),
            (5, prose(40_000), "en", "b"), (6, "x" * 200_000, "en", "a"), (7, "1 2 3 !!!", "de", None), (8, "Straße é 日本語\x00", "de", "a")]
    rows += [rows[0], (9, rows[0][1], "en", "a"), (None, None, None, None)]
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, 2, "z") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (5, 1, 0), (7, 0, 1), (7, 0, 1), (None, 1, 1), (99, None, None)], "doc_id long, quality int, toxic int")


def test_line_cleaning_counts_match_plain_python(spark, odd):
    texts = {r.doc_id: r.text for r in odd.collect() if r.doc_id}
    for r in clean_lines(odd).filter("doc_id is not null").collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)


def test_line_cleaning_drops_bad_lines_then_documents(spark):
    good = "\n".join(prose(15) for _ in range(6))
    junk = "\n".join("Home | News | " + " | ".join(WORDS) for _ in range(9))
    docs = spark.createDataFrame([(1, good + "\nHome | News | Sport | Contact\nRead more\n", "en", "a", 0), (2, prose(60) + "\n" + junk, "en", "a", 0)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = cleaned_documents(docs).collect()
    assert [(r.doc_id, r.text.strip(), r.n_chars == len(r.text)) for r in kept] == [(1, good, True)]


def test_line_rules_spare_clean_sentences(spark):
    clean = ["The new design in oak is lighter.", "She wrote a dialog in two parts.", "It costs $5 today.", "R&D grew.",
             "He had to sign in at the front desk before the meeting.", "Her newsletter went out to forty readers in the valley."]
    bad = ["Sign in", "Read more.", "Subscribe to our newsletter!", "© 2024 Example Company. All rights reserved.", "Home | News | Sport | Contact, Help"]
    lines = spark.createDataFrame([(x,) for x in clean + bad], "line string")
    assert {r.line for r in lines.filter(bad_line(F.col("line"))).collect()} == set(bad)


def test_long_lines_without_small_letters_are_quick(spark):
    line = "7 " * 250_000 + "A B" + " 7" * 250_000
    docs = spark.createDataFrame([(1, line), (2, line + " C")], "doc_id long, text string")
    start = time.perf_counter()
    assert {r.doc_id for r in docs.filter(bad_line(F.col("text"))).collect()} == {2}
    assert time.perf_counter() - start < 20                # trying every split of the line would take hours


def test_columns_named_like_working_ones_come_back(spark):
    row = (1, "\n".join(prose(15) for _ in range(6)), "en", "a", 0, "x", "y", "z", 7, "w")
    docs = spark.createDataFrame([row], "doc_id long, text string, lang string, source string, n_chars int, kept string, _lines string, _row string, mix_slot int, n_words string")
    assert [tuple(r)[5:] for r in cleaned_documents(docs).collect()] == [row[5:]]
    assert [tuple(r) for r in source_mixing.mixed_documents(docs).collect()] == [row]


def test_numbers_are_gapless_in_every_group(spark):
    rows = spark.createDataFrame([(None if i % 7 == 0 else i % 3, i // 2) for i in range(500)], "g long, x long")
    found = number_rows(rows, "g", ["x"], "n", parts=5).toPandas()
    for _, n in found.groupby("g", dropna=False).n:
        assert sorted(n) == list(range(len(n)))


def test_shards_follow_weights_and_only_move_into_a_new_one(spark):
    rows = spark.range(20_000)
    before = sharding.assign_shards(rows, ["id"], [1, 2, 1])
    both = sharding.assign_shards(before, ["id"], [1, 2, 1, 1], "grown").toPandas()
    assert ((both.shard == both.grown) | (both.grown == 3)).all()
    assert abs((both.shard == 1).mean() - 0.5) < 0.02 and abs((both.grown == 3).mean() - 0.2) < 0.02
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(["id"], [1, 0])


def assert_fair(weights, blocks, plan):
    """No source strays a whole block from its unrounded weight until the first source runs out, and every block runs once."""
    done, share = np.zeros(len(weights)), np.array(weights) / sum(weights)
    last, full = -1, True
    for i, k, release, deadline, slot in plan:
        assert release <= slot < deadline and k == done[i] and slot > last
        done[i] += 1
        if full:
            assert slot == last + 1 and np.abs(done - (slot + 1) * share).max() < 1 + 1e-9
        last, full = slot, full and (done < blocks).all()
    assert done.tolist() == list(blocks)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.floats(0.01, 100), st.integers(1, 400)), min_size=1, max_size=12))
def test_schedule_never_strays_a_block_from_the_weights(sources):
    weights, blocks = zip(*sources)
    assert_fair(weights, blocks, source_mixing.fair_schedule(weights, blocks))


def test_long_schedules_keep_to_unrounded_weights():
    rows = [2_000_000] + [200_000] * 20
    weights, blocks = [n ** 0.7 for n in rows], [n // 64 for n in rows]
    assert_fair(weights, blocks, source_mixing.fair_schedule(weights, blocks))


def test_mix_blocks_are_full(spark):
    rows = spark.range(1000).selectExpr("id AS doc_id", "IF(id % 5 = 0, 'a', 'b') AS source")
    sizes = source_mixing.mix_sources(rows, block_rows=16).groupBy("source", "mix_block", "mix_slot").count().collect()
    assert Counter((r["source"], r["count"]) for r in sizes) == {("a", 16): 12, ("a", 8): 1, ("b", 16): 50}


def test_mix_keeps_every_row_once(spark, odd):
    assert source_mixing.mix_sources(odd).count() == odd.count()
    assert Counter(source_mixing.mixed_documents(odd).collect()) == Counter(odd.collect())
    assert source_mixing.mix_sources(odd.limit(0)).count() == 0
    with pytest.raises(ValueError):
        source_mixing.mix_sources(odd, weights={"a": 1.0})


@settings(max_examples=80, deadline=None)
@given(st.lists(st.sampled_from(["word", " ", "\n", "  ", "it's", "é", "日本", "12", "%%", ".", " ", "<|endoftext|>", "\t"]), max_size=20))
def test_cached_encoding_equals_the_tokenizer(parts):
    text = "".join(parts)
    assert encoder().encode([text])[0] == encoder().whole(text) == np.array(PLAIN.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_long_texts_are_encoded_in_parts():
    cut = type(encoder())(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json", long_text=300)
    text = "  ".join(prose(30) for _ in range(20))
    for t in (text, text.replace("river", "<|endoftext|> ")):
        assert cut.encode([t])[0] == cut.whole(t)


def test_packing_places_every_token_once(spark, odd):
    found = packing.pack_documents(odd, end_id=0).toPandas()
    for _, bin_ in found.groupby("sequence_id"):
        bin_ = bin_.sort_values("offset")
        assert (bin_.offset == bin_.length.cumsum() - bin_.length).all() and bin_.length.sum() <= packing.CAPACITY
    texts = {r.doc_id: r.text for r in odd.collect()}
    for doc_id in (2, 3, 5, 6, 8):
        pieces = found[found.doc_id == doc_id].sort_values("start")
        assert b"".join(pieces.ids) == encoder().encode([texts[doc_id]])[0] + bytes(4)
    assert packing.pack_documents(odd.limit(0)).count() == 0


def test_packing_follows_the_written_order(spark, tmp_path):
    """Later files are larger, and Spark reads the largest first."""
    sizes, start = [3, 40, 400], 0
    for i, n in enumerate(sizes):
        rows = [(start + j, prose(200)) for j in range(n)]
        pq.write_table(pa.table(dict(zip(["doc_id", "text"], map(list, zip(*rows))))), tmp_path / f"part-{i:05d}-x.parquet")
        start += n
    found = corpus_pipeline.pack(spark, spark.read.parquet(str(tmp_path)), "").toPandas()
    found["task"] = found.sequence_id // 2 ** 33
    spans = found.groupby("task").doc_id.agg(["min", "max"])
    assert found.doc_id.nunique() == sum(sizes) and (spans["min"].to_numpy()[1:] > spans["max"].to_numpy()[:-1]).all()
    assert all(group.doc_id.is_monotonic_increasing for _, group in found.groupby("task"))


def test_harmonic_cuts_waste_little():
    lengths = RNG.integers(1, 5000, 2000)
    cuts = [packing.cut_lengths(int(n)) for n in lengths]
    assert [sum(x for x, _ in c) for c in cuts] == lengths.tolist()
    assert lengths.sum() / sum(packing.CAPACITY / k for c in cuts for _, k in c) > 0.99


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 300), max_size=900), st.integers(9, 20))
def test_huffman_round_trip(ids, bits):
    ids = np.array(ids, np.int64)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=1) ** 3, bits)
    assert lengths.max(initial=0) <= bits and (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
    payload, checkpoints = huffman.pack(ids, huffman.canonical_codes(lengths), lengths)
    if len(ids):
        assert (huffman.Decoder(lengths).unpack([payload, payload], [checkpoints] * 2, [len(ids)] * 2)[1] == ids).all()


def test_token_store_round_trip(spark, odd, tmp_path):
    token_store.write_token_store(odd, str(tmp_path / "store"), end_id=2)
    found = token_store.read_token_store(spark, str(tmp_path / "store")).toPandas().sort_values("start")
    assert (found.start == found.n_tokens.cumsum() - found.n_tokens).all() and len(found) == odd.count()
    assert found.doc_id.dropna().is_monotonic_increasing
    texts = {r.doc_id: r.text for r in odd.collect() if r.doc_id}
    for r in found[found.doc_id.notna()].itertuples():
        assert r.ids == encoder().encode([texts[r.doc_id]])[0] + (2).to_bytes(4, "little")
    token_store.write_token_store(odd.limit(0), str(tmp_path / "empty"), end_id=2)
    assert token_store.read_token_store(spark, str(tmp_path / "empty")).count() == 0


def test_signatures_estimate_weighted_jaccard():
    """Few words make shingles repeat; errors are averaged over several vocabularies, as all pairs of one share its hashes."""
    rng, means, spread = np.random.default_rng(19), [], []
    for n in range(8):
        words = [f"{w}{n}" for w in WORDS[:3]]
        texts = [" ".join(rng.choice(words, 70)) for _ in range(25)]
        texts += [t.replace(words[1], words[0], 2) for t in texts]
        values, _ = near_duplicates.signatures(pa.array(texts))
        bags = [Counter(tuple(t.split()[i:i + 5]) for i in range(66)) for t in texts]
        errors = [(values[i] == values[j]).mean() - sum((bags[i] & bags[j]).values()) / sum((bags[i] | bags[j]).values())
                  for i in range(50) for j in range(i)]
        means.append(np.mean(errors))
        spread.append(np.std(errors))
    assert abs(np.mean(means)) < 0.005 and max(spread) < 0.04


def test_near_duplicates_equal_brute_force(spark):
    texts = [prose(120) for _ in range(12)]
    for t in texts[:6]:                                    # copies that lie one to nine changed words apart
        words = t.split()
        for n in range(1, 10):
            texts.append(" ".join(w if i % 13 or i // 13 >= n else "changed" for i, w in enumerate(words)))
    texts += [texts[0], "", "", "one two", "one  two", "one two three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bags = [Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := t.split()) else Counter({t: 1}) for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(bags):
            for j in range(i):
                if sum((a & bags[j]).values()) >= 0.8 * sum((a | bags[j]).values()):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    assert dict(near_duplicates.near_duplicate_classes(docs).collect()) == dict(enumerate(parent))


def test_near_duplicates_of_odd_rows(spark, odd):
    found = near_duplicates.near_duplicate_classes(odd).collect()
    assert len(found) == odd.count() and {r.class_id for r in found if r.doc_id == 9} == {1}
    kept = near_duplicates.without_near_duplicates(odd).toPandas()
    assert 9 not in set(kept.doc_id) and {1, 5, 6, 7, 8} <= set(kept.doc_id) and list(kept.columns) == odd.columns
    assert not kept.doc_id.dropna().duplicated().any()     # a repeated row stays once
    assert near_duplicates.near_duplicate_classes(odd.limit(0)).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 60), (80, 80)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50, 70: 50}


def test_languages(spark, odd):
    other = ["weiter", "schnee", "zwischen", "licht", "fenster"]
    rows = [(i, " ".join(RNG.choice(WORDS if i % 2 else other, 30)), "en" if i % 2 else "de") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language_id.learn_filters(docs.filter("doc_id < 100"))
    found = language_id.identify_languages(docs, filters).toPandas()
    assert (found.lang_pred == [r[2] for r in rows]).all() and found.score.between(0, 1).all()
    strange = {r.doc_id: r for r in language_id.identify_languages(odd, filters).collect()}
    assert {i for i, r in strange.items() if i and r.lang_pred == "und"} == {2, 3, 4, 7}
    nothing = language_id.learn_filters(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_quality_on_held_out_texts(spark, odd, labels):
    rows = [(i, prose(40) if i % 3 else " ".join(w + "%%%" for w in RNG.choice(WORDS, 40))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    vectors = quality_model.learn_word_vectors(docs)
    found = quality_model.score_quality(docs, vectors, quality_model.fit_quality(docs, known, vectors)).toPandas()
    assert ((found.score > 0.5) == (found.doc_id % 3 > 0))[200:].mean() > 0.98
    vectors = quality_model.learn_word_vectors(odd)
    for some in (labels, labels.limit(0)):
        scores = quality_model.score_quality(odd, vectors, quality_model.fit_quality(odd, some, vectors)).toPandas().score
        assert len(scores) == odd.count() and scores.between(0, 1).all()
    assert quality_model.good_documents(odd, labels.limit(0)).columns == odd.columns


def test_quality_scores_keep_the_class_shares_of_all_labels(spark):
    docs = spark.createDataFrame([(i, prose(20), int(i % 10 > 0)) for i in range(1500)], "doc_id long, text string, quality int")
    vectors = quality_model.learn_word_vectors(docs)
    scores = quality_model.score_quality(docs, vectors, quality_model.fit_quality(docs, docs, vectors, per_class=140)).toPandas().score
    assert abs(scores.mean() - 0.9) < 0.08                 # the sample has as many poor texts as good ones


def test_toxic_spans_on_held_out_texts(spark, odd, labels):
    bad = ["grobnik", "Grobnika", "vurlat"]                # invented insults
    rows = []
    for i in range(400):
        words = prose(60).split()
        if i % 4 == 0:
            words[i % 50 + 2] = bad[i // 4 % 3]
        rows.append((i, "é " + " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    for r in toxicity.tag_documents(docs, toxicity.learn_toxicity(docs, known)).collect():
        assert (r.score >= 0.7) == (r.doc_id % 4 == 0), r
        assert [rows[r.doc_id][1][s.start:s.end] for s in r.spans] == ([bad[r.doc_id // 4 % 3]] if r.doc_id % 4 == 0 else [])
    for some in (labels, labels.limit(0)):
        assert toxicity.tag_documents(odd, toxicity.learn_toxicity(odd, some)).filter("score between 0 and 1").count() == odd.count()


def test_rare_toxic_words_are_learned_from_all_labels(spark):
    """Most toxic texts share one invented insult; "vurlat" is in 1 of 40 and in no text that the weights are fitted on."""
    rows = []
    for i in range(4000):
        words = prose(12).split()
        if i % 4 == 0:
            words[5] = "vurlat" if i % 160 == 0 else "grobnik"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    field = toxicity.learn_toxicity(docs, docs, per_class=30)
    for r in toxicity.tag_documents(docs, field).collect():
        assert (r.score >= toxicity.THRESHOLD) == (r.doc_id % 4 == 0), (r, rows[r.doc_id])


def test_search_equals_brute_force(spark, monkeypatch):
    vectors = RNG.integers(-200, 200, (700, 12)) * RNG.choice([1, 1, 3], (700, 1))
    vectors[100:140] = vectors[100]                        # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    for name, size in (("CELL_VECTORS", 200), ("CELL_QUERIES", 5), ("BUCKET", 16)):
        monkeypatch.setattr(vector_search, name, size)
    table = spark.createDataFrame([*rows, (None, [1]), (9999, None)], "id long, vector array<long>")
    found = vector_search.top_inner_products(table, table.filter("id % 20 = 0"), 5).collect()
    expected = set()
    for q in range(0, 700, 20):
        score = vectors @ vectors[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-score[i], i))[:5]
        expected |= {(q, r, i, int(score[i])) for r, i in enumerate(best, 1)}
    assert set(map(tuple, found)) == expected
    assert vector_search.top_inner_products(table.limit(0), table.limit(0), 5).count() == 0


def test_vectors_with_missing_or_infinite_numbers_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, [None, 1.0]), (3, [float("nan")]), (4, [float("inf")]), (5, None), (6, [])]
    table = spark.createDataFrame(rows, "i long, v array<double>")
    assert [r.i for r in table.filter(vector_search.whole_vector(table.v)).collect()] == [1, 6]

"""Importance resampling compared with a plain version of every step; all texts are made up."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.llm import target_resampling


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from("aBé 9_-\n日"), max_size=150)), max_size=5))
def test_buckets_equal_plain_crc(texts):
    buckets, text, count = target_resampling.feature_buckets(pa.array(texts, pa.string()))
    for i, t in enumerate(texts):
        assert (count[i], sorted(buckets[text == i])) == (features(t)[0], sorted(features(t)[1]))


def test_drawn_documents_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    words = ["Stone", "river", "small", "green", "übrig", "7"]
    rows = [(i, " ".join(rng.choice(words, int(rng.integers(10, 60)))), 1, "x") for i in range(300)]
    rows += [(300, None, 1, "x"), (301, "", 1, "x"), (302, "y" * 100_000 + " z" * 30, 1, "x"), (None, "green " * 40, 1, "x"), (7, rows[7][1], 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score int, _place string")
    target = spark.createDataFrame([("Green river. " * 20,), (None,)], "text string")
    found = target_resampling.draw_like_target(docs, target, percent=10)
    s, t = Counter(b for r in rows for b in features(r[1])[1]), Counter(features("Green river. " * 20)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    expected = []
    for i, text, *_ in rows:
        n, buckets = features(text)
        h = int(sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        expected.append([n >= 20, i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r in expected if r[0]), key=lambda r: (-r[4], -1 if r[1] is None else r[1]))
    for rank, r in enumerate(able[:len(able) // 10], 1):
        r[5] = rank
    assert Counter(map(tuple, found.collect())) == Counter(tuple(r[1:]) for r in expected)
    assert target_resampling.draw_like_target(docs.limit(0), target.limit(0)).count() == 0

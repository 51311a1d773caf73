"""Importance resampling against plain Python on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from fleetlens.llm.importance import feature_buckets, importance_sample


def _features(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain(rows, target, share=(5, 100), min_words=20):
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(_features(text)[1])
    for text in target:
        wanted.update(_features(text)[1])
    own, all_wanted = sum(corpus.values()), sum(wanted.values())
    scored = []
    for doc_id, text in rows:
        n_words, buckets = _features(text)
        gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (own + 10000) / ((corpus[b] + 1) * (all_wanted + 10000))))
        weight = sum(map(gain, buckets))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((n_words, -score, doc_id, len(buckets), weight))
    able = sorted(s[1:3] for s in scored if s[0] >= min_words)
    drawn = {s: i + 1 for i, s in enumerate(able[: share[0] * len(able) // share[1]])}
    return sorted((d, f, w, -s, drawn.get((s, d)) if n >= min_words else None) for n, s, d, f, w in scored)


@pytest.mark.parametrize("share", [(5, 100), (1, 2), (1, 1), (0, 1)])
def test_equals_sorting_everything(spark, share):
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma", "naïve", "東京", "x9", "delta", "w" * 70, "Ünder"]
    rows = [(i, rng.choice([" ", ", ", "\n-"]).join(rng.choices(words, k=rng.randrange(45)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "!?"), (403, "one two"), (404, "alpha " * 30_000)]
    target = ["alpha Beta gamma " * 5, None, "naïve x9"]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    found = importance_sample(docs, spark.createDataFrame([(t,) for t in target], "text string"), share=share)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, target, share)


def test_repeated_and_missing_ids_are_drawn_one_by_one(spark):
    text = "some words " * 10
    rows = [(1, text), (1, text), (None, text), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = importance_sample(docs, docs, share=(3, 4)).collect()
    assert len(found) == 4 and sorted(r["rank"] or 0 for r in found) == [0, 1, 2, 3]


def test_checksums_of_runs():
    words = [b"a", b"bc", "é".encode(), b"x" * 64, b"0"]
    runs = [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    assert feature_buckets(words).tolist() == [zlib.crc32(r) % 10000 for r in runs]

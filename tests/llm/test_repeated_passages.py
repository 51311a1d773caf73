"""Repeated passages against plain Python on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from fleetlens.llm.repeated_passages import WINDOW, repeated_passage_digests, without_repeated_passages, word_hashes


def plain(rows):
    """(id, words, words removed, text left) per row: every window looked up in a dictionary."""
    listed = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, words in listed:
        for at in range(len(words) - WINDOW + 1):
            key = tuple(words[at : at + WINDOW])
            first[key] = min(first.get(key, float("inf")), float("inf") if i is None else i)
    out = []
    for i, words in listed:
        gone = set()
        for at in range(len(words) - WINDOW + 1):
            if first[tuple(words[at : at + WINDOW])] < (float("inf") if i is None else i):
                gone.update(range(at, at + WINDOW))
        out.append((i, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return out


def _made_up_rows():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)] + ["é", "ß x", "𝒳"]
    passages = [[rng.choice(words) for _ in range(rng.choice([12, 13, 14, 20, 60]))] for _ in range(8)]
    rows = []
    for i in range(120):
        parts = []
        for _ in range(rng.randrange(4)):
            parts += [rng.choice(words) for _ in range(rng.randrange(15))] + rng.choice(passages)[rng.randrange(3) :]
        rows.append((i * 3 % 127, rng.choice([" ", "\n", " \t "]).join(parts)))
    long = "a b c d e f g h i j k l m n o p q r s t u v w x y z".split()
    rows += [(200, None), (201, ""), (202, " \n "), (203, "one " * 50), (204, "one " * 13), (205, "one " * 12)]
    rows += [(206, " ".join(long)), (206, " ".join(long)), (206, " ".join(long[3:] + long)), (None, " ".join(long)), (None, " ".join(long[::-1]))]
    return rows + [(207, " ".join(long[::-1])), (None, None), (208, "x" * 100_000 + " " + " ".join(long))]


def test_equals_every_window_looked_up(spark):
    rows = _made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    found = [(r["doc_id"], r["n_words"], r["n_removed"], bytes(r["kept"]).decode()) for r in without_repeated_passages(docs).collect()]
    assert sorted(found, key=str) == sorted(plain(rows), key=str)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "a  b"), (2, None)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["kept_sha256"] for r in repeated_passage_digests(docs).collect()}
    assert found == {1: hashlib.sha256(b"a b").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


@pytest.mark.parametrize("texts", [["ab c", "d"], ["", "x", ""], ["ab", "ab", " ab "], [" "], ["é ß", "\x0b\x0cq"]])
def test_equal_words_have_equal_hashes(texts):
    raw = [t.encode() for t in texts]
    hashes, sizes = word_hashes(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    words = [w for t in raw for w in t.split()]
    assert sizes.tolist() == [len(t.split()) for t in raw] and len(hashes) == len(words)
    assert all((hashes[i] == hashes[j]) == (words[i] == words[j]) for i in range(len(words)) for j in range(len(words)))

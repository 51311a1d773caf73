"""Exact and near duplicates against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.exact_dedup import MAX_CHUNK, MIN_CHUNK, chunk_candidates, chunk_ends, exact_duplicates
from fleetlens.llm.simhash import anchor_rows, close_pairs, fingerprint_links, near_duplicates, simhash, spanning_links


def _groups(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def test_chunks_follow_content():
    data = np.random.default_rng(1).integers(97, 123, 200_000, dtype=np.uint8)
    ends = chunk_ends(0, len(data), chunk_candidates(data))
    sizes = np.diff([0, *ends])
    assert ends[-1] == len(data) and sizes.max() <= MAX_CHUNK and sizes[:-1].min() >= MIN_CHUNK
    moved = np.concatenate([np.full(100, 65, np.uint8), data])
    again = {e - 100 for e in chunk_ends(0, len(moved), chunk_candidates(moved))}
    assert len(again & set(ends)) > len(ends) / 2  # cuts come back after an insertion


def test_exact_duplicates(spark):
    rng = random.Random(2)
    long = "".join(rng.choices("abcdef ", k=50_000))
    texts = [long, long[:-1] + "!", "!" + long[1:], "a", "A", "a ", ""]
    rows = [(i, rng.choice(texts)) for i in range(200)]
    found = {r["doc_id"]: r for r in exact_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for i, text in rows:
        same = [j for j, t in rows if t == text]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))


def test_simhash_counts_bits(spark):
    text = "The the\tquick BROWN fox É jumps  over the quick brown fox é jumps"
    words = [w for w in text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split()]
    shingles = [(" ".join(words[i : i + 4]),) for i in range(len(words) - 3)]
    hashes = [r[0] & (2**64 - 1) for r in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text.encode(), 4) == expected
    assert simhash(b" \n", 4) == 0


def test_anchors_lose_no_close_pair():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 400, dtype=np.uint64)
    for bits in (1, 2, 3, 4, 5):
        flipped = prints[:60].copy()
        for row in range(len(flipped)):
            for b in rng.choice(64, bits, replace=False):
                flipped[row] ^= np.uint64(1) << np.uint64(b)
        prints = np.concatenate([prints, flipped])
    prints = np.unique(prints)
    keys, rows, residents = anchor_rows(prints, 4)
    assert residents.sum() == 3 * len(prints)
    order = np.argsort(keys, kind="stable")
    a, b = close_pairs(keys[order], rows[order], residents[order], 4)
    near = [(x, y) for i, x in enumerate(prints) for y in prints[i + 1 :][np.bitwise_count(prints[i + 1 :] ^ x) <= 4]]
    assert near and _groups(prints.tolist(), near) == _groups(prints.tolist(), list(zip(a.tolist(), b.tolist())))


def test_crowded_anchors_are_shared_out(spark):
    rng = np.random.default_rng(6)
    few = [sum(1 << int(b) for b in rng.choice(60, 4, replace=False)) for _ in range(500)]  # all near zero
    far = [int(x) for x in rng.integers(0, 2**62, 200)]
    prints = sorted({*few, *far})
    distinct = spark.createDataFrame([(x,) for x in prints], "bits bigint").repartition(4)
    near = [(x, y) for i, x in enumerate(prints) for y in prints[i + 1 :] if (x ^ y).bit_count() <= 4]
    expected = _groups(prints, near)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)  # anchors reach over several batches
    try:
        for at_once in (7, 1 << 17):
            links = [(r["a"], r["b"]) for r in fingerprint_links(distinct, 4, at_once).collect()]
            assert near and _groups(prints, links) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_spanning_links_join_a_chain():
    a, b = spanning_links(np.arange(999, dtype=np.uint64), np.arange(1, 1000, dtype=np.uint64))
    assert len(a) == 999 and set(b.tolist()) == {0}


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    links += [(500, i) for i in range(501, 560)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    expected = _groups({n for link in links for n in link}, links)
    assert found == {n: least for n, least in expected.items() if n != least}


def test_near_duplicates(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(60):
        text = rng.choices(words, k=400)
        rows.append((3 * i, " ".join(text)))
        rows.append((3 * i + 1, " ".join(text[:-1])))
        rows.append((3 * i + 2, " ".join(text[: 200 + i])))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    prints = {i: simhash(t.encode(), 4) for i, t in rows}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = _groups(prints, links)
    assert len(links) > 20
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in found} == {i: (prints[i], expected[i]) for i in prints}
    assert sorted(r["doc_id"] for r in found if r["kept"]) == sorted(set(expected.values()))

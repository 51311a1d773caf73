"""Personal data, secrets and licences against plain Python. All personal data and secrets here are made up."""

import base64
import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.llm.fingerprints import changed_paragraphs, document_fingerprints, likeness, paragraph_keys
from fleetlens.llm.licenses import NOTICES, NoticeIndex, phrase_places, scan_licenses, text_words, words_in_order
from fleetlens.llm.personal_data import find_personal_data, running_totals
from fleetlens.llm.secrets import find_in_text, is_key


def _luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and _luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
}


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(1)
    parts = ["a@b.co", "_x@y.z.w", "@", ".", "1.2.3.4", "256.1.1.1", "007.0.0.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (415) 555-0100", "+", " ", "é", "𝒳", "-", "12", "%", "\n", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(800)] + ["a@b.co " * 700]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in found:
        text = texts[row["doc_id"]]
        got = [(f["kind"], f["start"], f["end"]) for f in row["findings"] if f["kind"] in PERSONAL]
        assert got == [(k, *m.span()) for k, (p, ok) in PERSONAL.items() for m in re.finditer(p, text) if ok(m[0])], text


def test_personal_data_checksums_and_context(spark):
    rows = [(0, "IBAN GB82 WEST 1234 5698 7654 32."), (1, "IBAN GB82 WEST 1234 5698 7654 33."), (2, "card 378282246310005"), (3, "no. 378282246310005")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r["doc_id"]: [f["kind"] for f in r["findings"]] for r in found} == {0: ["iban"], 1: [], 2: ["short_card"], 3: []}


def test_context_is_the_text_on_both_sides(spark):
    rng = random.Random(11)
    parts = ["378282246310005", "371449635398431", "card", "12", "12/27", "no.", "𝒳 é", "x" * 15, "\n", "7" * 45]
    texts = ["cards: 378282246310005, 371449635398431", "card exp. 12/27, no. 378282246310005", "378282246310005 is my card"]
    texts += ["; ".join(rng.choices(parts, k=rng.randrange(1, 20))) for _ in range(400)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in found:
        text = texts[row["doc_id"]]
        cards = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if len(m[0]) == 15 and _luhn(m[0])]
        expected = [(a, b) for a, b in cards if "card" in text[max(0, a - 40) : a] or "card" in text[b : b + 40]]
        assert [(f["start"], f["end"]) for f in row["findings"] if f["kind"] == "short_card"] == expected, text


def test_accounts_end_at_the_length_of_their_country(spark):
    accounts = ["ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "BE68 5390 0754 7034"]
    rows = [(i, f"to {a}{after}") for i, (a, after) in enumerate((a, after) for a in accounts for after in ("", " EUR", " 12", f" {accounts[0]}"))]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    for row in found:
        text = rows[row["doc_id"]][1]
        expected = [accounts[row["doc_id"] // 4]] + [accounts[0]] * (row["doc_id"] % 4 == 3)
        assert [text[f["start"] : f["end"]] for f in row["findings"] if f["kind"] == "iban"] == expected, text


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 1000])
def test_running_totals(spark, size):
    steps = spark.range(1).selectExpr(f"transform(slice(sequence(0, {size}), 2, {size}), x -> int(x)) as steps")
    assert steps.select(running_totals(steps["steps"])).first()[0] == [i * (i + 1) // 2 for i in range(1, size + 1)]


def _field(tag, body):
    size = len(body).to_bytes(2, "big")
    return bytes([tag, 0x82]) + size + body


def test_secrets_need_structure():
    key = _field(0x30, _field(0x02, b"\0") + _field(0x30, _field(0x06, b"*\x86H")) + _field(0x04, b"made up for the test"))
    assert is_key(key) and not is_key(key[:-1]) and not is_key(key + b"\0")
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'none'})}.{part({'sub': 'nobody'})}.abc"
    unsigned = f"{part({'sub': 'nobody'})}.{part({'sub': 'nobody'})}.abc"
    ssh = b"".join(len(x).to_bytes(4, "big") + x for x in (b"ssh-test", b"made up " * 4))
    kinds = lambda text: [f.kind for f in find_in_text(text)]
    assert kinds(f"see {token} there") == ["signed_token"]
    assert kinds(f"see {unsigned} there") == []
    assert kinds(base64.b64encode(key).decode()) == ["key"] and kinds(key.hex()) == ["hex", "key"]
    assert kinds(base64.b64encode(ssh).decode()) == ["key"]
    assert kinds("PassWord = 'abcdef' paſſwd=abcdefg token: abc AKIA" + "A" * 16) == ["assign", "access"]


def test_keys_end_where_their_lengths_say():
    prefixed = lambda *parts: b"".join(len(x).to_bytes(4, "big") + x for x in parts)
    plain = lambda data: base64.b64encode(data).decode()
    wrapped = lambda data: "\n".join(re.findall(".{1,70}", plain(data)))
    spans = lambda text: [text[f.start : f.end] for f in find_in_text(text) if f.kind == "key"]
    # All keys are made up for the test: right in form, with filler for the secret numbers.
    short = bytes.fromhex("302e020100300506032b657004220420") + b"made up for the test, 32 letters"
    public = [prefixed(b"ssh-ed25519", (b"made up %d " % i * 4)[:32]) for i in range(3)]
    assert len(short) == 48 and spans(f"{plain(short)}\nSome text follows") == [plain(short)]
    assert spans("\n".join(f"ssh-ed25519 {plain(k)}" for k in public)) == [plain(k) for k in public]
    assert spans("\n".join(map(plain, public)) + "\nword") == [plain(k) for k in public]
    for cipher, tag in ((b"none", b""), (b"aes256-ctr", b""), (b"aes256-gcm@openssh.com", b"t" * 16)):
        for size in (136, 137, 138):
            parts = prefixed(cipher, b"none", b""), (1).to_bytes(4, "big"), prefixed(public[0], b"x" * size)
            private = b"openssh-key-v1\0" + b"".join(parts) + tag
            assert is_key(private) and not is_key(private[:-1])
            text = f"-----BEGIN OPENSSH PRIVATE KEY-----\n{wrapped(private)}\n-----END OPENSSH PRIVATE KEY-----"
            assert spans(text) == [wrapped(private)] and spans(text.replace("\n", "\r\n")) == [wrapped(private).replace("\n", "\r\n")]
    assert spans("\n".join(["A" * 76] * 2000)) == []


def test_keys_in_configuration_files():
    # The keys are made up for the test: right in form, with filler for the secret numbers.
    rng = random.Random(14)
    spans = lambda text: [text[f.start : f.end] for f in find_in_text(text) if f.kind == "key"]
    for size in range(60, 400, 7):
        key = _field(0x30, _field(0x02, b"\0") + _field(0x30, _field(0x06, b"*\x86H")) + _field(0x04, rng.randbytes(size)))
        lines = re.findall(".{1,64}", base64.b64encode(key).decode())
        for between in (r"\n", r"\r\n", r"\\n", "\n    ", "\r\n\t"):
            body = between.join(lines)
            assert spans(f"x: -----BEGIN PRIVATE KEY-----{between}{body}{between}-----END PRIVATE KEY-----{between}") == [body]
            assert spans(f"{between}{body.rstrip('=')}{between}more text") == [body.rstrip("=")]
        assert spans(f"{key.hex().upper()} {key.hex()} F{key.hex()}") == [key.hex().upper(), key.hex(), key.hex()]


def test_base_secrets_equal_plain_patterns():
    rng = random.Random(15)
    # Made up for the test, like all secrets here.
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "=", ":", " ", "'", '"', "abc", "xyz123", "AKIA", "A1B2C3D4E5F6G7H8",
             "0123456789abcdef", "DEADBEEF", "\\n", "\n", "é", "ſ", "K", "𝒳", "-", "."]
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    base = {"assign": (assign, lambda m: len(m[2]) >= 6), "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    counts = Counter()
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 40)))
        expected = [(m.start(), i, m.end()) for i, (p, ok) in enumerate(base.values()) for m in re.finditer(p, text) if ok(m)]
        assert [(f.start, list(base).index(f.kind), f.end) for f in find_in_text(text) if f.kind in base] == sorted(expected), text
        counts.update(i for _, i, _ in expected)
    assert min(counts[i] for i in range(3)) > 50


def test_phrases():
    words = text_words("CC BY cc-by; All rights. Reserved É x".encode())
    assert b" ".join(words).decode() == "cc by cc by all rights reserved É x"
    assert phrase_places(words, {"cc by": "cc-by", "all rights reserved": "reserved"}) == [(0, "cc-by"), (2, "cc-by"), (4, "reserved")]


def test_notice_filters_lose_no_match():
    rng = random.Random(6)
    index = NoticeIndex(NOTICES, {b"the": 9, b"license": 3, b"of": 7}, 0.8)
    vocabulary = list(index.rank) + [b"other"]
    sets = {label: set(text_words(text.encode())) for label, text in NOTICES.items()}
    matched = 0
    for _ in range(3000):
        own = list(rng.choice(list(sets.values())))
        block = [w for w in own if rng.random() < 0.85] + rng.choices(vocabulary, k=rng.randrange(9))
        expected = {k: len(s.intersection(block)) / len(s) for k, s in sets.items() if len(s.intersection(block)) >= 0.8 * len(s)}
        assert index.matches(block) == expected
        matched += len(expected)
    assert matched > 1000


def test_words_in_order():
    rng = random.Random(16)

    def longest(a, b):
        if not a or not b:
            return 0
        return 1 + longest(a[1:], b[1:]) if a[0] == b[0] else max(longest(a[1:], b), longest(a, b[1:]))

    for _ in range(200):
        a, b = (rng.choices([b"a", b"b", b"c"], k=rng.randrange(8)) for _ in range(2))
        assert words_in_order(a, b) == longest(a, b)


def test_licences_are_told_apart(spark):
    filler = "some other words that say nothing of the kind " * 20
    texts = [f"{filler}{notice}. {filler}" for notice in NOTICES.values()]
    texts += [
        "Version 0 of the plugin, unlike 2 others, is not from Apache; a license it is licensed under comes later",
        "# SPDX-License-Identifier: Apache-2.0\nimport os",
        "// spdx-license-identifier: MIT",
        "SPDX-License-Identifier:",
        NOTICES["gpl"] + " A lesser program is not meant",
        "",
        None,
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    labels = [[n["label"] for n in r["notices"]] for r in sorted(found)]
    assert labels == [[label] for label in NOTICES] + [[], ["apache"], ["mit"], [], ["gpl"], [], []]


def test_likeness_counts_repeated_paragraphs(spark):
    rng = random.Random(4)
    pairs = [("".join(rng.choices(["a\n", "b\n", "c\n", "d d\n"], k=rng.randrange(9))), "a\n" * rng.randrange(1, 9) + "d d\n") for _ in range(60)]
    pairs += [("x\n" * 5000, "x\n" * 3000), ("", "")]
    prints = [
        {r["doc_id"]: r["fingerprint"] for r in document_fingerprints(spark.createDataFrame(list(enumerate(side)), "doc_id int, text string")).collect()}
        for side in zip(*pairs)
    ]
    rows = spark.createDataFrame([(i, prints[0][i], prints[1][i]) for i in prints[0]], "i int, a string, b string")
    for i, found in rows.select("i", likeness(paragraph_keys(rows["a"]), paragraph_keys(rows["b"]))).collect():
        a, b = (Counter(text.splitlines()) for text in pairs[i])
        both = a.total() + b.total()
        assert found == pytest.approx(2 * (a & b).total() / both if both else 1.0)


def _compared(spark, pairs):
    """Likeness and changed places of every pair of texts."""
    rows = [(2 * i + side, text) for i, pair in enumerate(pairs) for side, text in enumerate(pair)]
    prints = document_fingerprints(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    found = {r["doc_id"]: r["fingerprint"] for r in prints}
    both = spark.createDataFrame([(i, found[2 * i], found[2 * i + 1]) for i in range(len(pairs))], "i int, a string, b string")
    near = likeness(paragraph_keys(F.col("a")), paragraph_keys(F.col("b"))).alias("near")
    compared = changed_paragraphs(both, "a", "b").select("i", near, "changed", F.expr("a = b").alias("same")).collect()
    return [(r["near"], [tuple(c) for c in r["changed"]], r["same"]) for r in sorted(compared)]


def test_fingerprints_locate_edits(spark):
    lines = [f"line {i} of the text" for i in range(70)]
    text, word = "\n".join(lines), "\n".join([*lines[:20], "line 20 was edited", *lines[21:]])
    found = _compared(spark, [(word, text), (f"new\n{text}", text), (text, f"new\n{text}"), (text, text), ("", text), ("", "")])
    places = [[tuple(p) for p in changed] for _, changed, _ in found]
    assert [len({section for section, _ in p}) for p in places[:2]] == [1, 1] and places[2:] == [[]] * 4
    assert places[0][0][0] == 1 and places[1] == [(0, 0)]
    assert [same for *_, same in found] == [False, False, False, True, False, True]
    assert found[0][0] > 0.9 and found[1][0] > 0.9


def test_an_insertion_moves_no_other_cut_of_a_long_line(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(1, 9))) for _ in range(900)]
    line = " ".join(rng.choices(words, k=3000))
    kanji = "".join(rng.choices("一二三四五六七八九十、。", k=3000))
    pairs = [(f"x{line}", line), (f"{line[:5000]}x{line[5000:]}", line), (f"一{kanji}", kanji)]
    for near, changed, _ in _compared(spark, pairs):
        assert near > 0.98 and 1 <= len(changed) <= 2


def test_changed_paragraphs_equal_a_count_of_lines(spark):
    rng = random.Random(13)
    parts = ["a\n", "b\n", "c\n", "d d\n", "\n"]
    text = lambda: "".join(rng.choices(parts, k=rng.randrange(60)))
    pairs = [(text(), text()) for _ in range(80)]
    for (a, b), (_, changed, _) in zip(pairs, _compared(spark, pairs)):
        pieces, others = (re.findall(r"\n+|[^\n]+\n", t) for t in (a, b))
        more = Counter(pieces) - Counter(others)  # sections that both have are left out on both sides alike
        assert len(changed) == more.total() and len(set(changed)) == len(changed), (a, b)

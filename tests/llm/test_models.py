"""Languages, mixing and tokenizers: held-out accuracy, met targets and equality with the library."""

import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from fleetlens.llm.jobs import tokenizer_path
from fleetlens.llm.language import fit_language_model, identify_language
from fleetlens.llm.mixing import mixing_rates
from fleetlens.llm.pieces import PieceCodec
from fleetlens.llm.token_counts import TokenCounter

TEXTS = ["", " ", "  two  spaces ", "a\nb\tc", "ﬁ ① ½ Å", "▁marked ▁", "𝒳 y\0z", "<s> </s> <0x0A> <unk>", "x" * 3000, " " * 200]


def _proto():
    proto = sentencepiece_model_pb2.ModelProto()
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        proto.ParseFromString(file.read())
    return proto


def _random_texts(seed, count):
    rng = random.Random(seed)
    pick = lambda: chr(rng.choice([32, 32, rng.randrange(33, 127), rng.randrange(0xA0, 0x3000), rng.randrange(0xF900, 0xFFFE)]))
    return ["".join(pick() for _ in range(rng.randrange(60))) for _ in range(count)]


@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc"])
def test_encoding_equals_the_library(rules):
    proto = _proto()
    if rules != "identity":
        normalizer = sentencepiece_model_pb2.ModelProto()
        normalizer.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_model_proto())
        proto.normalizer_spec.CopyFrom(normalizer.normalizer_spec)
    model = proto.SerializeToString()
    codec, library = PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in TEXTS + _random_texts(1, 400):
        ids, starts = codec.encode(text)
        assert ids == library.encode(text) and len(starts) == len(ids) + 1
        assert (np.diff(starts) >= 0).all()
        if rules == "identity":
            assert starts[0] == 0 and starts[-1] == len(text.encode())
            assert codec.decode(ids) == library.decode(ids)


def test_spans_are_the_source_of_each_piece():
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        codec = PieceCodec(file.read())
    text = "Some plain words, é and more."
    ids, starts = codec.encode(text)
    spans = [text.encode()[a:b].decode() for a, b in zip(starts, starts[1:])]
    assert spans == [codec.plain.id_to_piece(i).replace("▁", " " if n else "") for n, i in enumerate(ids)]


def test_token_counts_equal_a_unigram_model():
    proto = _proto()
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    rng = random.Random(2)
    for piece in proto.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -rng.randrange(1, 1 << 12) / 64  # adds up without rounding
    model = proto.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t for t in TEXTS if "<" not in t] + _random_texts(3, 300) + ["the quick brown fox jumps over the lazy dog " * 5]
    assert TokenCounter(model).count(texts) == [len(library.encode(t)) for t in texts]


def _made_up_language(rng, syllables, words=60):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(words))


def test_language_accuracy_on_held_out_texts(spark):
    rng = random.Random(7)
    sounds = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "en", "ung", "ge"], "cc": ["é", "eau", "re", "ion"]}
    rows = [(i, _made_up_language(rng, sounds[lang]), lang) for i, lang in enumerate(list(sounds) * 100)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 200"))
    test = docs.where("doc_id >= 200").union(spark.createDataFrame([(-1, "12 !?", "und"), (-2, None, "und")], docs.schema))
    truth = {r["doc_id"]: r["lang"] for r in test.collect()}
    found = identify_language(test, model).collect()
    assert np.mean([truth[r["doc_id"]] == r["lang_pred"] for r in found]) > 0.98
    assert all(r["rejected"] and r["score"] == 0 for r in found if r["doc_id"] < 0)
    assert sum(r["rejected"] for r in found) <= 4


def test_mixing_meets_targets(spark):
    rng = random.Random(8)
    plain, junk = ["some", "calm", "words", "here"], ["%%%", "$$$", "###", "spam"]
    rows = [(i, " ".join(rng.choices(plain if i % 4 else junk, k=50))) for i in range(400)]
    labels = [(i, "good" if i % 4 else "poor") for i in range(0, 400, 3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labelled = spark.createDataFrame(labels, "doc_id int, domain string")
    found = mixing_rates(docs, labelled, {"good": 0.9, "poor": 0.1}).collect()
    total = sum(r["tokens"] for r in found)
    share = sum(r["tokens"] * r["rate"] * r["domains"]["good"] for r in found) / total
    assert abs(share - 0.9) < 0.02 and min(r["rate"] for r in found) >= 0
    copies = sum(r["copies"] for r in found)
    assert abs(copies - sum(r["rate"] for r in found)) < 60


def test_mixing_meets_the_target_of_a_rare_domain(spark):
    rng = random.Random(10)
    words = {"good": ["some", "calm", "words", "here"], "poor": ["%%%", "$$$", "###", "junk"], "rare": ["LOUD", "ANGRY", "SHOUTS"]}
    domains = ["rare" if i % 100 == 0 else "poor" if i % 4 == 1 else "good" for i in range(4000)]
    rows = [(i, " ".join(rng.choices(words[d], k=5 if d == "rare" else 50))) for i, d in enumerate(domains)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labelled = spark.createDataFrame(list(enumerate(domains)), "doc_id int, domain string")
    targets = {"good": 0.9, "poor": 0.08, "rare": 0.02, "unseen": 0.0}
    found = mixing_rates(docs, labelled, targets).collect()
    total = sum(r["tokens"] for r in found)
    assert sum(r["tokens"] for r in found if domains[r["doc_id"]] == "rare") < 0.0011 * total
    for domain in words:
        expected = sum(r["tokens"] * r["rate"] * r["domains"][domain] for r in found) / total
        labelled_share = sum(r["tokens"] * r["rate"] for r in found if domains[r["doc_id"]] == domain) / total
        assert expected == pytest.approx(targets[domain], rel=0.01)
        assert labelled_share == pytest.approx(targets[domain], rel=0.1)


def test_texts_in_unknown_languages_are_rejected(spark):
    rng = random.Random(2)
    sounds = {"aa": ["ba", "ke", "lo", "mi"], "bb": ["sch", "ung", "er", "ein"], "cc": ["cion", "los", "ar", "que"]}
    rows = [(i, _made_up_language(rng, sounds[lang]), lang) for i, lang in enumerate(list(sounds) * 100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    for unknown in sounds:
        model = fit_language_model(docs.where((F.col("lang") != unknown) & (F.col("doc_id") < 200)))
        found = identify_language(docs.where("doc_id >= 200"), model).join(docs, "doc_id")
        shares = {r["unknown"]: r["rejected"] for r in found.groupBy((F.col("lang") == unknown).alias("unknown")).agg(F.avg(F.col("rejected").cast("int")).alias("rejected")).collect()}
        assert shares[True] >= 0.9 and shares[False] <= 0.01


def test_copies_do_not_swell_the_language_sample(spark):
    rng = random.Random(9)
    sounds = {"aa": ["ka", "to", "ri"], "bb": ["sch", "en", "ge"]}
    rows = [(_made_up_language(rng, sounds[lang]), lang) for lang in list(sounds) * 50]
    once = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    copied = rows + [rows[0]] * 3000
    rng.shuffle(copied)
    again = fit_language_model(spark.createDataFrame(copied, "text string, lang string").repartition(5))
    assert once.languages == again.languages and np.array_equal(once.weights, again.weights)


def test_repeated_labels_count_once(spark):
    docs = spark.createDataFrame([(i, "calm words" if i % 2 else "%%% spam") for i in range(100)], "doc_id int, text string")
    labels = [(i, "good" if i % 2 else "poor") for i in range(100)]
    targets = {"good": 0.7, "poor": 0.3}
    rates = [
        sorted(r["rate"] for r in mixing_rates(docs, spark.createDataFrame(rows, "doc_id int, domain string"), targets).collect())
        for rows in (labels, labels + [labels[0]] * 500)
    ]
    assert rates[0] == pytest.approx(rates[1])

"""Language identification with averaged hashed subwords and a linear softmax.

A text is the average of the embeddings of its character runs of three and four
bytes, hashed into a fixed number of buckets; a linear layer and a softmax turn
that into one probability per language. The model is trained by stochastic
gradient descent on a bounded sample of labelled documents. Probabilities are
then calibrated on documents kept out of training.

A softmax is sure of some language even for texts in none that it knows. So the model
also keeps how frequent each run is in each language. A text whose runs are too rare in
the language predicted for it is rejected. The level lies between how familiar texts kept
out of training look in their own language and how familiar they look in the others,
as texts of an unknown language would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.corpus import place_of, portions, text_bytes, whole_text

UNKNOWN = "und"
BUCKET_BITS = 16
GRAMS = (3, 4)
DIMENSIONS = 16
BYTES_AT_ONCE = 1 << 18
RAREST = 1e-6  # share of a run that a language has never shown
PRIOR_RUNS = 30  # so many usual runs are added to a text, as a few words are too short to tell

#: ASCII letters and bytes of other scripts stay, everything else becomes a space.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their scores per bucket and in general, the calibrated scale, and what decides on rejection.

    ``familiar`` has the logarithm of each bucket's share per language, ``usual`` its
    average over known texts.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    scale: float
    reject_below: float
    familiar: np.ndarray
    usual: float
    strange_below: float


def subword_buckets(values: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length, the end positions and hash buckets of the runs inside one text.

    ``starts`` says for each byte where its text begins. Runs that end in two
    spaces say nothing about a language and are left out.
    """
    letters = _LETTERS[values]
    position = np.arange(len(values))
    telling = np.ones(len(values), bool)
    telling[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
    for size in GRAMS:
        packed = letters.copy()
        for back in range(1, size):
            packed[back:] |= letters[:-back] << np.uint32(8 * back)
        ends = np.flatnonzero(telling & (position - starts >= size - 1))
        mixed = (packed[ends] + np.uint32(size)) * np.uint32(0x9E3779B1)
        yield ends, mixed >> np.uint32(32 - BUCKET_BITS)


def _blocks(values: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) of every run, a bounded stretch of bytes at a time."""
    overlap = max(GRAMS) - 1
    for at in range(0, len(values), BYTES_AT_ONCE):
        begin, end = max(0, at - overlap), min(len(values), at + BYTES_AT_ONCE)
        text = np.searchsorted(offsets, np.arange(begin, end), "right") - 1
        for ends, buckets in subword_buckets(values[begin:end], offsets[text] - begin):
            new = ends >= at - begin
            yield text[ends[new]], buckets[new]


def text_scores(model: LanguageModel, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Calibrated probabilities and familiarity, one row per text and one column per language."""
    count, kinds = len(offsets) - 1, len(model.languages)
    tables = np.hstack([model.weights, model.familiar])
    totals, runs = np.zeros((count, 2 * kinds)), np.zeros(count)
    for text, buckets in _blocks(values, offsets):
        if len(text):
            first = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
            totals[text[first]] += np.add.reduceat(tables[buckets], first, axis=0)
            runs[text[first]] += np.diff(np.append(first, len(text)))
    sure = _softmax((totals[:, :kinds] / np.maximum(runs, 1)[:, None] + model.bias) * model.scale)
    return sure, familiarity(totals[:, kinds:], runs[:, None], model.usual)


def familiarity(total: np.ndarray, runs: np.ndarray | int, usual: float) -> np.ndarray:
    return (total + PRIOR_RUNS * usual) / (runs + PRIOR_RUNS)


def _strangeness_level(own: np.ndarray, others: np.ndarray, rejected_share: float) -> float:
    """Half way between the least familiar known texts and the most familiar unknown ones, if there is room."""
    known = float(np.quantile(own, rejected_share, method="lower"))
    room = 2 * (float(np.median(own)) - known)  # with one language there is nothing to compare with
    if others.size:
        room = max(0.0, known - float(np.quantile(others, 0.95)))
    return known - room / 2


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct buckets of each text with their shares: at most one entry per bucket, however long the text.

    Of texts with the same label and ``place`` only the first counts.
    """
    seen = set()
    for batch in portions(batches):
        names = list(zip(batch.column("label").to_pylist(), batch.column("place").to_pylist()))
        new = [i for i, name in enumerate(names) if name not in seen and not seen.add(name)]
        batch = batch.take(pa.array(new, pa.int64()))
        values, offsets = text_bytes(batch.column("content"))
        buckets, shares = [], []
        for start, end in zip(offsets[:-1], offsets[1:]):
            counts = np.zeros(1 << BUCKET_BITS)
            for _, found in _blocks(values[start:end], np.array([0, end - start])):
                counts += np.bincount(found, minlength=len(counts))
            used = np.flatnonzero(counts)
            buckets.append(used.astype(np.int32))
            shares.append((counts[used] / max(counts.sum(), 1)).astype(np.float32))
        columns = [pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), batch.column("place"), *columns], names=["label", "place", "buckets", "shares"]
        )


def fit_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    per_language: int = 500,
    epochs: int = 12,
    rejected_share: float = 0.001,
    seed: int = 0,
) -> LanguageModel | None:
    """Train on about ``per_language`` different texts of each language, chosen by a hash.

    Every fifth of them is kept out of training and calibrates the probabilities.
    The least probability is the lower of one half and the level that
    ``rejected_share`` of the right answers would miss; a language that the labels
    don't know is told by its runs. Rows with a NULL label or
    text are left out; without any others there is no model.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("content")
    )
    rows = rows.withColumn("place", place_of(F.col("content"), F.lit(seed)))
    texts = rows.groupBy("label").agg(F.approx_count_distinct("place").alias("n"))
    counts = {r["label"]: max(1, r["n"]) for r in texts.collect()}
    if not counts:
        return None
    languages = tuple(sorted(counts))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / counts[k]))])
    sample = rows.where(F.col("place") < share[F.col("label")]).select("label", "place", _inputs("content")[0])
    bags = sample.mapInArrow(_bags, "label string, place double, buckets array<int>, shares array<float>")
    bags = bags.dropDuplicates(["label", "place"]).toArrow().sort_by([("label", "ascending"), ("place", "ascending")])
    labels = np.array([languages.index(x) for x in bags.column("label").to_pylist()], np.int64)
    texts = [
        (np.asarray(b.values), np.asarray(s.values))
        for b, s in zip(bags.column("buckets"), bags.column("shares"))
    ]
    order = np.random.default_rng(seed).permutation(len(texts))
    kept_out, learnt = (order[::5], order) if len(order) < 10 else (order[::5], np.delete(order, np.s_[::5]))
    weights, bias = _descend(texts, labels, learnt, len(languages), epochs, seed)
    scores = np.array([s @ weights[b] + bias for b, s in (texts[i] for i in kept_out)])
    truth = labels[kept_out]
    scales = 2.0 ** np.arange(-6, 3.5, 0.5)
    losses = [-np.log(_softmax(scores * x)[np.arange(len(truth)), truth] + 1e-12).mean() for x in scales]
    scale = float(scales[int(np.argmin(losses))])
    sure = _softmax(scores * scale)
    right = sure.max(axis=1)[sure.argmax(axis=1) == truth]
    level = float(np.quantile(right, rejected_share, method="lower")) if len(right) else 0.0

    shares = np.zeros((1 << BUCKET_BITS, len(languages)))
    for i in learnt:
        buckets, own = texts[i]
        shares[buckets, labels[i]] += own
    familiar = np.log(shares / np.maximum(np.bincount(labels[learnt], minlength=len(languages)), 1) + RAREST).astype(np.float32)
    # The average over a text's runs; texts without any tell nothing.
    averages = np.array([s @ familiar[b] for b, s in (texts[i] for i in kept_out)])
    told = np.array([len(texts[i][0]) > PRIOR_RUNS for i in kept_out], bool)
    own = averages[np.arange(len(truth)), truth][told]
    others = np.where(np.arange(len(languages)) == truth[:, None], -np.inf, averages).max(axis=1)[told]
    usual, strange = 0.0, -np.inf
    if len(own):
        usual = float(np.median(own))
        strange = _strangeness_level(own, others[np.isfinite(others)], rejected_share)
    return LanguageModel(languages, weights.astype(np.float32), bias, scale, min(0.5, level), familiar, usual, strange)


def _descend(texts: list, labels: np.ndarray, learnt: np.ndarray, kinds: int, epochs: int, seed: int):
    """Gradient descent, one text at a time; returns embeddings times output layer, and the bias."""
    chance = np.random.default_rng(seed)
    embed = chance.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, kinds)), np.zeros(kinds)
    steps, done = epochs * len(learnt), 0
    for _ in range(epochs):
        for i in chance.permutation(learnt):
            buckets, shares = texts[i]
            rate = 0.5 * (1 - done / steps)
            mean = shares @ embed[buckets]
            wrong = _softmax(mean @ output + bias)
            wrong[labels[i]] -= 1
            pull = output @ wrong
            output -= rate * np.outer(mean, wrong)
            bias -= 0.1 * rate * wrong
            embed[buckets] -= (20 * rate) * shares[:, None] * pull
            done += 1
    return embed @ output, bias


def identify_language(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per document: ``doc_id``, ``lang_pred``, ``score`` (the
    calibrated probability) and ``rejected``. A NULL text or one without a letter
    is ``und`` with score 0 and rejected; so is every text if there is no model.
    """
    columns = {
        "doc_id": docs.schema[id_col].dataType,
        "lang_pred": T.StringType(),
        "score": T.DoubleType(),
        "rejected": T.BooleanType(),
    }
    schema = T.StructType([T.StructField(name, kind) for name, kind in columns.items()])
    predict = _predictor(docs, model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *predict(batch.column("content"), batch.column("has_letter"))], names=schema.names
            )

    return docs.select(F.col(id_col).alias("doc_id"), *_inputs(text_col)).mapInArrow(rows, schema)


def with_known_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """The documents whose language is not rejected, columns unchanged; nothing moves between machines."""
    predict = _predictor(docs, model)

    @F.arrow_udf("boolean")
    def accepted(content: pa.Array, has_letter: pa.Array) -> pa.Array:
        return pc.invert(predict(content, has_letter)[-1])

    return docs.where(accepted(*_inputs(text_col)))


def _inputs(text_col: str) -> tuple[Column, Column]:
    """What the model sees: the text's bytes in lower case, and whether it has a letter."""
    return (
        F.lower(whole_text(text_col)).cast("binary").alias("content"),
        whole_text(text_col).rlike(r"\p{L}").alias("has_letter"),
    )


def _predictor(docs: DataFrame, model: LanguageModel | None):
    """A function from lower-case text bytes to Arrow columns of language, score and rejection."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded: buckets times languages

    def predict(content: pa.Array, has_letter: pa.Array) -> list[pa.Array]:
        model = shared.value
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        if model is None:
            best, score, known = np.zeros(len(has_letter), int), np.zeros(len(has_letter)), has_letter & False
            strange = known
            names = np.array([UNKNOWN], object)
        else:
            sure, familiar = text_scores(model, *text_bytes(content))
            best, score, known = sure.argmax(axis=1), sure.max(axis=1), has_letter
            strange = familiar[np.arange(len(best)), best] < model.strange_below
            names = np.array(model.languages, object)
        score = np.where(known, score, 0.0)
        rejected = ~known | strange | (score < (model.reject_below if model else 0))
        return [pa.array(np.where(known, names[best], UNKNOWN), pa.string()), pa.array(score), pa.array(rejected)]

    return predict

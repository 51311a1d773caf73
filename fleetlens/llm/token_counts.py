"""Token counts under a unigram vocabulary, computed once per shared prefix.

A unigram tokenizer splits a text so that the scores of its pieces add up highest.
No piece spans the start of a word, so each word can be split by itself. The
distinct words of a batch are walked in sorted order, which is the order of a walk
through their trie: the best score and token count of every prefix stay on a stack
and serve all words that share it. Documents then only add up counts.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from fleetlens.llm.corpus import portions, whole_text
from fleetlens.llm.pieces import SPACE, PieceCodec

#: A word with the spaces before it. A line break stands alone, as no piece has one.
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: What an unknown character scores below the lowest piece.
UNKNOWN_PENALTY = 10.0
WORDS_KEPT = 500_000


def piece_scores(model: bytes) -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces.

    A unigram model brings its own. A merge vocabulary only ranks its pieces by
    frequency, so theirs follow Zipf's law: the piece of rank r has a probability
    in proportion to 1 / r.
    """
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    pieces = [p for p in proto.pieces if p.type == p.NORMAL]
    if proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM:
        return {p.piece: p.score for p in pieces}
    ranked = sorted(pieces, key=lambda p: -p.score)
    total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return {p.piece: -math.log(rank) - total for rank, p in enumerate(ranked, 1)}


def count_word_tokens(words: Iterable[str], scores: Mapping[str, float]) -> dict[str, int]:
    """Tokens of each word's best split; a character without a piece counts as its UTF-8 bytes."""
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
    best, tokens, previous, counts = [0.0], [0], "", {}
    for word in sorted(words):
        shared = 0
        for a, b in zip(previous, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, count = -math.inf, 0
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, count = best[start] + score, tokens[start] + 1
            if word[end - 1] not in scores and best[end - 1] + unknown > top:
                top, count = best[end - 1] + unknown, tokens[end - 1] + len(word[end - 1].encode())
            best.append(top)
            tokens.append(count)
        counts[word] = tokens[-1]
        previous = word
    return counts


class TokenCounter:
    """Counts tokens of texts; remembers the counts of words met before."""

    def __init__(self, model: bytes):
        self.codec = PieceCodec(model)
        self.scores = piece_scores(model)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        split = [WORD.findall(self.codec.normalise(t)[0].replace(" ", SPACE)) for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > WORDS_KEPT:
            self.known, new = {}, set().union(*split)
        self.known.update(count_word_tokens(new, self.scores))
        return [sum(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _counter(name: str) -> TokenCounter:
    with open(SparkFiles.get(name), "rb") as file:
        return TokenCounter(file.read())


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count of every whole text: ``doc_id`` and ``n_tokens``. NULL and empty texts have none."""
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType())]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(name)
        for batch in portions(batches):
            counts = counter.count(batch.column("content").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], names=schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("content")).mapInArrow(rows, schema)

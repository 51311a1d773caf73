"""Licence texts in documents: fixed phrases, and an exact set-similarity join with notices.

A block of text matches a notice if it holds at least a given share of the
notice's distinct words. Words are ordered by how many documents of the corpus
have them, rarest first. A block can only match if it has one of the notice's
first words in that order (prefix filter), has enough of the notice's words at all
(length filter), and enough of both remain after the first common word (positional
filter); only then are all words compared. The filters lose no match. A block that
holds the words is reported only if most of them stand in the notice's order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.corpus import portions, whole_text

#: Phrases whose words must stand next to each other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

GPL = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "{}General Public License as published by the Free Software Foundation"
)

#: How common licences announce themselves, by label.
NOTICES = {
    "agpl": GPL.format("Affero "),
    "apache": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "cc": "This work is licensed under a Creative Commons License",
    "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    "gpl": GPL.format(""),
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted",
    "lgpl": GPL.format("Lesser "),
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

#: The words of the tag that names a file's licence; the next word is the licence's family.
LICENCE_TAG = "SPDX-License-Identifier:"

#: Lower case for A-Z, a space for every other ASCII character that is not a digit or letter.
_WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


def text_words(text: bytes) -> list[bytes]:
    """Words of UTF-8 text in lower case: runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split()


def phrase_places(words: list[bytes], phrases: Mapping[str, str]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase's words follow each other."""
    line, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        wanted = b" " + b" ".join(text_words(phrase.encode())) + b" "
        at, word, counted = line.find(wanted), 0, 0
        while at >= 0:
            word += line.count(b" ", counted, at)
            found.append((word, label))
            counted, at = at, line.find(wanted, at + 1)
    return sorted(found)


def tagged_licences(words: list[bytes]) -> set[str]:
    """Families of the licences that tags name, such as ``mit`` or ``apache``."""
    tag = text_words(LICENCE_TAG.encode())
    if tag[0] not in words:
        return set()
    after = [place + len(tag) for place, _ in phrase_places(words, {LICENCE_TAG: ""})]
    return {words[i].decode() for i in after if i < len(words)}


def words_in_order(notice: list[bytes], block: list[bytes]) -> int:
    """Length of the longest common subsequence: how many of the notice's words the block has in the notice's order."""
    best = [0] * (len(notice) + 1)
    for word in block:
        before = 0
        for i, wanted in enumerate(notice, 1):
            before, best[i] = best[i], before + 1 if word == wanted else max(best[i], best[i - 1])
    return best[-1]


class NoticeIndex:
    """Notices indexed by the words that a matching block cannot do without."""

    def __init__(self, notices: Mapping[str, str], documents_with: Mapping[bytes, int], containment: float):
        self.notices = {label: text_words(text.encode()) for label, text in notices.items()}
        self.containment = containment
        sets = {label: set(words) for label, words in self.notices.items()}
        #: For each notice, those that only add words to it, and those that it only adds words to.
        self.wider = {a: [b for b in sets if sets[a] < sets[b]] for a in sets}
        self.narrower = {b: [a for a in sets if sets[a] < sets[b]] for b in sets}
        vocabulary = sorted(set().union(*sets.values()), key=lambda w: (documents_with.get(w, 0), w))
        self.rank = {word: i for i, word in enumerate(vocabulary)}
        self.words = {label: sorted(self.rank[w] for w in own) for label, own in sets.items()}
        self.needed = {label: max(1, ceil(containment * len(own) - 1e-9)) for label, own in sets.items()}
        self.first_words = defaultdict(list)
        for label, own in self.words.items():
            for place, rank in enumerate(own[: len(own) - self.needed[label] + 1]):
                self.first_words[rank].append((label, place))
        self.telling = {vocabulary[rank] for rank in self.first_words}
        self.block = 2 * max(map(len, self.notices.values()), default=1)

    def matches(self, block: list[bytes]) -> dict[str, float]:
        """Containment of each notice that the block matches."""
        own = sorted({self.rank[w] for w in block if w in self.rank})
        found, tried = {}, set()
        for place, rank in enumerate(own):
            for label, at in self.first_words.get(rank, ()):
                words, needed = self.words[label], self.needed[label]
                if label in tried or len(own) < needed:
                    continue
                tried.add(label)  # this is the first common word, so what follows bounds the overlap
                if 1 + min(len(own) - place - 1, len(words) - at - 1) < needed:
                    continue
                common = len(set(own).intersection(words))
                if common >= needed:
                    found[label] = common / len(words)
        return found

    def announced(self, block: list[bytes]) -> dict[str, float]:
        """The matches whose words stand mostly in the notice's order.

        Of notices that differ by added words only, the one with most words in order
        counts, so that a lesser or an Affero licence is told from the plain one.
        """
        found = self.matches(block)
        if not found:
            return found
        near = {k for label in found for k in (label, *self.wider[label], *self.narrower[label])}
        ordered = {k: words_in_order(self.notices[k], block) for k in near}
        return {
            label: share
            for label, share in found.items()
            if ordered[label] >= self.containment * len(self.notices[label])
            and all(ordered[label] >= ordered[k] for k in self.wider[label])
            and all(ordered[label] > ordered[k] for k in self.narrower[label])
        }

    def matches_in_text(self, words: list[bytes]) -> dict[str, float]:
        """Best containment per notice over all blocks.

        Blocks are twice as long as the longest notice and begin every half block,
        so that any stretch as long as a notice lies whole in one of them.
        """
        best: dict[str, float] = {}
        if self.telling.isdisjoint(words):
            return best
        for start in range(0, max(1, len(words) - self.block // 2), self.block // 2):
            for label, share in self.announced(words[start : start + self.block]).items():
                best[label] = max(share, best.get(label, 0.0))
        return best


def documents_with_words(docs: DataFrame, wanted: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """In how many documents each of the wanted words stands, over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in portions(batches):
            for text in batch.column("content"):
                total.update(wanted.intersection(text_words(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], names=["word", "n"]
        )

    texts = docs.select(whole_text(text_col).cast("binary").alias("content"))
    counts = texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counts.collect()}  # at most the words of the notices


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Returns one row per document: ``doc_id``, ``n_words``, ``places`` (``word`` and
    ``label`` of each phrase found, words counted from 0) and ``notices`` (``label``
    and ``containment`` of each notice that some block matches; 1 for a licence that
    a tag names). NULL and empty texts have no words and no findings. Repeated rows
    get a row each, an empty table gives none, and other columns are not read.
    """
    vocabulary = {w for text in notices.values() for w in text_words(text.encode())}
    index = NoticeIndex(notices, documents_with_words(docs, vocabulary, text_col), containment)
    place = T.StructType([T.StructField("word", T.LongType()), T.StructField("label", T.StringType())])
    notice = T.StructType([T.StructField("label", T.StringType()), T.StructField("containment", T.DoubleType())])
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_col].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("places", T.ArrayType(place)),
            T.StructField("notices", T.ArrayType(notice)),
        ]
    )
    place_type = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    notice_type = pa.list_(pa.struct([("label", pa.string()), ("containment", pa.float64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sizes, places, found = [], [], []
            for text in batch.column("content"):
                words = text_words(text.as_py())
                sizes.append(len(words))
                places.append([{"word": w, "label": label} for w, label in phrase_places(words, phrases)])
                matched = index.matches_in_text(words) | dict.fromkeys(tagged_licences(words), 1.0)
                found.append([{"label": k, "containment": matched[k]} for k in sorted(matched)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(places, place_type), pa.array(found, notice_type)],
                names=schema.names,
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).cast("binary").alias("content"))
    return texts.mapInArrow(rows, schema)

"""SentencePiece encoding that knows which source bytes every piece came from.

A text is first normalised through the model's compiled character map: at each
position the longest prefix the map knows is replaced. For every character
written, the position it was read from is recorded. The library encodes the
normalised text, and the recorded positions turn each piece back into a span of
the original text's UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from sentencepiece import sentencepiece_model_pb2

from fleetlens.llm.corpus import portions, whole_text

SPACE = "▁"
MARK = SPACE.encode()


class CharacterMap:
    """The compiled map of a model: a double-array trie over UTF-8 prefixes, and what replaces them.

    The blob starts with the size of the trie in bytes; the trie's 32-bit units
    follow, then the replacements, each ended by a zero byte.
    """

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest known prefix of ``text[at:]`` and its replacement."""
        if not self.units:
            return None
        found, node = None, self._child(0)
        for length, byte in enumerate(text[at : at + 64], 1):
            node ^= byte
            unit = self.units[node]
            if unit & 0x800000FF != byte:
                break
            node ^= self._offset(unit)
            if unit & 0x100:
                start = self.units[node] & 0x7FFFFFFF
                found = length, self.replacements[start : self.replacements.index(b"\0", start)]
        return found

    def _child(self, node: int) -> int:
        return node ^ self._offset(self.units[node])

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


@dataclass
class PieceCodec:
    """A SentencePiece model, with its normalisation done here so that positions are known."""

    model: bytes
    map: CharacterMap = field(init=False)

    def __post_init__(self):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model)
        rules = proto.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.dummy_prefix, self.trim = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.user_defined = sorted(
            (p.piece.encode() for p in proto.pieces if p.type == p.USER_DEFINED), key=len, reverse=True
        )
        self.library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        # The same vocabulary without normalisation of its own, for texts normalised here.
        rules.precompiled_charsmap = b""
        rules.name = "identity"
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        pieces = [self.plain.id_to_piece(i) for i in range(self.plain.vocab_size())]
        byte_piece = np.array([self.plain.is_byte(i) for i in range(len(pieces))], bool)
        self.unknown = self.plain.unk_id()
        # Bytes that a piece stands for, in a text with plain spaces and in one with the library's mark for them.
        self.widths = np.array([len(p.replace(SPACE, " ").encode()) for p in pieces], np.int64)
        self.marked_widths = np.array([len(p.encode()) for p in pieces], np.int64)
        self.widths[byte_piece] = self.marked_widths[byte_piece] = 1
        self.digits = [str(i) for i in range(len(pieces))]

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text, and for each of its bytes and its end the source byte.

        None stands for a text that stayed as it was, but for a space put in front.
        """
        if not (self.map.units or self.trim or SPACE in text):
            return (" " + text if text and self.dummy_prefix else text), None
        raw, out, source, at = text.encode(), bytearray(), [], 0
        after_space = self.trim
        while at < len(raw):
            own = next((p for p in self.user_defined if raw.startswith(p, at)), None)
            length, new = (len(own), own) if own else self.map.longest(raw, at) or (_width(raw[at]), None)
            new = raw[at : at + length] if new is None else new
            new = new.lstrip(b" ") if after_space else new
            if new:
                after_space = self.trim and new.endswith(b" ")
                new = new.replace(b" ", MARK)
                out += new
                source += [at] * len(new)
            at += length
        end = len(raw)
        while self.trim and out.endswith(MARK):
            end = source[-len(MARK)]
            del out[-len(MARK) :], source[-len(MARK) :]
        if out and self.dummy_prefix:
            out[:0], source[:0] = MARK, [source[0]] * len(MARK)
        return out.decode(), np.array([*source, end], np.int64)

    def encode(self, text: str) -> tuple[list[int], np.ndarray]:
        """Ids of the text, and the source bytes where each begins, with the end of the last."""
        normal, source = self.normalise(text)
        ids = self.plain.encode(normal)
        return ids, self._starts(ids, normal, source)

    def _starts(self, ids: list[int], normal: str, source: np.ndarray | None) -> np.ndarray:
        own = np.asarray(ids, np.int64)
        widths = (self.widths if source is None else self.marked_widths)[own]
        if (own == self.unknown).any():  # how much text an unknown piece covers is not in the vocabulary
            pieces = self.plain.encode(normal, out_type=str)
            for i in np.flatnonzero(own == self.unknown):
                widths[i] = len(pieces[i].encode())
        starts = np.concatenate(([0], np.cumsum(widths)))
        if source is not None:
            return source[starts]
        return np.maximum(starts - 1, 0) if self.dummy_prefix and ids else starts

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def _width(lead: int) -> int:
    """Bytes of the UTF-8 character with this first byte."""
    return 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4


@lru_cache(maxsize=2)
def _codec(name: str) -> PieceCodec:
    with open(SparkFiles.get(name), "rb") as file:
        return PieceCodec(file.read())


def _mapped(docs: DataFrame, model_path: str, id_col: str, text_col: str, columns: list[T.StructField], row) -> DataFrame:
    """Apply ``row(codec, text)`` to every text; Spark hands the model file to each executor once."""
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *columns])

    kinds = [to_arrow_type(c.dataType) for c in columns]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in portions(batches):
            made = zip(*(row(codec, t.as_py()) for t in batch.column("content")))
            arrays = [pa.array(x, kind) for x, kind in zip(made, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("content")).mapInArrow(rows, schema)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: ``doc_id``, ``ids`` and ``starts``.

    Piece i covers the bytes from ``starts[i]`` to ``starts[i + 1]`` of the
    text's UTF-8; ``starts`` has one entry more than ``ids``. NULL and empty texts
    have no ids.
    """

    def encode(codec: PieceCodec, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids, starts = codec.encode(text)
        return np.asarray(ids, np.int32), starts.astype(np.int32)

    whole_numbers = T.ArrayType(T.IntegerType())
    columns = [T.StructField("ids", whole_numbers), T.StructField("starts", whole_numbers)]
    return _mapped(docs, model_path, id_col, text_col, columns, encode)


def encoding_digests(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text, and return digests in place of the lists.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas),
    ``decoded_sha256`` (of the decoded text) and ``source_bytes``, the bytes that
    the pieces' spans cover together. For two corpora or two releases of a model,
    equal digests mean equal encodings.
    """

    def digest(codec: PieceCodec, text: str) -> tuple[int, str, str, int]:
        ids, starts = codec.encode(text)
        listed = ",".join(map(codec.digits.__getitem__, ids))
        decoded = codec.decode(ids)
        return (
            len(ids),
            hashlib.sha256(listed.encode()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
            int(starts[-1] - starts[0]),
        )

    columns = [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
        T.StructField("source_bytes", T.LongType()),
    ]
    return _mapped(docs, model_path, id_col, text_col, columns, digest)

"""Token ids of whole texts and back, with long texts encoded in parts side by side.

A text longer than a part is cut wherever a part is full, also within a word, and its parts are
encoded by different tasks. Neighbours are then joined in pairs, as in a tree: a window of tokens
around the join is turned back into text and encoded again, and it grows until it begins with the
token that the left side has there and ends with the one that the right side has. From there on
both sides are what the whole text gives: whether two tokens may stand side by side depends on
these two alone, so a row of tokens in which all neighbours fit is the encoding of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import ByteBpe
from ledgerline.llm.packing import TokenIds

PART_CHARS = 1 << 14
#: Tokens on each side of a join in the first window.
WINDOW = 8


def parts(bpe: ByteBpe, text: str, size: int) -> list[tuple[bool, str]]:
    """Parts of a text, and whether each continues the one before it. Added tokens are parts of their own."""
    out = []
    for k, segment in enumerate(bpe.segments(text)):
        step = len(segment) if k % 2 else size
        out += [(i > 0, segment[i : i + step]) for i in range(0, len(segment), step or 1)]
    return out


def token_texts(bpe: ByteBpe) -> dict[int, bytes]:
    """The bytes that each token stands for."""
    return {i: t for t, i in bpe.ranks.items()} | {i: t.encode("utf-8") for t, i in bpe.special.items()}


class PartEncoder:
    """Encodes parts of a text and joins what was encoded; one per worker."""

    def __init__(self, path: str):
        self.tokens = TokenIds(path)
        self.text = token_texts(self.tokens.bpe)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.tokens.of(text), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.text.__getitem__, ids.tolist()))

    def can_cut(self, ids: np.ndarray, at: int) -> bool:
        """Whether text on either side of a token border is split into words as in the whole text.

        That fails within a character or white space, and near an apostrophe, which may begin a contraction.
        """
        if at in (0, len(ids)):
            return True
        before, after = self.decode(ids[max(0, at - 12) : at]).decode("utf-8", "ignore")[-3:], self.text[int(ids[at])]
        return after[0] & 0xC0 != 0x80 and after[:1] != b"'" and not before[-1:].isspace() and "'" not in before

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two neighbouring parts' whole text, given those of each part."""
        if not (len(left) and len(right)):
            return np.concatenate((left, right))
        size = WINDOW
        while True:
            begin, end = max(0, len(left) - size), min(len(right), size)
            while not self.can_cut(left, begin):
                begin -= 1
            while not self.can_cut(right, end):
                end += 1
            again = np.array(self.tokens.encoding.encode_ordinary((self.decode(left[begin:]) + self.decode(right[:end])).decode("utf-8")), "<u4")
            if (begin == 0 or again[0] == left[begin]) and (end == len(right) or again[-1] == right[end - 1]):
                return np.concatenate((left[:begin], again, right[end:]))
            size *= 2

    def join_all(self, parts: list[tuple[bool, np.ndarray]]) -> np.ndarray:
        """The ids of a text from those of its parts, in order."""
        stretches: list[list[np.ndarray]] = []
        for continues, ids in parts:
            if continues:
                stretches[-1].append(ids)
            else:
                stretches.append([ids])
        return np.concatenate([self.tree(s) for s in stretches])

    def tree(self, ids: list[np.ndarray]) -> np.ndarray:
        while len(ids) > 1:
            ids = [self.join(*ids[i : i + 2]) if i + 1 < len(ids) else ids[i] for i in range(0, len(ids), 2)]
        return ids[0]


def _encode_short(docs: DataFrame, vocabulary: str, kind: str) -> DataFrame:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PartEncoder(vocabulary)
        for batch in batches:
            ids = pa.array([encoder.tokens.of(t.as_py()) for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["id", "ids"])

    return docs.mapInArrow(encoded, f"id {kind}, ids binary")


def _encode_long(docs: DataFrame, vocabulary: str, kind: str, size: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(vocabulary)
        for batch in batches:
            for row in range(batch.num_rows):
                doc, key, text = (batch.column(c)[row] for c in range(3))
                found = parts(bpe, text.as_py(), size)
                same = lambda value: pa.array([value.as_py()] * len(found), value.type)
                continues, texts = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([same(doc), same(key), pa.array(range(len(found)), pa.int64()), pa.array(continues), pa.array(texts)], names=["id", "key", "part", "continues", "text"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PartEncoder(vocabulary)
        for batch in batches:
            ids = pa.array([encoder.tokens.of(t.as_py()) for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "key", "part", "continues")), ids], names=["id", "key", "part", "continues", "ids"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc, done, copies = PartEncoder(vocabulary), None, [], 0

        def whole() -> Iterator[pa.RecordBatch]:
            if done:
                ids = encoder.join_all(done).tobytes()
                for _ in range(copies):
                    yield pa.RecordBatch.from_arrays([pa.array([doc[0].as_py()], doc[0].type), pa.array([ids], pa.binary())], names=["id", "ids"])

        for batch in batches:
            for row in range(batch.num_rows):
                here, part = (batch.column(0)[row], batch.column(1)[row]), batch.column(2)[row].as_py()
                if here != doc:
                    yield from whole()
                    doc, done, copies = here, [], 0
                copies += part == 0
                if part == len(done):  # repeated rows have each part several times
                    done.append((batch.column(3)[row].as_py(), np.frombuffer(batch.column(4)[row].as_py(), "<u4")))
        yield from whole()

    cuts = docs.withColumn("key", F.unhex(F.md5("text"))).select("id", "key", "text").mapInArrow(cut, f"id {kind}, key binary, part long, continues boolean, text string")
    ids = cuts.repartition("key", "part").mapInArrow(encoded, f"id {kind}, key binary, part long, continues boolean, ids binary")
    return ids.repartition("id", "key").sortWithinPartitions("id", "key", "part").mapInArrow(joined, f"id {kind}, ids binary")


def encode_texts(docs: DataFrame, vocabulary: str, part_chars: int = PART_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text as the ``tokenizers`` library gives them for the file ``vocabulary``.

    Returns the id and ids, little-endian unsigned 32-bit numbers in one binary value. No tokens
    are added; an added token written out in a text becomes that token. A null text is an empty
    one and has no ids. Null ids and repeated rows are kept as they are; an empty table gives an
    empty result. Texts longer than ``part_chars`` are encoded in parts, over all tasks.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind, long = rows.schema["id"].dataType.simpleString(), F.length("text") > part_chars
    found = _encode_short(rows.where(~long), vocabulary, kind).union(_encode_long(rows.where(long), vocabulary, kind, part_chars))
    return found.withColumnRenamed("id", id_col)


def decoded(ids: str | Column, vocabulary: str) -> Column:
    """The text of ``encode_texts``'s ids, added tokens written out. Bytes that are no UTF-8 become U+FFFD."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        text = token_texts(ByteBpe(vocabulary))
        for batch in batches:
            yield batch.map(lambda found: None if found is None else b"".join(map(text.__getitem__, np.frombuffer(found, "<u4").tolist())).decode("utf-8", "replace"))

    return texts(ids)

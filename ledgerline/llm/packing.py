"""Packing of tokenised documents into training sequences by length patterns.

Only the histogram of piece lengths, never longer than the sequence length, comes to the
driver. There, patterns of two to four lengths that fill a sequence are given repeat counts
by non-negative least squares against the histogram, the counts are rounded down, and what
is left is packed best fit first, longest pieces first. The plan says which ranks of each
length go to which place; executors look their rows up in it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import PIECES, UNITS, ByteBpe
from ledgerline.llm.ranks import with_rank
from ledgerline.session import materialize

#: Units that a worker remembers, and the longest of them: together they bound its memory.
REMEMBERED_UNITS, REMEMBERED_CHARS = 400_000, 48
#: Patterns with a repeat count after the first and second fit; more would get counts near 1.
KEPT_PATTERNS = (4096, 1024)
PLACES = "length int, first long, repeats long, sequence long, place long"


class TokenIds:
    """Token ids of whole texts as little-endian unsigned 32-bit numbers; one per worker."""

    def __init__(self, path: str):
        self.bpe = ByteBpe(path)
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=self.bpe.ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def of(self, text: str) -> bytes:
        special = self.bpe.segments(text)
        if len(special) > 1:
            return b"".join(self.id_bytes(self.bpe.special[s]) if i % 2 else self.of(s) for i, s in enumerate(special))
        units, known = UNITS.findall(text), self.known
        new = [u for u in units if u not in known]
        if len(known) + len(new) > REMEMBERED_UNITS:
            known.clear()
            new = units
        long = {}
        for u in new:
            if u not in known:
                (known if len(u) <= REMEMBERED_CHARS else long)[u] = np.array(self.encoding.encode_ordinary(u), "<u4").tobytes()
        if long:
            return b"".join([long.get(u) or known[u] for u in units])
        return b"".join(map(known.__getitem__, units))

    @staticmethod
    def id_bytes(i: int) -> bytes:
        return i.to_bytes(4, "little")


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's tokens and one ``end_id``, cut into pieces of at most ``capacity`` tokens.

    Returns the id, piece (from 0), start (tokens before it), length and ids_crc32. Only the
    first piece of a long text is shorter than ``capacity``. A null text is an empty one.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind, step, end = rows.schema[id_col].dataType.simpleString(), 4 * capacity, TokenIds.id_bytes(end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenIds(vocabulary)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = memoryview(tokens.of(text.as_py()) + end)
                ends = range(len(ids) % step or step, len(ids) + 1, step)
                for k, stop in enumerate(ends):
                    begin = max(0, stop - step)
                    row.append(i)
                    piece.append(k)
                    start.append(begin // 4)
                    length.append((stop - begin) // 4)
                    crc.append(zlib.crc32(ids[begin:stop]))
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int32()), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length int, ids_crc32 long")


def filling_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of two, three or four of ``lengths`` that add up to ``capacity``, zero-padded."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    a = lengths[there[capacity - lengths] & (2 * lengths >= capacity)]
    found = [np.stack([a, capacity - a, 0 * a, 0 * a], 1)]
    x, y = np.meshgrid(lengths, lengths, indexing="ij")
    z = capacity - x - y
    ok = (x >= y) & (y >= z) & (z > 0) & there[np.maximum(z, 0)]
    found.append(np.stack([x[ok], y[ok], z[ok], 0 * x[ok]], 1))
    rest = capacity - x - 2 * y
    ok = (x >= y) & (y >= rest) & (rest > 0) & there[np.maximum(rest, 0)]
    found.append(np.stack([x[ok], y[ok], y[ok], rest[ok]], 1))
    return np.concatenate(found)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Repeat counts x >= 0 that minimise the squared distance of the patterns' lengths to the histogram.

    Accelerated projected gradient descent; rows of the pattern matrix are only ever added up
    by length, so it is never built.
    """
    size = len(histogram)

    def lengths_of(x: np.ndarray) -> np.ndarray:
        out = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), size)
        out[0] = 0
        return out

    target = histogram.astype(float)
    target[0] = 0
    x = np.full(len(patterns), 1.0)
    for _ in range(12):  # the largest singular value sets the step
        gap = lengths_of(x)
        x = gap[patterns].sum(1)
        largest = np.linalg.norm(x)
        x /= largest
    x = y = np.zeros(len(patterns))
    speed = 1.0
    for _ in range(rounds):
        gap = target - lengths_of(y)
        new = np.maximum(0, y + gap[patterns].sum(1) / largest)
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        y, x, speed = new + (speed - 1) / faster * (new - x), new, faster
    return x


def pack_residuals(left: np.ndarray, capacity: int) -> dict[tuple[int, ...], int]:
    """Best fit, longest first, on counts: sequences with the same content are handled as one."""
    spaces: list[int] = []
    groups: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))

    def put(space: int, held: tuple[int, ...], n: int) -> None:
        if n and not groups[space]:
            insort(spaces, space)
        if n:
            groups[space][held] += n

    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                space, held, there = capacity, (), count
            else:
                space = spaces[at]
                held, there = groups[space].popitem()
                if not groups[space]:
                    spaces.pop(at)
            each = min(space // length, count)
            filled = min(there, count // each)
            if held:
                put(space, held, there - filled)
            put(space - each * length, held + (length,) * each, filled)
            count -= filled * each
    return {held: n for by in groups.values() for held, n in by.items()}


def plan_patterns(histogram: np.ndarray) -> dict[tuple[int, ...], int]:
    """How often each pattern of lengths is used; together they hold the histogram exactly."""
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    used: dict[tuple[int, ...], int] = defaultdict(int)
    patterns = filling_patterns(np.flatnonzero(left[:capacity]), capacity)
    if len(patterns):
        counts = fit_counts(patterns, left[: capacity + 1])
        for kept in KEPT_PATTERNS:
            best = np.argsort(-counts, kind="stable")[:kept]
            patterns = patterns[best]
            counts = fit_counts(patterns, left)
        for k in np.argsort(-counts, kind="stable"):
            pattern = tuple(int(v) for v in patterns[k] if v)
            n = min(int(counts[k]), *(int(left[v]) // pattern.count(v) for v in pattern))
            if n > 0:
                used[pattern] += n
                for v in pattern:
                    left[v] -= n
    for pattern, n in pack_residuals(left, capacity).items():
        used[pattern] += n
    return used


def places(used: dict[tuple[int, ...], int]) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, repeats, first sequence, place in the sequence)."""
    out, ranks, sequence = [], defaultdict(int), 0
    for pattern, n in sorted(used.items()):
        at = 0
        for length in pattern:
            out.append((length, ranks[length], n, sequence, at))
            ranks[length] += n
            at += length
        sequence += n
    return out


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into as few sequences of at most ``capacity`` tokens as possible.

    Returns one row per piece (see ``token_pieces``) with sequence_id and offset, its place in
    that sequence; places in a sequence follow each other from 0 without gaps. A null or empty
    text still takes one token, its end. Repeated rows and null ids are packed like others. An
    empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, vocabulary, capacity, end_id, id_col, text_col), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most capacity rows
        histogram[length] = n
    plan = spark.createDataFrame(places(plan_patterns(histogram)), PLACES)
    ranked = with_rank(pieces, ["length"], [id_col, "piece", "ids_crc32"], "_rank")
    # The plan's size depends on the sequence length alone, not on the documents.
    here = (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("first") + F.col("repeats"))
    found = ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & here)
    return found.select(id_col, "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", (F.col("sequence") + F.col("_rank") - F.col("first")).alias("sequence_id"), F.col("place").alias("offset"))

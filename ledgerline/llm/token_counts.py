"""Exact token counts by a finite-state transducer compiled from a BPE vocabulary.

The vocabulary becomes a deterministic transducer over bytes. A state holds the tokens that
could still be completed, each with the token before it; a transition notes by how many
tokens the count changes. No merge is ever carried out: reading a word once, byte by byte,
gives its count. States are compiled when a text first reaches them.

Texts are read in chunks of fixed size. What a chunk does to the state before it is its
*map*: the text before its first sure boundary (whose count depends on what came before),
the tokens counted between its boundaries, and the open text after its last boundary. Maps
compose associatively, so a long text's maps are combined pairwise, as in a prefix scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import PIECES, SPACE, UNITS, ByteBpe

CHUNK_CHARS = 1 << 16
#: Units (of so many characters at most) and states that a worker remembers. Beyond it the
#: memory is emptied and fills anew; counts don't depend on it.
REMEMBERED_UNITS, REMEMBERED_CHARS, REMEMBERED_STATES = 400_000, 48, 150_000
BOUNDARY = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")


class TokenTransducer:
    """Deterministic transducer over the bytes of one piece of text.

    ``steps[state * 256 + byte]`` is (next state, tokens added). The count may fall by a
    step: a longer token can take the place of several shorter ones.
    """

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int | None] = [None]
        for token, i in bpe.ranks.items():
            at = 0
            for b in token:
                if b not in self.children[at]:
                    self.children[at][b] = len(self.children)
                    self.children.append({})
                    self.token_at.append(None)
                at = self.children[at][b]
            self.token_at[at] = i
        self.restart()

    def restart(self) -> None:
        self.fits: dict[tuple[int, int], bool] = {}
        start = ((0, -1, 0),)
        self.ids, self.states, self.steps = {start: 0}, [start], {}

    def neighbours(self, a: int, b: int) -> bool:
        """Whether token ``b`` can follow token ``a``: no merge across their border comes first.

        The last part of ``a`` at each stage of its making stands beside the first part of
        ``b`` at each stage. A merge of two such parts wins if it is earlier than the merge
        that uses up the left part, and no later than the one that uses up the right part.
        """
        if (known := self.fits.get((a, b))) is not None:
            return known
        late, order, parts = len(self.bpe.order), self.bpe.order, self.bpe.parts
        lefts, end = [], late
        while True:
            lefts.append((a, end))
            if a not in parts:
                break
            end, a = order[a], parts[a][1]
        first, rights, end = b, [], late
        while True:
            rights.append((b, end))
            if b not in parts:
                break
            end, b = order[b], parts[b][0]
        merged = self.bpe.merged
        ok = not any((m := merged.get((x, y))) is not None and order[m] < xe and order[m] <= ye for x, xe in lefts for y, ye in rights)
        self.fits[lefts[0][0], first] = ok
        return ok

    def compile_step(self, state: int, byte: int) -> tuple[int, int]:
        open_tokens, last, added = [], None, 0
        for node, before, count in self.states[state]:
            at = self.children[node].get(byte)
            if at is None:
                continue
            token = self.token_at[at]
            if last is None and token is not None and (before < 0 or self.neighbours(before, token)):
                last, added = token, count + 1
            if self.children[at]:
                open_tokens.append((at, before, count))
        key = (*((at, before, count - added) for at, before, count in open_tokens), (0, last, 0))
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
        self.steps[state * 256 + byte] = step = (self.ids[key], added)
        return step

    def count(self, piece: bytes) -> int:
        """Tokens of one piece."""
        state = total = 0
        step = self.steps.get
        for byte in piece:
            state, added = step(state * 256 + byte) or self.compile_step(state, byte)
            total += added
        return total


class ChunkMap(NamedTuple):
    """What a chunk does to the state before it.

    head: text up to the first sure boundary; tokens: the count between the first and last
    boundary; tail: text after the last. tail is None if the chunk has no boundary.
    """

    head: str
    tokens: int
    tail: str | None


class TokenCounter:
    """Counts tokens of whole texts; one per worker."""

    def __init__(self, path: str, chunk_chars: int = CHUNK_CHARS):
        self.bpe = ByteBpe(path)
        self.transducer = TokenTransducer(self.bpe)
        self.pieces = regex.compile(PIECES)
        self.chunk_chars = chunk_chars
        self.known: dict[str, int] = {}

    def unit(self, text: str) -> int:
        return sum(self.transducer.count(p.encode("utf-8")) for p in self.pieces.findall(text))

    def between(self, text: str) -> int:
        """Tokens of text that starts and ends at sure boundaries."""
        special = self.bpe.segments(text)
        if len(special) > 1:
            return len(special) // 2 + sum(map(self.between, special[::2]))
        units, known = UNITS.findall(text), self.known
        try:
            return sum(map(known.__getitem__, units))
        except KeyError:
            pass
        if len(known) > REMEMBERED_UNITS:
            known.clear()
        if len(self.transducer.states) > REMEMBERED_STATES:
            self.transducer.restart()
        total = 0
        for u in units:
            count = known.get(u)
            if count is None:
                count = self.unit(u)
                if len(u) <= REMEMBERED_CHARS:
                    known[u] = count
            total += count
        return total

    def map_of(self, chunk: str) -> ChunkMap:
        cuts = [m.start() for m in BOUNDARY.finditer(chunk)]
        if not cuts:
            return ChunkMap(chunk, 0, None)
        return ChunkMap(chunk[: cuts[0]], self.between(chunk[cuts[0] : cuts[-1]]), chunk[cuts[-1] :])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        return ChunkMap(a.head, a.tokens + self.between(a.tail + b.head) + b.tokens, b.tail)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk_chars:
            return self.between(text)
        maps = [self.map_of(text[i : i + self.chunk_chars]) for i in range(0, len(text), self.chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.between(maps[0].head) + maps[0].tokens + self.between(maps[0].tail or "")


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, one row per input row.

    Returns the id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens). The counts
    are those of the ``tokenizers`` library for the file ``vocabulary``: no tokens are added,
    and an added token written out in a text counts as one. A null text counts as an empty
    one: 0 bytes, 0 tokens. Null ids and repeated rows are kept as they are; an empty table
    gives an empty result. Each row is counted on its own, so no key can be too frequent.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema[id_col].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            tokens = pa.array([counter.count(t.as_py()) for t in batch.column(1)], pa.int64())
            size = pa.compute.binary_length(batch.column(1)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, tokens], names=[id_col, "n_bytes", "n_tokens"])

    return rows.mapInArrow(counted, f"`{id_col}` {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)

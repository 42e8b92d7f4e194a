"""Benchmark passages in documents, verbatim or paraphrased, by latent semantic retrieval.

Documents are reduced to the words that occur in the benchmark, in their places. Passages of
them form a TF-IDF matrix whose leading singular vectors come from a randomised projection,
summed over all documents by Spark. Windows of every document are compared to every benchmark
item by the cosine of their latent vectors. What is close is then checked word by word: most
of the item must be there in its order, and so must its answer, the item's last sentence.
Rewording moves a passage far in latent space, so a candidate need only point the same way.

The benchmark is a query set: its size bounds what is sent to tasks and to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

WORDS = re.compile(r"\w+")
SENTENCE = re.compile(r"(?<=[.!?])\s+")
#: Latent dimensions, and the extra columns of the random projection.
RANK, EXTRA = 64, 8
#: Words of a passage of the matrix. Windows have this many words or a power of two times it.
PASSAGE, SMALLEST_WINDOW = 64, 16
#: Words in more than this share of the documents stay out of the matrix, but for an item's rarest.
MOST_SHARE, RAREST = 0.05, 8
#: A latent candidate's least cosine, and the least part of the item's vector that the window holds.
LEAST_COSINE, LEAST_PART = 0.15, 0.15
#: Shares of an item's and its answer's words that must be found in order.
LEAST_OVERLAP, LEAST_ANSWER = 0.8, 0.5
#: Words of the matrix and pairs of items and windows that are worked on at once.
ENTRIES, PAIRS = 1 << 15, 1 << 12


def words_of(text: str) -> list[str]:
    return WORDS.findall(text.lower())


class Items(NamedTuple):
    """A benchmark as word codes. Codes count from 1; 0 stands for words of no item."""

    ids: list[object]
    codes: dict[str, int]
    words: list[np.ndarray]
    answers: list[int]


def read_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Items:
    """The benchmark's items with any word. The answer is the last sentence, given by its length."""
    codes: dict[str, int] = {}
    ids, words, answers = [], [], []
    for item, text in benchmark.where(F.col(text_col).isNotNull()).select(id_col, text_col).orderBy(id_col, text_col).collect():
        if found := words_of(text):
            ids.append(item)
            words.append(np.array([codes.setdefault(w, len(codes) + 1) for w in found]))
            answers.append(len(next(s for x in reversed(SENTENCE.split(text)) if (s := words_of(x)))))
    return Items(ids, codes, words, answers)


def coded(docs: DataFrame, items: Items, id_col: str, text_col: str) -> DataFrame:
    """Each document as the codes of its words: little-endian numbers of ``code_type`` bytes."""
    rows = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col), F.col(text_col))
    kind, codes, number = rows.schema[id_col].dataType.simpleString(), docs.sparkSession.sparkContext.broadcast(items.codes), code_type(items)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = codes.value.get
        for batch in batches:
            found = [np.fromiter(map(get, words_of(t.as_py()), repeat(0)), number).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=[id_col, "codes"])

    return rows.mapInArrow(code, f"`{id_col}` {kind}, codes binary")


def code_type(items: Items) -> str:
    return "<u2" if len(items.codes) < 1 << 16 else "<u4"


def document_shares(documents: DataFrame, items: Items) -> np.ndarray:
    """The share of documents that each word is in, by code; add-one smoothed."""
    size, number = len(items.codes) + 1, code_type(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(size, np.int64), 0
        for batch in batches:
            for codes in batch.column(0):
                found[np.unique(np.frombuffer(codes.as_py(), number))] += 1
                n += 1
        found[0] = n
        there = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(found[there])], names=["code", "n"])

    counts = np.zeros(size)
    for code, n in documents.select("codes").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n")).collect():
        counts[code] = n
    return (counts + 1) / (counts[0] + 1)


def word_weights(items: Items, shares: np.ndarray) -> np.ndarray:
    """Inverse document frequencies by code; 0 for words that stay out of the matrix."""
    kept = shares <= MOST_SHARE
    for words in items.words:
        kept[np.array(sorted(set(words.tolist()), key=lambda c: shares[c])[:RAREST])] = True
    kept[0] = False
    return np.where(kept, 1 - np.log(shares), 0).astype(np.float32)


def latent_words(documents: DataFrame, items: Items, weights: np.ndarray) -> np.ndarray:
    """The weighted place of each word in latent space, by code.

    With A the TF-IDF matrix of all passages and R a random matrix, tasks add up (A'A)R for
    their passages in one reading. Its product with R gives the leading eigenvectors of A'A,
    which are the right singular vectors of A.
    """
    size, number, width = len(weights), code_type(items), RANK + EXTRA
    start = np.random.default_rng(0).standard_normal((size, width)).astype(np.float32)
    sent = documents.sparkSession.sparkContext.broadcast((weights, start * weights[:, None]))
    columns = [f"s{i}" for i in range(width)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, projected = sent.value
        total = np.zeros((size, width), np.float32)
        held: list[np.ndarray] = []
        passages: list[np.ndarray] = []
        entries = count = 0

        def add() -> None:
            words, passage = np.concatenate(held), np.concatenate(passages)
            begins = np.flatnonzero(np.diff(passage, prepend=-1))
            rows = np.repeat(np.add.reduceat(projected[words], begins), np.diff(begins, append=len(words)), axis=0)
            order = np.argsort(words, kind="stable")
            begins = np.flatnonzero(np.diff(words[order].astype(np.int64), prepend=-1))
            here = words[order][begins]
            total[here] += np.add.reduceat(rows[order], begins) * weight[here, None]
            held.clear()
            passages.clear()

        for batch in batches:
            for codes in batch.column(0):
                words = np.frombuffer(codes.as_py(), number)
                at = np.flatnonzero(weight[words])
                for part in range(0, len(at), ENTRIES):
                    here = at[part : part + ENTRIES]
                    held.append(words[here])
                    passages.append(here // PASSAGE + count)
                    entries += len(here)
                    if entries >= ENTRIES:
                        add()
                        entries = 0
                count += len(words) // PASSAGE + 1
        if entries:
            add()
        there = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(there), *(pa.array(total[there, i].astype(np.float64)) for i in range(width))], names=["code", *columns])

    sums = documents.select("codes").mapInArrow(project, ", ".join(["code long", *(f"{c} double" for c in columns)]))
    found = np.zeros((size, width))
    for row in sums.groupBy("code").agg(*(F.sum(c) for c in columns)).collect():
        found[row[0]] = row[1:]
    inner = start.T.astype(float) @ found
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    good = values > max(values.max(), 1e-30) * 1e-9
    left, _, _ = np.linalg.svd(found @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return (left[:, :RANK] * weights[:, None]).astype(np.float32)


def in_order(item: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence of an item and some words.

    ``item`` has a number for each of its words, with a bit set at each of the word's places;
    one pass over the words updates the whole row of the usual table at once.
    """
    full = (1 << length) - 1
    row = full
    for w in words:
        if places := item.get(w):
            same = row & places
            row = (row + same | row - same) & full
    return length - row.bit_count()


class Matcher:
    """Finds a benchmark's items in coded documents."""

    def __init__(self, items: Items, latent: np.ndarray):
        self.items, self.latent = items, latent
        self.places = [self.bits(w) for w in items.words]
        self.answers = [self.bits(w[-n:]) for w, n in zip(items.words, items.answers, strict=True)]
        #: items by the size of window that holds them (a window moves by a quarter of its size):
        #: the weighted words a window needs to hold each, their places in the list, vectors, norms
        self.windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        self.weighted = latent.any(1)
        sizes = np.array([max(SMALLEST_WINDOW, 1 << int(np.ceil(np.log2(len(w) * 4 / 3)))) for w in items.words])
        for size in np.unique(sizes):
            here = np.flatnonzero(sizes == size)
            vectors = np.stack([latent[items.words[i]].sum(0) for i in here])
            # The check lets a fifth of an item's words be missing, all of them weighted ones at worst.
            needed = np.array([max(1, self.weighted[items.words[i]].sum() - int((1 - LEAST_OVERLAP) * len(items.words[i]) + 1e-9)) for i in here])
            self.windows[int(size)] = needed, here, np.ascontiguousarray(vectors.T), np.linalg.norm(vectors, axis=1)
        self.steps = sizes // 4
        #: one bit for each item and weighted word, and how many of its own ones an item needs in a window
        self.own = np.zeros((len(items.words), len(latent) // 8 + 1), np.uint8)
        for row, words in zip(self.own, items.words, strict=True):
            mine = np.unique(words)
            np.bitwise_or.at(row, mine >> 3, (self.weighted[mine] << (mine & 7)).astype(np.uint8))
        self.needed = np.array([self.weighted[np.unique(w)].sum() - int((1 - LEAST_OVERLAP) * len(w) + 1e-9) for w in items.words], np.int64)

    @staticmethod
    def bits(words: np.ndarray) -> dict[int, int]:
        out: dict[int, int] = {}
        for i, w in enumerate(words.tolist()):
            out[w] = out.get(w, 0) | 1 << i
        return out

    def find(self, codes: np.ndarray) -> dict[int, float]:
        """Items in a document, by their place in the list, with the share of their words found."""
        found: dict[int, float] = {}
        at = np.flatnonzero(self.weighted[codes])
        items, begins = self.close(codes, at)
        low, high = np.maximum(begins - self.steps[items], 0), np.minimum(begins + 5 * self.steps[items], len(codes))
        for k in self.enough(codes[at], items, np.searchsorted(at, low), np.searchsorted(at, high)).tolist():
            item = int(items[k])
            share = self.check(item, codes[low[k] : high[k]])
            if share > found.get(item, 0.0):
                found[item] = share
        return found

    def enough(self, words: np.ndarray, items: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Which pairs of an item and a stretch of a document's weighted words have so many of the
        item's different words that the order check can succeed."""
        order = np.argsort(words, kind="stable")
        again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
        before = np.full(len(words), -1)
        before[order[again + 1]] = order[again]
        out = []
        for part in range(0, len(items), PAIRS):
            item, start, size = (x[part : part + PAIRS] for x in (items, first, last - first))
            pair = np.repeat(np.arange(len(item)), size)
            place = np.arange(len(pair)) + np.repeat(start - np.cumsum(size) + size, size)
            word = words[place]
            # A word counts where the stretch has it first.
            counts = (self.own[item[pair], word >> 3] >> (word & 7) & 1).astype(bool) & (before[place] < start[pair])
            out.append(np.flatnonzero(np.bincount(pair[counts], minlength=len(item)) >= self.needed[item]) + part)
        return np.concatenate(out) if out else np.zeros(0, np.int64)

    def close(self, codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and the begins of windows that are close to them in latent space; ``at`` are the
        places of weighted words."""
        out = [np.zeros((2, 0), np.int64)]
        vectors = np.concatenate((self.latent[codes[at]], self.latent[:1]))
        for size, (needed, items, targets, lengths) in self.windows.items():
            step = size // 4
            begins = np.arange(0, len(codes), step)
            first, last = np.searchsorted(at, begins), np.searchsorted(at, begins + size)
            held = np.flatnonzero(last - first >= needed.min())
            for part in range(0, len(held), ENTRIES):
                here = held[part : part + ENTRIES]
                sums = np.add.reduceat(vectors, np.stack((first[here], last[here]), 1).ravel())[::2]
                norms = np.linalg.norm(sums, axis=1)
                near = sums @ targets >= np.maximum(LEAST_COSINE * norms[:, None], LEAST_PART * lengths) * lengths
                near &= (last - first)[here, None] >= needed
                window, item = np.nonzero(near)
                out.append(np.stack((items[item], begins[here[window]])))
        items, begins = np.concatenate(out, axis=1)
        return items, begins

    def check(self, item: int, words: np.ndarray) -> float:
        """The share of an item's words found in order, or 0 if too few or without the answer."""
        length, places = len(self.items.words[item]), self.places[item]
        near = [w for w in words.tolist() if w in places]
        if len(near) < LEAST_OVERLAP * length:
            return 0.0
        share, answer = in_order(places, length, near) / length, self.items.answers[item]
        if share < LEAST_OVERLAP or in_order(self.answers[item], answer, near) < LEAST_ANSWER * answer:
            return 0.0
        return share


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items that occur in documents: the document's id, the item's id and overlap.

    overlap is the share of the item's words found in order, at least 0.8. Items and texts that
    are null or have no word match nothing. A repeated document or item gives repeated rows;
    null ids are kept. An empty table on either side gives no rows.
    """
    spark, items = docs.sparkSession, read_items(benchmark, item_col, item_text_col)
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    documents = materialize(coded(docs, items, id_col, text_col), "coded")
    shares = document_shares(documents, items)
    latent = latent_words(documents, items, word_weights(items, shares))
    sent, number = spark.sparkContext.broadcast((items, latent)), code_type(items)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(*sent.value)
        for batch in batches:
            found = [(row, matcher.items.ids[item], share) for row, codes in enumerate(batch.column(1)) for item, share in matcher.find(np.frombuffer(codes.as_py(), number)).items()]
            row, item, share = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), pa.array(item, item_type), pa.array(share, pa.float64())], names=[id_col, "item_id", "overlap"])

    item_type = pa.int64() if kinds[1] in ("int", "bigint", "smallint", "tinyint") else pa.string()
    return documents.mapInArrow(match, f"`{id_col}` {kinds[0]}, item_id {'long' if item_type == pa.int64() else 'string'}, overlap double")

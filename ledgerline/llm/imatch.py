"""Document fingerprints by I-Match with randomised lexicon subsets.

The lexicon holds the terms whose document frequency lies in a band: rarer ones (typing
errors, names) and commoner ones (function words) say little about a text. Each term belongs
to some of 120 random subsets of the lexicon. They come in twelve sizes, from every second
term to one in thousands, so that short and long texts both have subsets that see only a few
of their terms and survive an edit.
A text's fingerprint lists, for each subset, a hash of its distinct terms there. The hash adds
up the terms' own hashes, which gives the same as hashing them in sorted order would:
one number for one set of terms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZES, ALIKE = 12, 10
SUBSETS = SIZES * ALIKE
#: Share of documents that a lexicon term may be in. The lower bound also bounds the lexicon:
#: it has at most (mean distinct terms of a document) / LEAST_SHARE terms.
LEAST_SHARE, MOST_SHARE = 1 / 2000, 1 / 5
COUNTED_TERMS = 500_000
TERMS = re.compile(r"[^\W_]+")
EMPTY = b"----"
HASH_BITS = 28


def terms_of(text: str) -> set[str]:
    return set(TERMS.findall(text.lower()))


def term_id(term: str) -> int:
    return xxhash.xxh64_intdigest(term.encode("utf-8"))


def lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE, text_col: str = "text") -> np.ndarray:
    """Hashes of the terms in the band, sorted; document frequencies cover every row."""
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def given() -> pa.RecordBatch:
            ids = np.fromiter(map(term_id, found), np.uint64, len(found)).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(list(found.values()), pa.int64())], names=["term", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(terms_of(text.as_py()))
                if len(found) > COUNTED_TERMS:
                    yield given()
                    found.clear()
        yield given()

    total = rows.count()
    counts = rows.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    band = counts.where((F.col("n") >= least * total) & (F.col("n") <= most * total)).select("term").toPandas()
    return np.sort(band["term"].to_numpy(np.int64).view(np.uint64))


class Fingerprints:
    """Fingerprints of texts over one lexicon."""

    def __init__(self, lexicon: np.ndarray):
        self.lexicon = lexicon
        draws = np.random.default_rng(20240229).integers(1, 1 << 63, SUBSETS, np.uint64) | np.uint64(1)
        mixed = lexicon ^ (lexicon >> np.uint64(29))
        members = [np.flatnonzero(((mixed * factor) >> np.uint64(40)) < (1 << 24) >> (1 + k // ALIKE)) for k, factor in enumerate(draws)]
        terms = np.concatenate(members)
        #: the subsets of each term, term after term, with the end of each term's share and its length
        self.subsets = np.repeat(np.arange(SUBSETS), [len(m) for m in members])[np.argsort(terms, kind="stable")]
        self.shares = np.bincount(terms, minlength=len(lexicon))
        self.ends = np.cumsum(self.shares)
        #: parts of the terms' hashes, small enough for sums of millions to be exact
        self.hashes = (lexicon >> np.uint64(64 - HASH_BITS)).astype(float)
        self.known: dict[str, int] = {}

    def places(self, terms: list[str]) -> list[int]:
        """The terms' places in the lexicon, or -1."""
        if not len(self.lexicon):
            return [-1] * len(terms)
        ids = np.fromiter(map(term_id, terms), np.uint64, len(terms))
        at = np.minimum(np.searchsorted(self.lexicon, ids), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == ids, at, -1).tolist()

    def of(self, text: str) -> str:
        """120 hashes of four hex digits; four dashes for a subset with none of the text's terms.

        A text without any lexicon term has a hash of all its terms, or of the text itself if
        it has none, in every place, so that only a text with the same terms is like it.
        """
        terms, known = terms_of(text), self.known
        new = [t for t in terms if t not in known]
        if len(known) + len(new) > COUNTED_TERMS:
            known.clear()
            new = list(terms)
        if new:
            known.update(zip(new, self.places(new), strict=True))
        places = np.fromiter(map(known.__getitem__, terms), np.int64, len(terms))
        places = places[places >= 0]
        if not len(places):
            return f"{xxhash.xxh64_intdigest(' '.join(sorted(terms)) or text) & 0xFFFF:04x}" * SUBSETS
        shares = self.shares[places]
        upto = np.cumsum(shares)
        subsets = self.subsets[np.repeat(self.ends[places] - upto, shares) + np.arange(upto[-1])]
        sums = np.bincount(subsets, np.repeat(self.hashes[places], shares), SUBSETS).astype(np.int64)
        hashes = np.frombuffer((sums >> HASH_BITS - 16).astype(">u2").tobytes().hex().encode(), "S4")
        return np.where(np.bincount(subsets, minlength=SUBSETS) > 0, hashes, EMPTY).tobytes().decode()


def likeness(a: str, b: str) -> float:
    """Share of equal hashes among the subsets that see a term of either text.

    Subsets of a size at which all of them see terms are too large to survive an edit and
    don't count, unless that holds for every size.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(f.encode(), "S4").reshape(SIZES, ALIKE) for f in (a, b))
    seen = (x != EMPTY) | (y != EMPTY)
    count, equal = seen.sum(1), (seen & (x == y)).sum(1)
    told = (count > 0) & (count < ALIKE)
    if not told.any():
        told = count > 0
    return float(equal[told].sum() / count[told].sum())


def fingerprint_texts(docs: DataFrame, lexicon: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and fingerprint of every row; a null text counts as an empty one."""
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind, sent = rows.schema[id_col].dataType.simpleString(), docs.sparkSession.sparkContext.broadcast(lexicon)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints(sent.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([prints.of(t.as_py()) for t in batch.column(1)], pa.string())], names=[id_col, "fingerprint"])

    return rows.mapInArrow(hashed, f"`{id_col}` {kind}, fingerprint string")

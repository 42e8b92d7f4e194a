"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A 64-bit fingerprint is seen as a ring of eight segments of a byte. If two fingerprints
differ in at most d bits, there is a segment from which every chain of l segments onwards
differs in at most l * d / 8 bits. Such a chain starts with equal segments, and then with
segments of which all but one are equal: these bytes are the keys under which candidates
meet. Among those, pairs that break the budget of a longer chain are dropped, and only the
rest are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.session import materialize

SEGMENTS = 8
SEED = 42
#: Fingerprints compared in one go. Keys with more are split in blocks, and every two blocks meet.
BLOCK = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words split at ASCII white space. A text with fewer words than a
    shingle is one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and fingerprint (``simhash``, a signed long with the same bits) of every row."""
    rows = docs.select(F.col(id_col), F.col(text_col))
    kind = rows.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=[id_col, "simhash"])

    return rows.mapInArrow(hashed, f"`{id_col}` {kind}, simhash long")


def bits_of(start: int, segments: list[int]) -> int:
    """The bits of some segments, counted round the ring from ``start``, as a signed long."""
    mask = sum(0xFF << 8 * ((start + s) % SEGMENTS) for s in segments)
    return mask - (1 << 64) if mask >> 63 else mask


def chain_keys(distance: int) -> list[tuple[int, int]]:
    """(start, bits that must be equal) such that any pair in reach agrees on one of them."""
    if not 0 <= distance < SEGMENTS:
        raise ValueError(f"the distance must be from 0 to {SEGMENTS - 1}")
    budget = [n * distance // SEGMENTS for n in range(1, SEGMENTS + 1)]
    equal, but_one = budget.count(0), sum(b <= 1 for b in budget)
    if equal == SEGMENTS:
        return [(0, bits_of(0, list(range(SEGMENTS))))]
    return [(i, bits_of(i, [s for s in range(but_one) if s != left_out])) for i in range(SEGMENTS) for left_out in range(equal, but_one)]


def joined(prints: np.ndarray, start: int, distance: int) -> list[tuple[np.uint64, np.uint64]]:
    """Links that join all fingerprints connected within ``distance``; one fewer than they are."""
    chains = [(np.uint64(bits_of(start, list(range(n))) % (1 << 64)), n * distance // SEGMENTS) for n in range(3, SEGMENTS)]
    links, rest = [], prints.view(np.uint64)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            apart = rest ^ here
            near = np.arange(len(rest))
            for bits, most in chains:
                near = near[np.bitwise_count(apart[near] & bits) <= most]
            near = near[np.bitwise_count(apart[near]) <= distance]
            if len(near):
                links += [(here, x) for x in rest[near]]
                reached += list(rest[near])
                rest = np.delete(rest, near)
    return links


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links a < b between different fingerprints that join all those within ``distance`` bits.

    ``prints`` has one row for each fingerprint (``simhash``). No pairs of a group are listed:
    n fingerprints that hang together give at most n - 1 links for each key they share.
    """
    keys = F.array(*(F.struct(F.lit(s).alias("start"), F.xxhash64(F.lit(i), F.col("simhash").bitwiseAND(F.lit(m))).alias("key")) for i, (s, m) in enumerate(chain_keys(distance))))
    dealt = prints.select("simhash", F.explode(keys).alias("k")).select("simhash", "k.*")
    shared = dealt.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("simhash", F.lit(1)), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("own", other).alias("x"), F.greatest("own", other).alias("y")))
    # Spark takes the exploded keys for no larger than the fingerprints, and would broadcast them all.
    groups = dealt.join(shared.hint("merge"), "key").withColumn("blocks", blocks).withColumn("own", own).select("simhash", "start", "key", F.explode(meets).alias("m"))
    groups = groups.select("simhash", "start", F.xxhash64("key", "m.x", "m.y").alias("meeting"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def links(at: np.ndarray, start: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1], [True])))
            out = [pair for i, j in zip(cuts[:-1], cuts[1:], strict=True) for pair in joined(np.unique(found[i:j]), int(start[i]), distance)]
            a, b = np.array(out, np.uint64).view(np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

        for batch in batches:
            at, start, found = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("meeting", "start", "simhash"))
            if not len(at):
                continue
            last = int(np.searchsorted(at, at[-1]))  # the last meeting may go on in the next batch
            if last or held and held[0][0][0] != at[0]:
                yield links(*(np.concatenate([*(h[i] for h in held), x[:last]]) for i, x in enumerate((at, start, found))))
                held = []
            held.append((at[last:], start[last:], found[last:]))
        if held:
            yield links(*(np.concatenate([h[i] for h in held]) for i in range(3)))

    return groups.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, distance: int = 3, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: the id, fingerprint (16 hex digits) and component_id, the
    least id of its group. Null texts and texts without words have fingerprint zero and are
    linked like any other. Null ids are grouped but never name a group unless it has no other
    id. Repeated rows are kept. An empty table gives no rows. Documents are grouped by
    fingerprint first, so exact copies, however many, are compared once.
    """
    prints = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = prints.groupBy("simhash").agg(F.min(id_col).alias("_first"))
    found = components(near_links(nodes.select("simhash"), distance))
    # These tables grow with the documents, but their files look small enough for a broadcast.
    labelled = nodes.join(found.hint("merge"), F.col("simhash") == F.col("node"), "left").select("simhash", "_first", F.coalesce("component", "simhash").alias("component"))
    labelled = materialize(labelled, "labels")
    least = labelled.groupBy("component").agg(F.min("_first").alias("component_id"))
    groups = labelled.join(least.hint("merge"), "component").select("simhash", "component_id")
    return prints.join(groups.hint("merge"), "simhash").select(id_col, F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")

"""Language identification by rank-order n-gram profiles.

A profile is the list of a language's most frequent letter n-grams, most frequent first. A
text's own list is compared to each profile: every n-gram costs the distance between its two
places, or the profile's length if the profile lacks it. The least total distance wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400
UNKNOWN = "und"
#: Characters counted in one go, and distinct n-grams held before a task passes them on. They
#: bound a worker's memory; the counts don't depend on them.
CHUNK_CHARS, GRAMS_HELD = 1 << 19, 2_000_000
#: An n-gram is one number of three 21-bit fields. No letter has this code, which marks a pair.
CODE_BITS, PAIR = 21, (1 << 21) - 1

Counts = tuple[np.ndarray, np.ndarray]


@cache
def letters() -> np.ndarray:
    """By code point: the code point itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.int64)


def summed(grams: np.ndarray, times: np.ndarray) -> Counts:
    """Each n-gram once, in order, with the sum of its times."""
    order = np.argsort(grams)
    grams, times = grams[order], times[order]
    starts = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[starts], np.add.reduceat(times, starts) if len(starts) else times


def added(parts: list[Counts]) -> Counts:
    return parts[0] if len(parts) == 1 else summed(*map(np.concatenate, zip(*parts, strict=True)))


def counted(text: str) -> Counts:
    """The n-grams of one to three letters in a text, each once and in order, and their counts.

    Whatever is no letter ends a word; a word's start and end count as a letter 0 in n-grams of
    two and three.
    """
    text, parts = f" {text.lower()} ", []
    for at in range(0, len(text) - 1, CHUNK_CHARS):
        # One more character on either side: each letter is the middle of an n-gram of three.
        here = letters()[np.frombuffer(text[max(0, at - 1) : at + CHUNK_CHARS + 1].encode("utf-32-le"), np.uint32)]
        pairs = here[:-1] << CODE_BITS | here[1:]
        middle = np.flatnonzero(here[1:-1])
        triples = here[middle] << 2 * CODE_BITS | pairs[middle + 1]
        own = pairs[1 if at else 0 :]
        grams = np.concatenate((here[1:-1][middle], own[own > 0] | PAIR << 2 * CODE_BITS, triples))
        grams.sort()
        starts = np.flatnonzero(np.diff(grams, prepend=-1))
        parts.append((grams[starts], np.diff(starts, append=len(grams))))
    return added(parts)


def profiles(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", size: int = PROFILE) -> dict[str, list[int]]:
    """The n-grams of each language's texts, most frequent first, over all rows with text and language.

    Counts are added up per task before they are shuffled. The result is bounded by the number
    of languages times ``size``. Ties are put in the order of the n-grams' numbers.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: defaultdict[str, list[str]] = defaultdict(list)
        waiting: defaultdict[str, int] = defaultdict(int)
        found: dict[str, Counts] = {}

        def take(lang: str) -> None:
            new = counted(" ".join(texts.pop(lang)))
            found[lang] = added([found[lang], new]) if lang in found else new
            waiting[lang] = 0

        def given() -> Iterator[pa.RecordBatch]:
            for lang, (grams, times) in found.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(times)], names=["lang", "gram", "n"])
            found.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                texts[lang].append(text.as_py())
                waiting[lang] += len(texts[lang][-1])
                if waiting[lang] >= CHUNK_CHARS:
                    take(lang)
            if sum(len(grams) for grams, _ in found.values()) > GRAMS_HELD:
                yield from given()
        for lang in list(texts):
            take(lang)
        yield from given()

    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= size)
    out: dict[str, list[int]] = {}
    for r in top.orderBy("lang", "place").collect():
        out.setdefault(r.lang, []).append(r.gram)
    return out


class Languages:
    """Out-of-place distances of a text to every profile."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE):
        self.names, self.size = sorted(profiles), size
        self.ids = np.unique(np.concatenate([np.array(profiles[n], np.int64) for n in self.names])) if self.names else np.empty(0, np.int64)
        #: place of each n-gram in each profile; the last column stands for n-grams that no profile has
        self.places = np.full((len(self.names), len(self.ids) + 1), -1, np.int64)
        for row, name in zip(self.places, self.names, strict=True):
            row[np.searchsorted(self.ids, profiles[name])] = np.arange(len(profiles[name]))

    def predict(self, text: str | None) -> tuple[str, float]:
        grams, times = counted(text or "")
        if not len(grams) or not len(self.ids):
            return UNKNOWN, 0.0
        best = grams[np.argsort(-times, kind="stable")[: self.size]]
        at = np.searchsorted(self.ids, best)
        at[self.ids[np.minimum(at, len(self.ids) - 1)] != best] = len(self.ids)
        places = self.places[:, at]
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(best)))).sum(1)
        winner = int(np.argmin(apart))
        return self.names[winner], float(1 - apart[winner] / (self.size * len(best)))


def language_of(text: Column, known: dict[str, list[int]]) -> Column:
    """A text's lang_pred and score as a struct; see ``identify_languages``."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages = Languages(known)
        for texts in batches:
            yield pd.DataFrame([languages.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, known: dict[str, list[int]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: the id, lang_pred and score, one row per input row.

    score is 1 for a text whose list equals the profile and 0 for one that shares nothing with
    it. Texts that are null or have no letter, and all texts if there are no profiles, get
    ``und`` and 0. Equal distances go to the first language by name. ``known`` comes from
    ``profiles`` and is sent to every task; it holds a few hundred numbers per language.
    """
    return docs.select(F.col(id_col), language_of(F.col(text_col), known).alias("_language")).select(id_col, "_language.*")

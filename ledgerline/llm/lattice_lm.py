"""Document likelihood from subword lattices and corpus counts.

A word's spelling probability sums over all ways to cut it into pieces of an existing
vocabulary: the forward recursion runs over the lattice of pieces in log space. Piece scores
come from the corpus. The probability of a word smooths its corpus count towards its
spelling probability, so a word never seen is as likely as it is well formed.

A text is scored with its own word frequencies summed out: each further use of a word is
likelier than the first, by a Dirichlet prior around the corpus probabilities. This needs the
counts of a text's words only, not their order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import PIECES, ByteBpe
from ledgerline.session import materialize

#: Words sent to every task with their counts; all others are looked up by a join.
FREQUENT = 1 << 17
#: Distinct words a worker counts or remembers at once.
HELD_WORDS = 300_000
#: How many words of prior text the corpus weighs as much as.
PRIOR_WORDS = 1500.0


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return text.encode("utf-8").lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """Each distinct word of the column ``text`` (binary ``word``) and its count ``n`` in the
    rows where ``learnt`` is true, which may be 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def given() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text, learnt in zip(*batch.columns, strict=True):
                words = words_of(text.as_py())
                if learnt.as_py():
                    found.update(words)
                else:
                    found.update(dict.fromkeys(words, 0))
                if len(found) > HELD_WORDS:
                    yield given()
                    found.clear()
        yield given()

    return texts.select("text", "learnt").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_counts(words: DataFrame, vocabulary: str) -> dict[bytes, int]:
    """In how many places the vocabulary's own segmentation uses each piece in the words.

    Each word counts once, however frequent: the scores are for spelling words that are rare
    or new, and those resemble other rare words. At most one number per piece of the vocabulary comes back.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ByteBpe(vocabulary).ranks, special_tokens={})
        found: Counter[int] = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                found.update(encoding.encode_ordinary(word.decode("utf-8")))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], names=["piece", "n"])

    counted = words.select("word").mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    pieces = {i: piece for piece, i in ByteBpe(vocabulary).ranks.items()}
    return {pieces[r.piece]: r.n for r in counted.collect()}


class Lattice:
    """Log probabilities of spellings under a unigram model over pieces."""

    def __init__(self, counts: dict[bytes, int], vocabulary: ByteBpe, stop: float = 0.3):
        """counts: uses of each piece, smoothed by one. stop: probability that a word ends after a piece."""
        total = math.log((sum(counts.values()) + len(vocabulary.ranks)) / (1 - stop))
        self.scores = {piece: math.log(counts.get(piece, 0) + 1) - total for piece in vocabulary.ranks}
        self.longest, self.end = max(map(len, self.scores)), math.log(stop / (1 - stop))

    def log_probability(self, word: bytes) -> float:
        """Natural log of the summed probability of all segmentations."""
        score, forward = self.scores.get, [0.0]
        for end in range(1, len(word) + 1):
            ways = [forward[start] + s for start in range(max(0, end - self.longest), end) if (s := score(word[start:end])) is not None]
            best = max(ways)
            forward.append(best if len(ways) == 1 else best + math.log(sum(math.exp(w - best) for w in ways)))
        return forward[-1] + self.end


def spelt_words(words: DataFrame, pieces: dict[bytes, int], vocabulary: str) -> DataFrame:
    """The words and counts with ``spelt``, the log probability of the spelling."""
    sent = words.sparkSession.sparkContext.broadcast(pieces)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(sent.value, ByteBpe(vocabulary))
        for batch in batches:
            found = [lattice.log_probability(w) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=["word", "n", "spelt"])

    return words.select("word", "n").mapInArrow(spell, "word binary, n long, spelt double")


def repeated(mass: float, times: int) -> float:
    """Log of the weight of using a word ``times`` times, given its prior weight ``mass``."""
    return math.log(mass) if times == 1 else math.lgamma(mass + times) - math.lgamma(mass)


def score_texts(docs: DataFrame, training: Column, vocabulary: str, prior: float = PRIOR_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model learnt from the rows where ``training`` is true.

    Returns the id, n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score (log10 probability under add-one word counts) and score (log10
    probability under the lattice model). One row per input row; a null text is an empty one,
    of one token. Without training rows every word is unknown. Null ids and repeated rows are
    scored like others; an empty table gives no rows.

    The most frequent words are scored where the text is read. The others, which none of the
    texts can make hot, are joined to their counts.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = materialize(word_counts(docs.select(text.alias("text"), training.alias("learnt"))), "counted")
    ends = docs.where(training).count()
    seen = counted.where("n > 0")
    words = materialize(spelt_words(counted, piece_counts(seen, vocabulary), vocabulary), "words")
    sums = seen.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") == 1, 1))).first()
    distinct, total, once = sums[0] + (ends > 0), sums[1] + ends, sums[2] + 1
    kind = docs.schema[id_col].dataType.simpleString()
    base_total = math.log(total + distinct + 1)
    end_p = (ends + 1) / (total + once + 1)
    top = words.where("n > 0").orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    chance = prior * (top["n"] + once * np.exp(top["spelt"])) / (total + once + 1)
    sent = spark.sparkContext.broadcast({bytes(w): x for w, *x in zip(top["word"], np.log(top["n"] + 1) - base_total, chance, strict=True)})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = sent.value
        for batch in batches:
            rows, rare = [], []
            for text in batch.column(1):
                found = Counter(words_of(text.as_py()))
                n = found.total() + 1
                known, base_sum, score_sum, others = int(ends > 0), math.log(ends + 1) - base_total, repeated(prior * end_p, 1), []
                for word, times in found.items():
                    if known_word := common.get(word):
                        known += times
                        base_sum += times * known_word[0]
                        score_sum += repeated(known_word[1], times)
                    else:
                        others.append({"word": word, "times": times})
                score_sum -= math.lgamma(prior + n) - math.lgamma(prior)
                rows.append((n, known, base_sum, score_sum))
                rare.append(others)
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns, pa.array(rare, RARE)], names=[id_col, "_text", "n_tokens", "n_known", "base", "score", "rare"])

    # Rows with the same id and text have the same score: they are summed together and told
    # apart again by their number, so ids needn't be unique.
    same = [id_col, "_text"]
    rows = docs.select(F.col(id_col), text.alias("text"), F.unhex(F.md5(text)).alias("_text"))
    scored = materialize(rows.mapInArrow(score, f"`{id_col}` {kind}, _text binary, n_tokens long, n_known long, base double, score double, rare array<struct<word:binary,times:int>>"), "scored")
    rare = scored.select(*same, F.explode("rare").alias("r")).select(*same, "r.*").join(words, "word")
    count = F.col("n")
    # Probabilities of very long words underflow as numbers, so their logs are added.
    spelling = F.log(F.lit(float(once))) + F.col("spelt")
    weight = F.when(count > 0, F.log(count + F.exp(spelling))).otherwise(spelling) - math.log(total + once + 1) + math.log(prior)
    further = F.aggregate(F.sequence(F.lit(1), F.col("times") - 1), F.lit(0.0), lambda s, i: s + F.log(F.exp("_weight") + i))
    times = F.col("times")
    rare = rare.withColumn("_weight", weight).select(
        *same, F.lit(0).alias("rows"), F.lit(0).alias("n_tokens"), F.when(count > 0, times).otherwise(0).alias("n_known"), (times * (F.log(count + 1) - base_total)).alias("base"), (F.col("_weight") + F.when(times > 1, further).otherwise(0.0)).alias("score")
    )
    parts = scored.select(*same, F.lit(1).alias("rows"), "n_tokens", "n_known", "base", "score").union(rare)
    whole = parts.groupBy(*same).agg(*(F.sum(c).alias(c) for c in ("rows", "n_tokens", "n_known", "base", "score")))
    copies = whole.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    share = lambda c: F.col(c) / F.col("rows")
    return copies.select(id_col, share("n_tokens").cast("long").alias("n_tokens"), share("n_known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), (share("base") / math.log(10)).alias("base_score"), (share("score") / math.log(10)).alias("score"))


RARE = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int32())]))

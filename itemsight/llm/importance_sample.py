"""Draws the documents that look most like a target text collection.

Words and runs of words are hashed into buckets.  A bucket's gain says how much
more frequent it is in the target than in the corpus; a document's weight is
the sum of the gains of its features.  With random noise of the Gumbel
distribution added, the highest scores are a draw without replacement in
proportion to the weights.  The last score of the draw is found by counting
around random pivot keys, so only the drawn documents are ever sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.llm.common import read_table, store
from itemsight.llm.memo import Memo
from itemsight.operators.ranking import global_rank

#: Hash buckets, longest run of words that is a feature, and the factor by which gains and noise become whole numbers.
BUCKETS, RUN, SCALE = 10_000, 3, 1000
#: Pivot keys that are counted around at once.
PIVOTS = 32

#: A-Z become a-z; ASCII characters other than letters and digits separate words.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _crc_steps(longest: int = 64) -> np.ndarray:
    """Tables that carry a CRC-32 over 0 to ``longest - 1`` further zero bytes,
    one per byte of the checksum."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = (byte >> np.uint32(1)) ^ np.where(byte & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    steps = np.zeros((longest, 4, 256), np.uint32)
    steps[0] = np.arange(256, dtype=np.uint32) << (np.uint32(8) * np.arange(4, dtype=np.uint32)[:, None])
    for i in range(1, longest):
        steps[i] = byte[steps[i - 1] & np.uint32(255)] ^ (steps[i - 1] >> np.uint32(8))
    return steps


class FeatureHasher:
    """Buckets of all runs of 1 to ``run`` consecutive words of a text."""

    def __init__(self, buckets: int = BUCKETS, run: int = RUN):
        self.buckets, self.run, self.steps = buckets, run, _crc_steps()
        #: Checksum of a word and of a space with the word, and the length of the latter.
        self.words = Memo(self._word, entries=200_000, longest=40)

    @staticmethod
    def _word(word: bytes) -> tuple[int, int, int]:
        return zlib.crc32(word), zlib.crc32(b" " + word), len(word) + 1

    def _append(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Checksums of the joined texts, where ``right`` has ``length`` bytes."""
        left, length = left.copy(), length.copy()
        rest = np.arange(len(left))
        while len(rest):
            step, crc = np.minimum(length[rest], len(self.steps) - 1), left[rest]
            parts = [self.steps[step, i, (crc >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
            left[rest] = parts[0] ^ parts[1] ^ parts[2] ^ parts[3]
            length[rest] -= step
            rest = rest[length[rest] > 0]
        return left ^ right

    def __call__(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of words, and the bucket of every feature, repeats included."""
        words = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()
        if not words:
            return 0, np.zeros(0, np.int64)
        table = np.array([self.words[word] for word in words], np.int64)
        alone, spaced, length = table[:, 0].astype(np.uint32), table[:, 1].astype(np.uint32), table[:, 2]
        found = [alone]
        for n in range(1, min(self.run, len(words))):
            found.append(self._append(found[-1][:-1], spaced[n:], length[n:]))
        return len(words), np.concatenate(found).astype(np.int64) % self.buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS, run: int = RUN) -> np.ndarray:
    """Number of features per bucket over all texts; every task adds up its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = FeatureHasher(buckets, run), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch[0]:
                total += np.bincount(hasher(text.as_py())[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    sums = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sums.collect():  # at most one row per bucket
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled logarithm of how much likelier each bucket is in the target,
    every bucket counted once more than it stands there."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(SCALE * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Scaled Gumbel noise that depends on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-SCALE * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def document_scores(docs: DataFrame, gains: np.ndarray, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = FeatureHasher(len(gains))
        for batch in batches:
            rows = []
            for key, text in zip(batch[0].to_pylist(), batch[1]):
                words, found = hasher(text.as_py())
                weight = int(gains[found].sum())
                rows.append((key, words, len(found), weight, weight + noise(key, seed)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(weigh, ", ".join(f"{name} long" for name in names))


def kth_key(rows: DataFrame, key: Column, k: int) -> Column:
    """The ``k``-th smallest sort key, a struct, of rows that number at least
    ``k``.  The rows below and at each of a few random keys are counted, which
    narrows the range for the next keys, until one of them is the key sought."""
    rows = rows.select(key.alias("key"))
    fields, above, below, turn = rows.schema["key"].dataType.fields, F.lit(True), F.lit(True), 0
    while True:
        turn += 1
        drawn = rows.where(above & below).orderBy(F.xxhash64("key", F.lit(turn))).limit(PIVOTS).distinct().collect()
        pivots = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row["key"], fields)]) for row in drawn]
        less = rows.agg(*[F.count_if(F.col("key") < pivot) for pivot in pivots]).first()
        same = rows.agg(*[F.count_if(F.col("key") == pivot) for pivot in pivots]).first()
        for smaller, equal, pivot in sorted(zip(less, same, pivots), key=lambda found: found[0]):
            if smaller >= k:
                below = F.col("key") < pivot
                break
            if smaller + equal >= k:
                return pivot
            above = F.col("key") > pivot


def draw_documents(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document: ``percent``
    of those with at least ``min_words`` words are drawn and ranked from 1 by
    score, then id; the others have no rank.

    A null text has no words.  A null id comes after all others.  Repeated rows
    are documents of their own with equal scores, of which the draw may take
    some.  Other columns are ignored; ``target`` needs ``text_col`` alone.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    scores = store(document_scores(docs, gains, seed, id_col, text_col), "scores")
    enough = F.col("n_words") >= min_words
    size = scores.where(enough).count() * percent // 100
    result = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not size:
        return scores.select(*result, undrawn)
    key = F.struct((-F.col("score")).alias("score"), F.col("doc_id").isNull().alias("without"), F.coalesce("doc_id", F.lit(0)).alias("id"))
    drawn = enough & (key <= kth_key(scores.where(enough), key, size))
    ranked = global_rank(scores.where(drawn).select(*result), [("score", True), (F.col("doc_id").isNull(), False), ("doc_id", False)])
    rank = F.when(F.col("rank") <= size, F.col("rank").cast("long")).alias("rank")
    return ranked.select(*result, rank).unionByName(scores.where(~drawn).select(*result, undrawn))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of the documents that is most like the benchmark."""
    return draw_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

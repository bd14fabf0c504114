"""Removing passages that stand more than once in a corpus.

Every string of ``length`` bytes that starts at two or more places is removed
wherever it stands.  As in suffix sorting by bucket refinement, suffixes are
first put into buckets by a short gram, and only buckets with more than one
suffix are refined, by the bucket of longer and longer strings around it.

Not every suffix takes part.  Each string is represented by its anchor, the
gram in it with the smallest hash, which is the same gram wherever the string
stands; neighbouring strings mostly share one.  For the strings around an
anchor two questions settle most cases: what all of them have in common may
stand nowhere else, then none is repeated; or the stretch that they cover may
stand elsewhere as a whole, then all are.  Buckets in which some suffix is not
settled are split further, three times, down to single strings.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from itemsight.llm.common import discard, read_table, shuffle_partitions, store
from itemsight.llm.shingles import mix, powers
from itemsight.session import scratch_path

LENGTH = 400
#: Bytes that a gram has at least.
SHORTEST_GRAM = 40
#: Texts, and keys made from them, that a task holds at a time.
ROWS, HELD_KEYS = 50, 50_000
_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
#: A string's key, its text, the anchor with the distances it stands for, the
#: bucket that it refines, and where it lies if its repetition settles the matter.
KEYS = "key binary, row long, anchor int, low int, high int, bucket long, begin int, end int"


def split_of(length: int) -> int:
    """How many ways the strings around an anchor are split each time: its
    cube is the number of distances between an anchor and a string's start."""
    if length <= SHORTEST_GRAM:
        raise ValueError(f"length must be above {SHORTEST_GRAM}")
    return max(s for s in range(1, length) if s**3 <= length - SHORTEST_GRAM)


class Anchors:
    """Finds the anchors of all strings of a text."""

    def __init__(self, length: int):
        self.length, self.around = length, split_of(length) ** 3
        self.gram = length - self.around + 1
        self.up = self.down = powers(1, 1)

    def __call__(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchors and, for each, the smallest and largest distance to the
        start of a string that it represents."""
        n, w = len(data), self.around
        if n < self.length:
            return (np.zeros(0, np.int64),) * 3
        if n > len(self.up):
            self.up, self.down = powers(_BASE, 2 * n), powers(pow(_BASE, -1, 2**64), 2 * n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * self.up[:n])])
        hashes = mix((sums[self.gram :] - sums[: -self.gram]) * self.down[: n - self.gram + 1])
        # hash above, place below: the smallest value is the leftmost gram of smallest hash
        ranked = np.full(-(-len(hashes) // w) * w, ~np.uint64(0))
        ranked[: len(hashes)] = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
        blocks = ranked.reshape(-1, w)
        before = np.minimum.accumulate(blocks, axis=1).ravel()
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        strings = n - self.length + 1
        anchor = (np.minimum(after[:strings], before[w - 1 : w - 1 + strings]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.concatenate([first[1:], [strings]]) - 1
        return anchor[first], anchor[first] - last, anchor[first] - first


def _covered(size: int, stretches: list[dict]) -> np.ndarray:
    """Which bytes lie in the stretches."""
    change = np.zeros(size + 1, np.int32)
    for stretch in stretches:
        change[stretch["begin"]] += 1
        change[stretch["end"]] -= 1
    return np.cumsum(change)[:size] > 0


def _again(strings: DataFrame) -> DataFrame:
    """The keys that stand at more than one place, with the first of these.
    They are written, so that Spark can split a join with a very common one."""
    first = F.min(F.struct("row", "anchor")).alias("first")
    return store(strings.groupBy("key").agg(F.count("*").alias("places"), first).where("places > 1").drop("places"), "again")


def _items(strings: DataFrame) -> DataFrame:
    """The strings of each text in one list."""
    return strings.groupBy("row").agg(F.collect_set(F.struct("anchor", "low", "high", "bucket")).alias("items"))


def _bucketed(df: DataFrame) -> DataFrame:
    """Write ``df`` in buckets of ``row``, so that joins on it leave the texts
    where they are.  Only the files stay, not the table's entry."""
    spark, name = df.sparkSession, f"texts_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(shuffle_partitions(spark), "row").option("compression", "zstd")
    writer.option("path", scratch_path(spark, "texts")).saveAsTable(name)
    written = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return written


def remove_repeats(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """``document, data, removed`` for every row: its other columns as a
    struct, the UTF-8 bytes left of its text, and the maximal removed runs as
    ``begin, end``.

    A string of ``length`` bytes is repeated if it starts at any other place
    of the input, in the same text or another; all bytes of all repeated
    strings go, overlaps included.  A null text counts as empty, texts below
    ``length`` bytes stay, and of repeated rows each is a place of its own.
    """
    split = split_of(length)
    others = [F.col(f"`{name}`") for name in docs.columns if name != text_col]
    texts = docs.select(F.struct(*others).alias("document"), F.coalesce(text_col, F.lit("")).cast("binary").alias("data"))
    texts = texts.select(F.xxhash64("document", "data").alias("row"), "document", "data")

    def first_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Anchors(length)
        yield from _tables(
            (xxh3_128_digest(data[anchor : anchor + find.gram]), row, anchor, low, high, None, None, None)
            for row, data in _texts(batches)
            for anchor, low, high in zip(*(x.tolist() for x in find(np.frombuffer(data, np.uint8))))
        )

    def stretches(width: int):
        """Keys of what the strings around each anchor cover, for distances in steps of ``width``."""

        def keys(row: int, data: bytes, anchor: int, low: int, high: int, bucket: int) -> Iterator[tuple]:
            near = low // width * width
            begin, end = max(0, anchor - near - width + 1), min(len(data), anchor - near + length)
            yield xxh3_128_digest(data[begin:end], anchor - begin), row, anchor, low, high, bucket, begin, end

        return keys

    def parts(width: int):
        """Keys of what the strings at ``width`` neighbouring distances have in common."""

        def keys(row: int, data: bytes, anchor: int, low: int, high: int, bucket: int) -> Iterator[tuple]:
            for near in range(low // width * width, high + 1, width):
                begin, end = anchor - near, anchor - near - width + 1 + length
                place = (begin, end) if width == 1 else (None, None)
                # equal keys must be different places, so the distance belongs to the key
                yield xxh3_128_digest(data[begin:end], near), row, anchor, max(low, near), min(high, near + width - 1), None, *place

        return keys

    def asked(items: DataFrame, keys) -> DataFrame:
        """The keys that a question yields for the open items."""

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _tables(key for row, data, own in _texts(batches) for item in own for key in keys(row, data, *item.values()))

        return store(texts.select("row", "data").join(items, "row").mapInArrow(ask, KEYS), "strings")

    def common(strings: DataFrame) -> DataFrame:
        """Those that stand at more than one place; each key is a bucket."""
        return strings.join(_again(strings).select("key"), "key").withColumn("bucket", F.xxhash64("key"))

    grams = store(texts.select("row", "data").mapInArrow(first_keys, KEYS), "strings")
    texts = _bucketed(texts.join(_items(common(grams)), "row", "left"))
    discard(grams)
    items, settled, used = texts.where("items is not null").select("row", "items").distinct(), [], []
    for width in (split**3, split**2):
        covered = asked(items, stretches(width))
        strings = store(covered.join(_again(covered), "key", "left"), "settled")
        discard(covered, *used)
        settled.append(strings.where("first is not null"))
        # stretches with one key are equal, so one of them can stand for all against the others of its bucket
        still_open = strings.where("first is null").select("bucket").distinct()
        compared = strings.where("first is null or (row = first.row and anchor = first.anchor)").join(still_open, "bucket")
        used = [asked(_items(compared), parts(width // split))]
        items = _items(common(*used))
    strings = asked(items, parts(1))
    discard(*used)
    settled.append(common(strings))
    places = [found.select("row", F.struct("begin", "end").alias("place")) for found in settled]
    known = reduce(DataFrame.union, places).groupBy("row").agg(F.collect_set("place").alias("known"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                kept, removed = [], []
                for data, known in zip(rows[1].to_pylist(), rows[2].to_pylist()):
                    runs = []
                    if known:
                        gone = _covered(len(data), known)
                        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))).tolist()
                        runs = [{"begin": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
                        data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    kept.append(data)
                    removed.append(runs)
                columns = [rows[0], pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))]
                yield pa.RecordBatch.from_arrays(columns, ["document", "data", "removed"])

    final = texts.select("row", "document", "data").join(known, "row", "left").select("document", "data", "known")
    return final.mapInArrow(cut, final.withColumnRenamed("known", "removed").schema)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of the batches, a few at a time."""
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(i, ROWS).columns))


def _tables(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded size."""
    types = [pa.binary(), pa.int64(), *[pa.int32()] * 3, pa.int64(), pa.int32(), pa.int32()]
    names = [field.split()[0] for field in KEYS.split(", ")]
    while held := list(islice(rows, HELD_KEYS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that
    stand more than once: its ``text``, and the sizes and the hash of its bytes."""
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    text = F.make_valid_utf8(F.col("data").cast("string")).alias("text")  # a character that was cut in two becomes U+FFFD
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["begin"])
    return left.select(
        "document.doc_id",
        (F.octet_length("data") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("data", 256).alias("kept_sha256"),
        text,
    )

"""Token ids of a corpus as Parquet files for selective reads.

One row per document in ascending id order: the ids as a list column beside
narrow columns that say where the document lies in the corpus's id sequence.
Ids are dictionary-encoded where that pays; the narrow columns are delta-encoded.
Small pages with a page index and row groups of bounded size let a reader
fetch one document's ids, or only the positions, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsight.llm.common import read_table, tokenizer_file
from itemsight.llm.word_tokens import word_ids
from itemsight.session import scratch_path

#: Encodings, row groups of 32 MB and pages of 64 KB (which the page index lists).
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(64 << 10),
}
#: Ids gathered before a batch goes on to the writer.
BATCH_IDS = 2_000_000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text with the tokenizer file's content ``tokenizer``,
    append ``end_id`` and write ``doc_id, part, part_start, n_tokens, ids``.

    ``part`` numbers the written parts in id order and ``part_start`` counts
    the ids before a document in its part.  A null text has the end id alone;
    rows with equal ids follow each other ordered by text, a null id comes
    first; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        start, ids, keys, parts = 0, [], [], []

        def batch() -> pa.RecordBatch:
            nonlocal start
            counts = np.array([len(x) // 4 for x in ids], "i8")
            offsets = np.concatenate([[0], np.cumsum(counts)])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            columns = [pa.array(keys, pa.int64()), pa.array(parts, pa.int32()), pa.array(start + offsets[:-1]), pa.array(counts), lists]
            start += int(offsets[-1])
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "part_start", "n_tokens", "ids"])

        gathered = 0
        for rows in batches:
            for key, part, text in zip(rows[0].to_pylist(), rows[1].to_pylist(), rows[2]):
                keys.append(key)
                parts.append(part)
                ids.append(words.encode(text.as_py()) + end)
                gathered += len(ids[-1]) // 4
                if gathered >= BATCH_IDS:
                    yield batch()
                    gathered, ids, keys, parts = 0, [], [], []
        if ids:
            yield batch()

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", F.spark_partition_id().alias("part"), "text")
    )
    schema = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
    ordered.mapInArrow(encode, schema).write.options(**FILE_OPTIONS).parquet(path)


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """``part, first``: the number of ids before each part, from the narrow
    columns alone (one row per written part)."""
    sizes = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` with ``start`` counted over the corpus."""
    return (
        spark.read.parquet(path)
        .join(F.broadcast(read_positions(spark, path)), "part")
        .select("doc_id", (F.col("first") + F.col("part_start")).alias("start"), "n_tokens", "ids")
    )


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``: the checksum of the ids as
    little-endian unsigned 32-bit integers."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows.column("ids")
            values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
            crc = pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            rest = [name for name in rows.schema.names if name != "ids"]
            yield pa.RecordBatch.from_arrays([*(rows.column(name) for name in rest), crc], [*rest, "ids_crc32"])

    rest = tokens.drop("ids")
    return tokens.select(*rest.columns, "ids").mapInArrow(checksums, rest.withColumn("ids_crc32", F.lit(0).cast("long")).schema)


def document_token_files(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the token files of all documents to a new folder below the
    checkpoint folder, read them back and return each document's position,
    length and checksum."""
    with open(tokenizer_file("word_bpe_49k.json", tokenizer_folder), encoding="utf-8") as file:
        tokenizer = file.read()
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer, end_id=1)
    return id_checksums(read_token_files(spark, path))

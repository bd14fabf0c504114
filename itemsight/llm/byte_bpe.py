"""Byte-level BPE encoding and decoding of whole texts by joining halves.

Encodings form a monoid.  A piece of text is split in two, both halves are
encoded, and the encodings are joined by re-encoding a window around the
border that grows until it fits its neighbours.  Two tokens fit when encoding
their joint bytes gives the same two tokens back; a sequence in which all
neighbours fit is the encoding of its bytes, so tokens outside such a window
can never change.  Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.llm.common import read_table, tokenizer_file
from itemsight.llm.memo import Memo, worker_model

#: Unicode white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: What is encoded separately: contractions, letters, numbers and other signs
#: with a leading space, and white space.
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Borders that every piece respects: a run without white space and the space before it, or white space.
CHUNKS = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Bytes up to which a string is encoded by merging directly.
LEAF = 4
#: Texts handed on at a time.
ROWS = 500


class ByteBpe:
    """Encoder and decoder for the content of a rank file."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces, self.chunks = regex.compile(PIECES), re.compile(CHUNKS)
        self.merged = Memo(self._merge, 200_000, 64)
        self.fits = Memo(lambda pair: self.merged[self.tokens[pair[0]] + self.tokens[pair[1]]] == pair, 300_000, 2)
        self.known = Memo(self._encode_chunk, 250_000, 48)

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """The definition: merge the neighbours of lowest rank, leftmost
        first, until no neighbours form a token."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == 1 << 60:
                break
            i = ranks.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(self.ranks[part] for part in parts)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two encoded strings put together."""
        if not left or not right or self.fits[left[-1], right[0]]:
            return left + right
        i = j = 1
        while True:
            window = self.merged[b"".join(map(self.tokens.__getitem__, left[-i:] + right[:j]))]
            left_fits = i == len(left) or self.fits[left[-i - 1], window[0]]
            right_fits = j == len(right) or self.fits[window[-1], right[j]]
            if left_fits and right_fits:
                return left[:-i] + window + right[j:]
            i, j = i + (not left_fits), j + (not right_fits)

    def encode_bytes(self, data: bytes) -> tuple[int, ...]:
        if len(data) <= LEAF:
            return self.merged[data]
        middle = len(data) // 2
        return self.join(self.encode_bytes(data[:middle]), self.encode_bytes(data[middle:]))

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces.findall(chunk):
            data = piece.encode("utf-8", "replace")
            whole = self.ranks.get(data)
            ids += self.encode_bytes(data) if whole is None else (whole,)
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text as little-endian 32-bit integers."""
        return b"".join(map(self.known.__getitem__, self.chunks.findall(text or "")))


def byte_bpe(rank_file: bytes) -> ByteBpe:
    """The worker's encoder for a rank file's content."""
    return worker_model(ByteBpe, rank_file)


def encode_documents(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row; a null text has no ids, repeated rows
    are encoded each, other columns are ignored."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(rank_file)
        for batch in batches:
            for rows in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                ids = [bpe.encode(text.as_py()) for text in rows[1]]
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([rows[0], lists], ["doc_id", "ids"])

    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return kept.mapInArrow(encode, kept.select("doc_id").withColumn("ids", F.array(F.lit(0))).schema)


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``data``, the bytes that the ids of ``encode_documents`` stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_bpe(rank_file).tokens
        vocabulary = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())
        for batch in batches:
            for rows in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                ids = rows.column("ids")
                offsets = pc.subtract(ids.offsets, ids.offsets[0])
                parts = pa.ListArray.from_arrays(offsets, vocabulary.take(ids.flatten()))
                data = pc.binary_join(parts, pa.scalar(b"", pa.large_binary())).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, data], [*rows.schema.names, "data"])

    return encoded.mapInArrow(decode, encoded.withColumn("data", F.lit(b"")).schema)


def byte_encoded_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the bytes decoded from them."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_folder), "rb") as file:
        rank_file = file.read()
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), rank_file), rank_file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )

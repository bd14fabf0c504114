"""Packing documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest.  The
histogram of piece lengths, which has at most one bin per length whatever the
corpus's size, is packed shortest pack first: lengths are placed longest
first, each into the packs that hold least so far, and whole groups of equal
packs are updated at once.  The resulting patterns say which ranks of which
length go where, and pieces find their place by their rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.llm.common import number_in_groups, read_table, store, tokenizer_file
from itemsight.llm.word_tokens import word_ids

SEQUENCE_TOKENS = 4096
#: Bytes of token ids from which a worker passes its pieces on.
HELD_BYTES = 4_000_000


class Slots(NamedTuple):
    """Ranks ``first`` to ``first + count - 1`` of a length lie at ``offset``
    in the sequences from ``sequence`` on, one in each."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def pack_histogram(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Places for every piece of a length histogram."""
    #: Equal packs by the length they hold: lists of (number of packs, their lengths in order).
    open_packs: list[list[tuple[int, tuple[int, ...]]]] = [[] for _ in range(capacity + 1)]
    shortest = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            held = next((h for h in range(shortest, capacity - length + 1) if open_packs[h]), None)
            if held is None:
                open_packs[length].append((left, (length,)))
                shortest = min(shortest, length) if shortest else length
                break
            shortest = held
            packs, lengths = open_packs[held].pop()
            placed = min(packs, left)
            if packs > placed:
                open_packs[held].append((packs - placed, lengths))
            open_packs[held + length].append((placed, (*lengths, length)))
            left -= placed
    slots, used, sequence = [], dict.fromkeys(counts, 0), 0
    for packs, lengths in (pack for held in reversed(open_packs) for pack in held):
        offset = 0
        for length in lengths:
            slots.append(Slots(length, used[length], packs, sequence, offset))
            used[length] += packs
            offset += length
        sequence += packs
    return slots


def pack_pieces(pieces: DataFrame, key: list[str], capacity: int = SEQUENCE_TOKENS, kind: str | None = None) -> DataFrame:
    """Add ``sequence_id`` (gapless from 0) and ``offset`` to rows with a
    ``length`` of 1 to ``capacity``.  ``key`` orders pieces of equal length.
    Pieces that differ in the column ``kind``, which should have few values,
    never share a sequence.
    ``pieces`` is read three times and should be a written table."""
    spark = pieces.sparkSession
    group = [kind, "length"] if kind else ["length"]
    histograms: dict[str | None, dict[int, int]] = {}
    for *of, length, count in pieces.groupBy(*group).count().orderBy(*group).collect():  # at most capacity rows per kind
        histograms.setdefault(of[0] if of else None, {})[length] = count
    slots, sequences = [], 0
    for of, histogram in histograms.items():
        packed = pack_histogram(histogram, capacity)
        slots += [(of, s.length, s.first, s.count, s.sequence + sequences, s.offset) for s in packed]
        sequences += max(s.sequence + s.count for s in packed)
    slots = spark.createDataFrame(slots, "_kind string, _length long, _first long, _count long, _sequence long, offset long")
    ranked = number_in_groups(pieces, group, key, F.xxhash64(*key), "_rank")
    here = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("_count"))
    if kind:
        here &= F.col(kind).eqNullSafe(F.col("_kind"))
    return (
        ranked.join(F.broadcast(slots), (F.col("length") == F.col("_length")) & here)
        .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_first"))
        .drop("_kind", "_length", "_first", "_count", "_sequence", "_rank")
    )


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False,
    id_col: str = "doc_id", text_col: str = "text", kind: str | None = None,
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and cut the ids into pieces:
    ``doc_id, start, length, ids_crc32, doc_tokens`` and, if asked for, ``ids``.
    A null text has the end id alone; of the other columns only the string
    column ``kind`` is kept, if given."""

    def table(rows: list[tuple], pieces: list[bytes]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.string()] * bool(kind))]
        if with_ids:
            ends = np.cumsum([0] + [len(piece) // 4 for piece in pieces])
            columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(pieces), "<i4"))))
        return pa.RecordBatch.from_arrays(columns, names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        rows, pieces, held = [], [], 0
        for batch in batches:
            for i in range(len(batch)):
                key, text, *of = (column[i].as_py() for column in batch.columns)
                ids = words.encode(text) + end
                for a in range(0, len(ids), 4 * capacity):
                    piece = ids[a : a + 4 * capacity]
                    rows.append((key, a // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, *of))
                    held += len(piece)
                    if with_ids:
                        pieces.append(piece)
                    if held >= HELD_BYTES:
                        yield table(rows, pieces)
                        rows, pieces, held = [], [], 0
        if rows:
            yield table(rows, pieces)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + [kind] * bool(kind) + ["ids"] * with_ids
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + f", `{kind}` string" * bool(kind) + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).cast("long"), text_col, *[kind] * bool(kind)).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False,
                   kind: str | None = None) -> DataFrame:
    """The pieces of all documents with their sequence and offset; documents
    that differ in the column ``kind`` never share a sequence."""
    pieces = token_pieces(docs, tokenizer, end_id, capacity, with_ids, kind=kind)
    order = ["doc_id", "start", "ids_crc32"]
    if not with_ids:
        return pack_pieces(store(pieces, "pieces"), order, capacity, kind)
    # pieces of one length are ranked without their ids, which would fill the task that ranks many long ones
    pieces = store(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    packed = pack_pieces(pieces.drop("ids"), order, capacity, kind).join(pieces.select("_piece", "ids"), "_piece")
    return packed.select(*pieces.drop("_piece").columns, "offset", "sequence_id")


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    with open(tokenizer_file("word_bpe_49k.json", tokenizer_folder), encoding="utf-8") as file:
        return pack_documents(read_table(spark, folder, "documents"), file.read())

"""From a table of documents to packed training sequences.

Each stage takes the documents that the one before has kept and is written as
Parquet before the next begins: documents without a language go, one document
of each group of near copies stays, passages that stand in several places are
cut out, and what is left is packed into sequences of token ids, each of
documents in one language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.llm import language_id, ngram_join, packing, repeated_passages
from itemsight.llm.common import read_table, store, tokenizer_file

#: Near copies share this share (in percent) of their runs of so many words.
COPY_WORDS, COPY_PERCENT = 5, 80
#: Bytes from which a repeated passage is cut out; 50 words have more.
PASSAGE_BYTES = 200


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters and name the language of those
    that have no label."""
    samples = language_id.language_samples(docs)
    found = language_id.language_of(F.col("text"), samples)["lang_pred"]
    return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("_found", found).withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, of those with the smallest id.

    Rows are told apart by a number of their own, as ids may be repeated or null.
    """
    rows = store(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = ngram_join.similar_documents(rows, COPY_WORDS, COPY_PERCENT, id_col="_row").withColumnRenamed("doc_id", "_row")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "_row"))["_row"]
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(smallest.alias("_row"))
    return rows.join(kept.select("_row"), "_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that stand in several places; characters cut in two
    go as a whole, and so do documents of which nothing is left."""
    left = repeated_passages.remove_repeats(docs, PASSAGE_BYTES)
    whole = F.regexp_replace(F.make_valid_utf8(F.col("data").cast("string")), "\ufffd", "")
    text = F.when(F.size("removed") == 0, F.col("data").cast("string")).otherwise(whole)
    left = left.select("document.*", text.alias("text")).where(F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, with their language and the sequence
    and the offset that each piece takes.  A sequence holds one language."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read(), with_ids=True, kind="lang")


STAGES = [
    ("language identification", identify_language),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

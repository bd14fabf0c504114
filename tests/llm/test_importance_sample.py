"""Drawing documents that resemble a target, against a plain version.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from itemsight.llm import importance_sample

SCHEMA = "doc_id long, text string, rank string, n_words int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def plainly(docs: list[tuple], target: list[str | None]) -> set[tuple]:
    corpus = Counter(bucket for _, text, *_ in docs for bucket in features(text)[1])
    wanted = Counter(bucket for text in target for bucket in features(text)[1])
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    rows, enough = [], []
    for doc_id, text, *_ in docs:
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score))
        enough += [(-score, doc_id)] if n_words >= 20 else []
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(sorted(enough)[: 5 * len(enough) // 100])}
    return {(*row, ranks.get(row[0])) for row in rows}


def test_draw_equals_the_plain_version(spark):
    rng = random.Random(1)
    words = ["Apple", "pear", "12", "é日本", "ÉA", "to", "x" * 300, "don't", "under_score", "plum"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 2, 19, 20, 60]))) for _ in range(900)]
    docs = [(i, text, "x", 1) for i, text in enumerate([*texts, None, "", "\n\t", "pear " * 30_000])]
    target = ["pear plum pear plum", None, "Apple to plum"]
    goal = spark.createDataFrame([(t, 1) for t in target], "text string, item_id int")
    found = importance_sample.draw_documents(spark.createDataFrame(docs, SCHEMA).repartition(5), goal)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(str, found.collect())) == sorted(map(str, spark.createDataFrame(list(plainly(docs, target)), found.schema).collect()))


def test_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()]
        target = [r["text"] for r in spark.read.parquet(f"{data_dir}/{folder}/benchmark.parquet").collect()]
        found = importance_sample.benchmark_like_documents(spark, f"{data_dir}/{folder}").collect()
        assert {tuple(r) for r in found} == plainly(docs, target)


def test_repeated_rows_and_rows_without_an_id(spark):
    text = "pear plum apple to " * 6
    rows = [(1, text, "", 0)] * 60 + [(None, text, "", 0)] * 40 + [(2, "too short", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    ranks = [r["rank"] for r in importance_sample.draw_documents(docs, docs).collect()]
    assert len(ranks) == 101 and sorted(r for r in ranks if r) == [1, 2, 3, 4, 5]
    assert importance_sample.draw_documents(docs.where("false"), docs).count() == 0
    assert importance_sample.draw_documents(docs, docs.where("false")).count() == 101


@pytest.mark.parametrize("k", [1, 2, 500, 777, 1000])
def test_kth_key(spark, k):
    keys = sorted((random.Random(i).randint(0, 60), i % 90) for i in range(1000))
    table = spark.createDataFrame(keys, "a long, b long")
    found = table.select(importance_sample.kth_key(table, F.struct("a", "b"), k).alias("key")).first()["key"]
    assert tuple(found) == keys[k - 1]

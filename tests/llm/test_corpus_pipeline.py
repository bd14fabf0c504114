"""The corpus pipeline on small tables built here.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def document(doc_id: int | None, seed: int, lang: str | None = "en") -> tuple:
    rng = random.Random(seed)
    text = " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(80))
    return doc_id, text, lang, "web", len(text)


def test_texts_without_letters_go_with_and_without_labels(spark):
    rows = [(1, None, None, "web", 0), (2, "", None, "web", 0), (3, "12 !", None, "web", 4), document(4, 4, None)]
    for labelled in ([], [document(5, 5)]):
        docs = spark.createDataFrame(rows + labelled, SCHEMA)
        kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
        assert kept == ({4: "en", 5: "en"} if labelled else {4: "und"})


def test_one_row_of_each_group_of_copies_is_packed(spark, scratch):
    first, copied, short = document(1, 1), document(2, 2), (7, "a short text", "en", "web", 12)
    rows = [first, first, copied, document(3, 2), document(4, 4), document(4, 5), document(None, 6), document(None, 6), short, short]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).where("start = 0").collect()
    assert sorted(r["doc_id"] or 0 for r in packed) == [0, 1, 2, 4, 4, 7]


def test_a_sequence_holds_one_language(spark, scratch):
    def text(letters: str, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(80))

    letters = {"aa": "abcdefghij", "bb": "klmnopqrst"}
    rows = [(10 * i + n, text(of, 10 * i + n), lang if n < 4 else None, "web", 0) for i, (lang, of) in enumerate(letters.items()) for n in range(8)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"]: r["lang"] for r in packed} == {doc_id: "aa" if doc_id < 10 else "bb" for doc_id, *_ in rows}
    languages = {(r["sequence_id"], r["lang"]) for r in packed}
    assert sorted(sequence for sequence, _ in languages) == list(range(len(languages)))

"""The corpus operators against brute force on small rows built here.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from itemsight.llm import byte_bpe, language_id, license_scan, ngram_join, packing, repeated_passages, sharding, token_files
from itemsight.llm.common import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, shard int, row long, n int"


def passage(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


def rows() -> list[tuple]:
    rng = random.Random(3)
    shared, long_text = passage(rng, 90), passage(rng, 6000)
    texts = [passage(rng, 120) for _ in range(12)]
    near = texts[0].split()
    near[60] = "changed"
    texts += [texts[0], texts[0], " ".join(near), f"{texts[1]} {shared}", f"{shared}\n{texts[2]}", f"{shared} {shared}"]
    texts += [None, "", " ", "one", "One", "a b c", "é日本 ß\tx", "x" * 3000, "ab" * 900, "!!! 123", long_text, f"{long_text} more"]
    return [(i, text, None, i % 3, 7, None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def word_tokenizer() -> str:
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_shards_are_gapless_and_grow_into_the_new_one_only(docs, empty):
    tree = sharding.even_tree(16)
    found = sharding.shard_documents(docs, tree).collect()
    assert len(found) == len(rows())
    for shard in {r["shard"] for r in found}:
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 16) for r in found)
    text = {r[0]: r[1] or "" for r in rows()}
    assert all(r["text_crc32"] == zlib.crc32(text[r["doc_id"]].encode()) for r in found)
    assert sharding.shard_documents(empty, tree).count() == 0


def test_shards_follow_their_weights(spark):
    ids = spark.range(20_000).selectExpr("id as doc_id", "'' as text")
    counts = Counter(r["shard"] for r in sharding.shard_documents(ids, [[{0: 1.0, 1: 3.0}], [{2: 4.0}]]).collect())
    assert abs(counts[0] - 2500) < 250 and abs(counts[1] - 7500) < 350 and abs(counts[2] - 10000) < 350


def test_languages(spark, data_dir, docs, empty):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = language_id.held_out(table["doc_id"])
    samples = language_id.language_samples(table.where(~held))
    found = table.where(held).select("lang", language_id.language_of(table["text"], samples).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["lang_pred"] for r in found) >= 0.97 * len(found)
    odd = {r["text"]: r["f"] for r in docs.select("text", language_id.language_of(docs["text"], samples).alias("f")).collect()}
    assert all(odd[text]["lang_pred"] == "und" for text in (None, "", " ", "!!! 123"))
    assert all(0 <= f["score"] <= 1 for f in odd.values())
    assert language_id.language_samples(empty) == {}


def test_language_samples_hold_different_texts(spark):
    texts = [f"text number {i}" for i in range(20)]
    docs = spark.createDataFrame([(text, "en") for text in texts for _ in range(70)], "text string, lang string")
    assert sorted(language_id.language_samples(docs)["en"].split("\n")) == sorted(texts)


def test_phrases_are_the_longest_matches():
    sample, text = "the cat and the hat", "the hat and cat"
    parser = language_id.CrossParser((("xx", sample),))
    rest, phrases = text + " ", 0
    while rest:
        length = max((n for n in range(1, len(rest) + 1) if rest[:n] in sample), default=1)
        rest, phrases = rest[length:], phrases + 1
    assert parser.bits_needed([text])[0, 0] / parser.bits[0] == phrases


def test_byte_encoding_equals_the_library(docs, empty):
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    bpe = byte_bpe.byte_bpe(ranks)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "a", "the", "ing", "'s", "1", "é", "日本", "\x1c", "\x85", "!", "...", "aaaa", "　", "🙂"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        assert np.frombuffer(bpe.encode(text), "<i4").tolist() == library.encode_ordinary(text)
    text = {r[0]: r[1] or "" for r in rows()}
    for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect():
        assert r["ids"] == library.encode_ordinary(text[r["doc_id"]]) and bytes(r["data"]) == text[r["doc_id"]].encode()
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(empty, ranks), ranks).count() == 0


def test_token_files_read_back(spark, docs, empty, scratch):
    library = Tokenizer.from_str(word_tokenizer())
    token_files.write_token_files(docs, f"{scratch}/ids", word_tokenizer(), end_id=1)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r["doc_id"])
    start = 0
    for r, row in zip(found, rows(), strict=True):
        assert r["ids"] == [*library.encode(row[1] or "", add_special_tokens=False).ids, 1] and r["start"] == start
        start += r["n_tokens"]
    token_files.write_token_files(empty, f"{scratch}/none", word_tokenizer(), end_id=1)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing_places_every_id_once(docs, empty):
    library = Tokenizer.from_str(word_tokenizer())
    found = packing.pack_documents(docs, word_tokenizer(), capacity=512, with_ids=True).collect()
    for doc_id, text, *_ in rows():
        ids = [i for r in sorted((r for r in found if r["doc_id"] == doc_id), key=lambda r: r["start"]) for i in r["ids"]]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    for sequence in range(1 + max(r["sequence_id"] for r in found)):
        end = 0
        for r in sorted((r for r in found if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert 0 < end <= 512
    assert packing.pack_documents(empty, word_tokenizer()).count() == 0


def test_packing_passes_ids_on_in_small_batches(spark):
    docs = Mock()
    packing.token_pieces(docs, word_tokenizer(), 2, with_ids=True)
    cut = docs.select.return_value.mapInArrow.call_args.args[0]
    text = passage(random.Random(4), 3000)
    found = list(cut([pa.record_batch({"doc_id": pa.array(range(600)), "text": [text] * 600})]))
    assert max(batch.nbytes for batch in found) < 5_000_000 < sum(batch.nbytes for batch in found)
    ids = [*Tokenizer.from_str(word_tokenizer()).encode(text, add_special_tokens=False).ids, 2]
    assert [i for batch in found for piece in batch["ids"].to_pylist() for i in piece] == ids * 600


def test_histogram_packing_fills_well():
    rng = random.Random(1)
    counts = Counter(min(4096, int(rng.expovariate(1 / 700)) + 1) for _ in range(50_000))
    slots = packing.pack_histogram(counts, 4096)
    assert sum(s.count for s in slots) == 50_000
    sequences = max(s.sequence + s.count for s in slots)
    assert sum(length * n for length, n in counts.items()) > 0.98 * 4096 * sequences


def test_licenses(spark, empty):
    texts = {
        1: "x Under the MIT license, under the mit-license",
        2: "This work is licensed under the GNU General Public License, version 3.",
        3: "mit the under license cc nc by",
        4: None,
        5: "word " * 5000 + "CC BY-NC",
        6: "",
    }
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["labels"]) == (2, 1, 5, "mit")
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["base_labels"], found[2]["labels"]) == (0, None, "", "gpl-3")
    assert found[3]["labels"] == found[4]["labels"] == found[6]["labels"] == "" and found[4]["n_words"] == 0
    assert (found[5]["n_words"], found[5]["first_word"], found[5]["labels"]) == (5003, 5000, "cc-by-nc")
    assert license_scan.scan_licenses(empty).count() == 0


def gnu_notice(name: str, version: str) -> str:
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
        f"This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
        f"of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
    )


def test_standard_license_notices_are_found(spark):
    gpl, lesser = "General Public License", "Lesser General Public License"
    notices = [
        (gnu_notice(gpl, "2"), "gpl-2"),
        (gnu_notice(gpl, "3"), "gpl-3"),
        (gnu_notice(lesser, "2.1"), "lgpl-2"),
        (gnu_notice(lesser, "3"), "lgpl-3"),
        (gnu_notice("Affero General Public License", "3"), "agpl-3"),
        (f"{gnu_notice(lesser, '3')} {gnu_notice(gpl, '3')}", "gpl-3,lgpl-3"),
        (f"{gnu_notice(gpl, '3')} {gnu_notice(lesser, '3')}", "gpl-3,lgpl-3"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
            "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
            "mpl-2",
        ),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(notices)], "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(docs).collect()}
    assert found == {i: label for i, (_, label) in enumerate(notices)}


def test_license_statements_are_found_at_every_place(spark):
    notice = (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law"
    )
    own = " ".join(f"word{i}" for i in range(60))
    texts = [(i, "x " * i + notice) for i in range(45)] + [(i, "x " * i + own + " x" * i) for i in range(45, 90)]
    # neither half of a statement counts without the other nearby
    texts.append((90, notice.replace("Unless", "x " * 40 + "Unless")))
    templates = {"apache-2": license_scan.TEMPLATES["apache-2"], "own": own}
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), {}, templates).collect()
    assert {r["doc_id"]: r["labels"] for r in found} == {i: "apache-2" if i < 45 else "own" if i < 90 else "" for i in range(91)}


def test_ngram_groups_equal_brute_force(docs, empty):
    word, sets = re.compile(rb"[^\x20\x09-\x0d]+"), {}
    for doc_id, text, *_ in rows():
        words = word.findall((text or "").encode().lower())
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}
    assert ngram_join.similar_documents(empty).count() == 0


def test_large_groups_near_the_threshold_make_few_pairs(spark, monkeypatch):
    rng = random.Random(5)
    words, texts = passage(rng, 200).split(), []
    for i in range(300):  # two texts with three changed words each link only if some of these are neighbours
        own = list(words)
        for n, at in enumerate(rng.sample(range(200), 3)):
            own[at] = f"own{i}x{n}"
        texts.append(own)
    sets = [{tuple(own[i : i + 4]) for i in range(197)} for own in texts]
    component = list(range(300))
    for a in range(300):
        for b in range(a):
            if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    assert 10 < len(set(component)) < 290
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(texts)], "doc_id long, text string").repartition(3)
    compared, store = [], ngram_join.store

    def counting(df, label):
        written = store(df, label)
        if label == "pairs":
            compared.append(written.count())
        return written

    monkeypatch.setattr(ngram_join, "store", counting)
    for tile in (ngram_join.TILE, 10_000):
        monkeypatch.setattr(ngram_join, "TILE", tile)
        compared.clear()
        found = {r["doc_id"]: r["component_id"] for r in ngram_join.similar_documents(docs).collect()}
        assert found == dict(enumerate(component))
        assert sum(compared) < 3 * len(texts)


def test_rows_without_an_id_connect_others(spark):
    words = passage(random.Random(8), 200).split()
    # the first and the last text have too little in common to link with each other
    texts = [" ".join(words[i : i + 160]) for i in (0, 12, 24)]
    docs = spark.createDataFrame([(1, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[2])], "doc_id long, text string")
    assert {r["component_id"] for r in ngram_join.similar_documents(docs).collect()} == {1}
    assert {r["component_id"] for r in ngram_join.similar_documents(docs.where("doc_id > 0")).collect()} == {1, 2}


@pytest.mark.parametrize("length", [400, 120])
def test_repeated_passages_equal_brute_force(docs, length):
    data = {r[0]: (r[1] or "").encode() for r in rows()}
    seen = Counter(d[i : i + length] for d in data.values() for i in range(len(d) - length + 1))
    found = {r["document"]["doc_id"]: bytes(r["data"]) for r in repeated_passages.remove_repeats(docs, length).collect()}
    for doc_id, text in data.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert hashlib.sha256(found[doc_id]).digest() == hashlib.sha256(kept).digest(), doc_id


def test_no_texts_no_repeats(empty):
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_tokenizer_folder_is_an_argument():
    assert tokenizer_file("a", "/b") == os.path.join("/b", "a")


def test_sketches_of_linked_sets_stay_close():
    draw = np.random.default_rng(5)
    for size in (20, 300, 5000):
        shared = draw.integers(0, 2**64, size, np.uint64)
        own = draw.integers(0, 2**64, (2, int(size * 0.08)), np.uint64)
        one, two = (ngram_join.sketch(np.unique(np.concatenate([shared, x]))) for x in own)
        far = ngram_join.sketch(np.unique(draw.integers(0, 2**64, size, np.uint64)))
        bits = [int(np.bitwise_count(one ^ x).sum()) for x in (two, far)]
        assert bits[0] <= min(ngram_join.sketch_distance(85), own.size)
        assert bits[1] > bits[0]

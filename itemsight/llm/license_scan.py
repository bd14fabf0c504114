"""Finding licence statements by an exact set-similarity join.

A block of consecutive words matches a template when it holds a given share of
the template's distinct words; blocks begin at every word of a text.  Words are
ordered by how many documents hold them.  A text with a block that matches must
hold one of the template's rarest words (its prefix) and enough of its words in
all.  Only in texts that pass these filters does a block slide over the words
around those of the prefix, and its overlap is updated on the way.  Where a
template has all words of another and more, as the Lesser GPL's notice has those
of the GPL's, a block that holds it whole does not count for the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.llm.common import read_table

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Consecutive words that name a licence.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Statements that name a licence wherever most of their words stand together, after the licences' own notices.
TEMPLATES = {
    "agpl-3": (
        "licensed under the GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3",
    ),
    "apache-2": "you may not use this file except in compliance with the License unless required by applicable law",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that",
    "cc-by-sa": "licensed under a Creative Commons Attribution ShareAlike license",
    "gpl-2": (
        "licensed under the GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, version 2",
    ),
    "gpl-3": (
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, version 3",
    ),
    "lgpl-2": (
        "licensed under the GNU Lesser General Public License, version 2",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, version 2",
    ),
    "lgpl-3": (
        "licensed under the GNU Lesser General Public License, version 3",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, version 3",
    ),
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2": (
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "subject to the terms of the Mozilla Public License, version 2",
    ),
}
#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.95
#: Words of a block: so many times those of the template, as other words may stand between them, and so many at least.
BLOCK_TIMES, SHORTEST_BLOCK = 2, 40
RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters a to z and non-ASCII characters, A-Z lowered."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


def _texts(texts: str | tuple[str, ...]) -> tuple[str, ...]:
    return (texts,) if isinstance(texts, str) else texts


class Template(NamedTuple):
    label: str
    words: tuple[bytes, ...]  # distinct, rarest first
    needed: int
    block: int  # words of a block
    more: tuple[frozenset[bytes], ...]  # what templates of other labels add to the words


def document_frequencies(docs: DataFrame, words: list[bytes], text_col: str = "text") -> dict[bytes, int]:
    """How many documents hold each of the given words: one sum per word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = dict.fromkeys(words, 0)
        for batch in batches:
            for text in batch["text"]:
                for word in found.keys() & set(words_of(text)):
                    found[word] += 1
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    partial = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word binary, n long")
    return {bytes(row["word"]): row["n"] for row in partial.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class Scanner:
    """The templates with the inverted index of their prefixes."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str | tuple[str, ...]], frequencies: dict[bytes, int], containment: float):
        rank = {word: i for i, word in enumerate(sorted(frequencies, key=lambda w: (frequencies[w], w)))}
        self.phrases = [(words_of(phrase), label) for phrase, label in phrases.items()]
        self.rarest = {min(words, key=rank.__getitem__) for words, _ in self.phrases}
        self.index: dict[bytes, list[Template]] = {}
        statements = [(label, words_of(text)) for label, texts in templates.items() for text in _texts(texts)]
        for label, statement in statements:
            words = tuple(sorted(set(statement), key=rank.__getitem__))
            block = max(SHORTEST_BLOCK, BLOCK_TIMES * len(statement))
            more = tuple(frozenset(other).difference(words) for name, other in statements if name != label and set(other) > set(words))
            template = Template(label, words, ceil(containment * len(words) - 1e-9), block, more)
            for word in self._prefix(template):
                self.index.setdefault(word, []).append(template)

    @staticmethod
    def _prefix(template: Template) -> tuple[bytes, ...]:
        """The rarest words, of which every block that matches holds one."""
        return template.words[: len(template.words) - template.needed + 1]

    def _overlap(self, words: list[bytes], template: Template) -> int:
        """The most distinct words of the template that a block with a word of its prefix holds."""
        wanted, prefix = set(template.words).union(*template.more), set(self._prefix(template))
        most, end = 0, 0
        latest: dict[bytes, int] = {}  # where each word in the block stands last, in this order
        for hit in (i for i, word in enumerate(words) if word in prefix):
            for i in range(max(end, hit - template.block + 1), min(len(words), hit + template.block)):
                if words[i] in wanted:
                    latest.pop(words[i], None)
                    latest[words[i]] = i
                    while latest[oldest := next(iter(latest))] <= i - template.block:
                        del latest[oldest]
                    if len(latest) > most and not any(latest.keys() >= more for more in template.more):
                        most = max(most, sum(word in latest for word in template.words))
            end = min(len(words), hit + template.block)
        return most

    def _similar(self, words: list[bytes], distinct: set[bytes]) -> dict[str, float]:
        """Labels with the largest containment of their template in a block."""
        found: dict[str, float] = {}
        for template in {template for word in self.index.keys() & distinct for template in self.index[word]}:
            if len(distinct.intersection(template.words)) >= template.needed:
                overlap = self._overlap(words, template)
                if overlap >= template.needed:
                    found[template.label] = max(found.get(template.label, 0), overlap / len(template.words))
        return found

    def scan(self, text: str | None) -> tuple:
        words = words_of(text)
        distinct = set(words)
        starts, base = [], set()
        if not self.rarest.isdisjoint(distinct):
            for phrase, label in self.phrases:
                if distinct.issuperset(phrase):
                    places = [i for i, w in enumerate(words) if w == phrase[0] and words[i : i + len(phrase)] == phrase]
                    starts += places
                    base |= {label} if places else set()
        similar = self._similar(words, distinct)
        score = 1.0 if base else max(similar.values(), default=0.0)
        ends = (min(starts), max(starts)) if starts else (None, None)
        return len(words), len(starts), *ends, ",".join(sorted(base)), ",".join(sorted(base | similar.keys())), score


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str | tuple[str, ...]] = TEMPLATES,
    containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its number of words, the places of the
    phrases (their number, the first and the last), the labels of the phrases,
    those labels with the templates' labels, and the best containment.  A label
    may have several templates.

    A null or empty text has no words and empty labels; other columns are
    ignored.  ``docs`` is read twice, the first time to order the words.
    """
    statements = [text for texts in templates.values() for text in _texts(texts)]
    vocabulary = sorted({word for text in (*phrases, *statements) for word in words_of(text)})
    frequencies = dict.fromkeys(vocabulary, 0) | document_frequencies(docs, vocabulary, text_col)
    scanner = Scanner(phrases, templates, frequencies, containment)
    names = ["doc_id", *(field.split()[0] for field in RESULT.split(", "))]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, *scanner.scan(text)) for key, text in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame(rows, columns=names).astype({"first_word": "Int64", "last_word": "Int64"})

    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return kept.mapInPandas(scan, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, {RESULT}")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))

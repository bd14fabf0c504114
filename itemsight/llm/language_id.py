"""Language identification by cross-parsing.

A text is parsed into phrases, each the longest string from here on that
occurs in a language's sample.  The language in which the fewest phrases,
weighed by the bits that name a place in its sample, cover the text wins.  A
suffix automaton of the sample yields the phrases: it is walked byte by byte
and left, for a new phrase, where it has no way on.  Its transitions lie in
one table, so that many stretches of text are walked at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsight.llm.common import read_table
from itemsight.llm.memo import worker_model

#: Bound of the labelled sample: texts per language and characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 64, 1000
#: Bytes that are parsed in one go; a phrase also ends where a stretch does.
STRETCH = 256
#: Texts whose bytes are walked together.
TEXTS = 500
UNKNOWN = "und"
RESULT = "lang_pred string, score double"


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, str]:
    """Sample text per language: the different labelled texts, cut, of smallest hash."""
    cut = F.substring(text_col, 1, SAMPLE_CHARS)
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"),
        cut.alias("text"),
        F.xxhash64(cut).alias("hash"),
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    smallest = rows.select("lang", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= SAMPLE_TEXTS)
    texts = rows.join(F.broadcast(smallest), ["lang", "hash"]).groupBy("lang", "rank").agg(F.min("text").alias("text"))
    chosen = texts.orderBy("lang", "rank").collect()
    samples: dict[str, list[str]] = {}
    for row in chosen:
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(texts) for lang, texts in samples.items()}


def suffix_automaton(codes: list[int], symbols: int) -> np.ndarray:
    """Transitions of the smallest automaton of all substrings: a row per
    state from the start state 0, a column per symbol, -1 where there is none."""
    following: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for code in codes:
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in following[at]:
            following[at][code] = state
            at = link[at]
        if at >= 0:
            target = following[at][code]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and following[at].get(code) == target:
                    following[at][code] = copy
                    at = link[at]
        last = state
    table = np.full((len(following), symbols), -1, np.int32)
    for state, ways in enumerate(following):
        table[state, list(ways.keys())] = list(ways.values())
    return table


class CrossParser:
    """Parses texts with the automata of all languages."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        data = [text.lower().encode("utf-8", "replace") for _, text in samples]
        #: Codes of bytes: 0 for ASCII signs that are no letters, the rest by the samples' bytes; one more for all others.
        letters = sorted({b for sample in data for b in sample if b >= 128 or chr(b).isalpha()})
        self.other, self.end = len(letters) + 1, len(letters) + 2
        self.codes = np.full(256, self.other, np.uint8 if self.end < 256 else np.uint16)
        self.codes[:128] = 0
        self.codes[letters] = np.arange(1, len(letters) + 1)
        self.symbols = len(letters) + 3
        self.tables, self.bits = [], []
        for sample in data:
            codes, _ = self._squeeze(np.frombuffer(sample, np.uint8), np.array([0]))
            table = suffix_automaton(codes.tolist(), self.symbols)
            # where there is no way on, a phrase ends and the next begins with this byte: written as the complement
            table = np.where(table < 0, ~np.maximum(table[0], 0), table)
            table[:, self.end] = np.arange(len(table))
            self.tables.append((table * np.int32(1)).ravel())
            self.bits.append(np.log2(len(codes) + 2))

    def _squeeze(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes with runs of code 0 made one, and where the texts start in them."""
        codes = self.codes[data]
        kept = np.ones(len(codes), bool)
        kept[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
        return codes[kept], np.concatenate([[0], np.cumsum(kept)])[starts]

    def bits_needed(self, texts: list[str]) -> np.ndarray:
        """Bits per text and language."""
        data = [(text.lower() + "\n").encode("utf-8", "replace") for text in texts]
        starts = np.concatenate([[0], np.cumsum([len(x) for x in data])])
        codes, starts = self._squeeze(np.frombuffer(b"".join(data), np.uint8), starts)
        sizes = np.diff(starts)
        stretches = -(-sizes // STRETCH)
        lanes = np.concatenate([[0], np.cumsum(stretches)])
        padded = np.full(lanes[-1] * STRETCH, self.end, codes.dtype)
        padded[np.arange(len(codes)) + np.repeat(lanes[:-1] * STRETCH - starts[:-1], sizes)] = codes
        steps = np.ascontiguousarray(padded.reshape(-1, STRETCH).T)
        needed = np.empty((len(texts), len(self.languages)))
        for i, (table, bits) in enumerate(zip(self.tables, self.bits)):
            state, phrases = np.zeros(lanes[-1], np.int32), np.ones(lanes[-1], np.int32)
            for step in steps:
                state = table[state * self.symbols + step]
                ended = state >> 31
                state ^= ended
                phrases -= ended
            total = np.concatenate([[0], np.cumsum(phrases)])[lanes]
            needed[:, i] = np.diff(total) * bits
        return needed

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score per text; the score is the share of bits that
        the best language saves against the second best."""
        known = [i for i, text in enumerate(texts) if text and regex.search(r"\p{L}", text)]
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if known and self.languages:
            needed = self.bits_needed([texts[i] for i in known])
            best = needed.argmin(axis=1)
            two = np.sort(needed, axis=1)[:, :2]
            share = 1 - two[:, 0] / two[:, 1] if len(self.languages) > 1 else np.ones(len(known))
            for i, b, s in zip(known, best, share):
                languages[i], scores[i] = self.languages[b], float(s)
        return languages, scores


def cross_parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """The worker's parser for the samples."""
    return worker_model(CrossParser, samples)


def language_of(text: Column, samples: dict[str, str]) -> Column:
    """A struct ``lang_pred, score`` for a text column.

    Every whole text is parsed.  A text that is null or has no letter, or any
    text if there is no sample, gets ``und`` and 0; ties go to the first
    language in alphabetical order.
    """
    model = tuple(sorted(samples.items()))

    @F.pandas_udf(RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = cross_parser(model)
        for texts in batches:
            parts = [parser.predict(texts.iloc[i : i + TEXTS].tolist()) for i in range(0, len(texts), TEXTS)]
            yield pd.DataFrame(
                {"lang_pred": [x for part in parts for x in part[0]], "score": [x for part in parts for x in part[1]]}
            )

    return predict.asNondeterministic()(text)  # so that a filter on the result does not parse again


def held_out(key: Column) -> Column:
    """The third of the rows that the samples are never drawn from."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that
    are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    samples = language_samples(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), samples).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")

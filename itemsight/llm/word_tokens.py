"""Whole-text encoding with a word-level tokenizer file.

The tokenizers meant here drop white space and never join text across it, so
the ids of a text are those of its words in turn.  Words repeat, so each
worker remembers the ids of the words it has met.
"""

from __future__ import annotations

import string
import struct
import unicodedata

import numpy as np
from tokenizers import Tokenizer

from itemsight.llm.memo import Memo, worker_model

#: Words that a worker remembers (about 150 bytes each, twice this many at most).
REMEMBERED_WORDS = 400_000
#: Longer words are encoded but not remembered.
LONGEST_REMEMBERED = 48
#: What byte-level vocabularies write for a byte: printable Latin-1
#: characters stand for themselves, the other bytes for U+0100 onwards.
_PRINTABLE = {b for b in range(33, 256) if not 127 <= b <= 160 and b != 173}
_BYTE_CHARS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_PUNCTUATION = string.punctuation.encode()
#: Packers of short id lists into little-endian 32-bit integers, by length.
_PACK = [struct.Struct(f"<{n}I").pack for n in range(33)]


class WordIds:
    """Encodes texts; ids are little-endian 32-bit integers in bytes."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lowers = '"Lowercase"' in spec
        #: Letters form runs that end at punctuation and go to the model as byte characters.
        self.letter_runs = r"[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+" in spec and '"ByteLevel"' in spec and self.lowers
        self.known = Memo(self._encode_word, REMEMBERED_WORDS, LONGEST_REMEMBERED)

    def _encode_word(self, word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        text = stem.decode("utf-8", "surrogatepass")
        if self.letter_runs and text.isalpha() and unicodedata.is_normalized("NFC", text):
            if stem != word:
                return self.known[stem] + self.known[word[len(stem) :]]
            if not text.islower() and (lower := "".join(map(str.lower, text))) != text:
                return self.known[lower.encode()]
            # a single run that no normalizer changes: the model alone decides
            if not text.isascii():
                text = stem.decode("latin-1").translate(_BYTE_CHARS)
            found = [t.id for t in self.model.tokenize(text)]
        else:
            found = self.tokenizer.encode(word.decode("utf-8", "surrogatepass"), add_special_tokens=False).ids
        return _PACK[len(found)](*found) if len(found) < len(_PACK) else np.array(found, dtype="<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; none for a null text."""
        data = (text or "").encode("utf-8", "surrogatepass")
        lower = data.lower()
        if self.lowers and not any(s in lower for s in self.special):
            data = lower  # upper and lower case share their entries
        return b"".join(map(self.known.__getitem__, data.split()))


def word_ids(spec: str) -> WordIds:
    """The worker's encoder for a tokenizer file's content."""
    return worker_model(WordIds, spec)

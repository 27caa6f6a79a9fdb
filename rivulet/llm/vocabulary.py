"""Finding tokenizer files and splitting texts where no token can span."""

from __future__ import annotations

import os
import re
import unicodedata

from pyspark.sql import SparkSession

#: White space in Unicode.  Python's str.split() also splits at the four separators
#: U+001C to U+001F, which tokenizers take for symbols.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
WORD_BPE = "word_bpe_49k.json"


def tokenizer_file(folder: str | None = None, name: str = WORD_BPE) -> str:
    """A tokenizer's definition; the folder defaults to ``TOKENIZER_DIR``.

    Read once where the job is planned and sent along, so executors need no copy of it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def sent_along(spark: SparkSession, definition: str):
    """Broadcasts a tokenizer's definition, which is a few megabytes whatever the data."""
    return spark.sparkContext.broadcast(definition)


def chunks_of(text: str) -> list[str]:
    """The runs between white space."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return [chunk for chunk in _SPACE.split(text) if chunk]
    return text.split()


class Remembered(dict):
    """Results of ``compute`` by chunk.

    Beyond ``most`` entries it starts anew, and chunks over LONGEST characters are computed
    each time; that bounds memory and changes no result.
    """

    LONGEST = 64

    def __init__(self, compute, most: int = 300_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, chunk: str):
        value = self.compute(chunk)
        if len(chunk) <= self.LONGEST:
            if len(self) >= self.most:
                self.clear()
            self[chunk] = value
        return value


#: Byte-level vocabularies write printable bytes as themselves and the others as the
#: characters from U+0100 on, in order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def one_word(chunk: str) -> str | None:
    """A chunk of letters as a lower-case byte-level word; None if it may be anything else.

    Right for vocabularies whose words are composed, lower-case runs of letters.  Scripts
    from Greek on, where lower case may depend on the place in the word, are left out.
    """
    if chunk.isascii():
        return chunk.lower() if chunk.isalpha() else None
    word = unicodedata.normalize("NFC", chunk).lower()
    if word.isalpha() and max(chunk) < "\u0370":
        return word.encode().decode("latin-1").translate(BYTE_CHARS)
    return None


def has_letter_words(plan: dict) -> bool:
    """Whether :func:`one_word` fits a tokenizer's definition."""
    steps = str(plan["normalizer"]) + str(plan["pre_tokenizer"])
    return all(part in steps for part in ("'NFC'", "'Lowercase'", "ByteLevel", r"[\\p{L}]+"))

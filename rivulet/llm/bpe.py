"""Byte-pair encoding of whole texts, split at forced boundaries, and decoding.

Two characters that never stand next to each other inside a token of the vocabulary mark
a certain cut: no token spans it.  White space always does, and so do most changes between
letters, digits and symbols.  The fragments between cuts are encoded independently and
their ids concatenated.  Fragments recur, so each is encoded once and remembered, which
makes this many times faster than encoding each text as a whole.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.vocabulary import (Remembered, chunks_of, has_letter_words, one_word, sent_along,
                                    tokenizer_file)
from rivulet.sources.tables import table_path

TEXTS = 128
#: Cuts can only lie between these.
_RUNS = re.compile("[A-Za-z]+|[0-9]|[^A-Za-z0-9]+")


class FragmentEncoder:
    """Encodes and decodes as the tokenizers library does, without added special tokens."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        plan = json.loads(definition)
        self.letter_words = has_letter_words(plan)
        end = plan["model"].get("end_of_word_suffix") or ""
        #: Neighbouring characters inside tokens.
        self.inside = {body[i:i + 2] for token in plan["model"]["vocab"]
                       for body in [token.removesuffix(end)] for i in range(len(body) - 1)}
        self.specials = tuple(token["content"] for token in plan["added_tokens"])
        self.tokens = {i: token for token, i in self.library.get_vocab(with_added_tokens=True).items()}
        self.fragments = Remembered(self._whole)
        self.chunks = Remembered(self._chunk)

    def _whole(self, fragment: str) -> bytes:
        word = one_word(fragment) if self.letter_words else None
        if word is None:
            ids = self.library.encode(fragment, add_special_tokens=False).ids
        else:  # only the merges are left to do
            ids = [token.id for token in self.library.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _cut(self, before: str, after: str) -> bool:
        """Whether the tokenizer starts a new word here and no token spans the place.

        Two letters or two symbols belong to one word, whose last fragment alone carries
        the mark of word ends; they stay together.
        """
        if not (before.isascii() and after.isascii()) or (before + after).lower() in self.inside:
            return False
        return before.isdigit() or after.isdigit() or before.isalpha() != after.isalpha()

    def _chunk(self, chunk: str) -> bytes:
        if chunk.isalpha() or any(special in chunk for special in self.specials):
            return self._whole(chunk)
        fragments = [""]
        for run in _RUNS.findall(chunk):
            if fragments[-1] and self._cut(fragments[-1][-1], run[0]):
                fragments.append(run)
            else:
                fragments[-1] += run
        return b"".join([self.fragments[fragment] for fragment in fragments])

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.chunks.__getitem__, chunks_of(text)))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.library.decoder is not None:
            return self.library.decode(numbers, skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, numbers))


@lru_cache(maxsize=1)
def encoder(definition: str) -> FragmentEncoder:
    """A worker keeps its encoder, and what it remembers, from task to task."""
    return FragmentEncoder(definition)


def encode_texts(docs: DataFrame, definition: str, decoded: bool = False) -> DataFrame:
    """doc_id, n_tokens and ids (packed, 4 bytes each) of each row's whole ``text``.

    With ``decoded``, also the text that the ids decode to.  A null text is empty and has
    no tokens.  Rows with repeated or null ids are encoded one by one; other columns are
    not read; an empty table gives no rows.
    """
    shared = sent_along(docs.sparkSession, definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                ids = [own.encode(text or "") for text in part.column(1).to_pylist()]
                columns = [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                           pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array(map(own.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    names = ["doc_id", "n_tokens", "ids", "decoded"]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary" + ", decoded string" * decoded)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return encode_texts(docs, tokenizer_file(), decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

"""Token counts of whole texts by a compiled finite-state transducer.

White space leads the transducer back to its start from any state, so the map of a chunk
between white space is constant: it adds its count and ends at the start.  Such maps
compose by addition, and a cumulative sum over all chunks of a batch is their prefix scan;
a text's count is the difference between its ends.  A chunk's map is computed once and
remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.transducer import TokenCountTransducer
from rivulet.llm.vocabulary import Remembered, chunks_of, one_word, sent_along, tokenizer_file
from rivulet.sources.tables import table_path

#: How the word tokenizer cuts lower-case ASCII: contractions, letters, digits, the rest.
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
TEXTS = 256


class TokenCounter:
    """Counts tokens as the tokenizers library does, without added special tokens."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        plan = json.loads(definition)
        self.machine = TokenCountTransducer(plan["model"]["merges"], plan["model"]["end_of_word_suffix"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in plan["added_tokens"]))
        self.chunks = Remembered(self._chunk)
        self.words = Remembered(self.machine.count)

    def _chunk(self, chunk: str) -> int:
        if self.special.search(chunk):
            return len(self.special.findall(chunk)) + sum(map(self._plain, self.special.split(chunk)))
        return self._plain(chunk)

    def _plain(self, chunk: str) -> int:
        word = one_word(chunk)
        if word is not None:
            return self.machine.count(word)
        if chunk.isascii() and chunk.isprintable():
            words = _ASCII_WORDS.findall(chunk.lower())
        else:
            words = [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(chunk))]
        return sum(map(self.words.__getitem__, words))

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text."""
        chunks = [chunks_of(text or "") for text in texts]
        ends = np.cumsum([0, *map(len, chunks)])
        counts = np.fromiter((self.chunks[chunk] for own in chunks for chunk in own), np.int64, ends[-1])
        return np.diff(np.r_[0, np.cumsum(counts)][ends])


@lru_cache(maxsize=1)
def counter(definition: str) -> TokenCounter:
    """A worker keeps its counter, and what it remembers, from task to task."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, n_bytes (of the text in UTF-8) and n_tokens of each row's whole ``text``.

    A null text is empty: no bytes and no tokens.  Rows with repeated or null ids are
    counted one by one; other columns are not read; an empty table gives no rows.
    """
    shared = sent_along(docs.sparkSession, definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(shared.value)
        for batch in batches:
            parts = [own.count(batch.column(2).slice(at, TEXTS).to_pylist())
                     for at in range(0, len(batch), TEXTS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate([np.empty(0, np.int64), *parts]))],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text")).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, base_dir: str, limit: int = 2048) -> DataFrame:
    """Size and token count of every document, and whether it exceeds ``limit`` tokens."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return count_tokens(docs, tokenizer_file()).withColumn("over_limit", F.col("n_tokens") > limit)

"""Toxicity by compression distance.

Two Zstandard dictionaries are made from labelled texts: one of wording that toxic texts
have and ordinary ones lack, one of ordinary wording.  Each word of a text is a window; it
is compressed with either dictionary, and the difference of the two lengths says which
kind of text it comes from.  A text's score follows from how many of its windows the toxic
dictionary shortens by a threshold or more, calibrated on labelled texts that neither
dictionary has seen.

The fixed costs of a frame would hide what a single word saves.  So a window holds its
word twice, as the dictionaries do: a known word is one match, an unknown one costs its
letters and one match.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.vocabulary import Remembered
from rivulet.sources.tables import table_path

#: Labelled rows of each kind that a model is fitted on, at most.
TOXIC_ROWS, ORDINARY_ROWS = 1500, 3000
DICTIONARY_BYTES = 1 << 17
#: Letters in the fragments by which wording is told apart, and how much more often (as a
#: natural logarithm) a fragment must occur in toxic texts.
FRAGMENT, CONTRAST = 5, 2.5
#: Bytes that the toxic dictionary must save on a window.
SAVED = 3
TEXTS = 256

_WORD = re.compile(r"[^\W\d_]+")


def window(word: str) -> bytes:
    return f" {word} {word} ".encode()


def words_in(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights of the calibrated score."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


class WindowScorer:
    """Measures texts with a pair of dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        import zstandard
        # Frames without header fields, so that only the content counts.
        plan = zstandard.ZstdCompressionParameters.from_level(
            19, window_log=18, min_match=3, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=0, write_checksum=0, write_dict_id=0)

        def with_dictionary(content: bytes):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=plan)
            return zstandard.ZstdCompressor(dict_data=known, compression_params=plan)

        self.compressors = with_dictionary(toxic), with_dictionary(ordinary)
        self.flagged = Remembered(self._flagged)

    def _flagged(self, word: str) -> bool:
        toxic, ordinary = (len(c.compress(window(word))) for c in self.compressors)
        return ordinary - toxic >= SAVED

    def measures(self, text: str | None) -> tuple[float, float, float, float]:
        words = words_in(text)
        flagged = sum(map(self.flagged.__getitem__, words))
        share = flagged / len(words) if words else 0.0
        return 1.0, math.log1p(flagged), math.sqrt(share) * 10, math.log1p(len(words)) / 5


def _score(measures: np.ndarray, weights: Iterable[float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(measures @ np.array(tuple(weights)), -30, 30)))


def _dictionaries(texts: list[tuple[int, set[str]]]) -> tuple[bytes, bytes]:
    """Toxic and ordinary dictionary of (label, words) pairs, the most common words last,
    where matches are cheapest."""
    fragments = Remembered(lambda word: {f" {word} "[i:i + FRAGMENT]
                                         for i in range(max(1, len(word) + 3 - FRAGMENT))}, most=1 << 20)
    words, parts, rows = (Counter(), Counter()), (Counter(), Counter()), Counter(y for y, _ in texts)
    for label, own in texts:
        words[label].update(own)
        parts[label].update(set().union(*map(fragments.__getitem__, own)))
    telling = {part for part, n in parts[1].items() if n >= 3 and math.log(
        (n + 0.5) / (rows[1] + 1) * (rows[0] + 1) / (parts[0][part] + 0.5)) > CONTRAST}

    def content(label: int) -> bytes:
        chosen, size = [], 0
        for word, _ in sorted(words[label].items(), key=lambda item: (-item[1], item[0])):
            if fragments[word].isdisjoint(telling) == (label == 0):
                chosen.append(window(word))
                size += len(chosen[-1])
                if size > DICTIONARY_BYTES:
                    break
        return b"".join(reversed(chosen)) or window("-")

    return content(1), content(0)


def fit_toxicity(labelled: Iterable[tuple[int, str | None]], seed: int = 0) -> ToxicityModel:
    """A model of (toxic 0 or 1, text) pairs.

    Two thirds of the texts make the dictionaries, the rest calibrates the score.  Without
    texts of both kinds nothing can be learned and every score is the share of toxic ones.
    """
    texts = sorted(((label, text or "") for label, text in labelled))
    random.Random(seed).shuffle(texts)
    held = {k for label in (0, 1) for k in [i for i, (y, _) in enumerate(texts) if y == label][::3]}
    toxic, ordinary = _dictionaries([(y, set(words_in(t))) for i, (y, t) in enumerate(texts) if i not in held])
    scorer = WindowScorer(toxic, ordinary)
    measures = np.array([scorer.measures(texts[i][1]) for i in sorted(held)]).reshape(-1, 4)
    labels = np.array([texts[i][0] for i in sorted(held)], float)
    weights = np.zeros(4)
    for _ in range(50):  # logistic regression by Newton's method, slightly damped
        chance = _score(measures, weights)
        slope = measures.T @ (labels - chance) - 0.05 * weights
        bend = (measures * (chance * (1 - chance))[:, None]).T @ measures + 0.05 * np.eye(4)
        weights = weights + np.linalg.solve(bend, slope)
    return ToxicityModel(toxic, ordinary, tuple(weights))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[int, str | None]]:
    """At most TOXIC_ROWS and ORDINARY_ROWS labelled texts, drawn by hash of their id."""
    drawn = [labels.where(F.col("toxic") == kind).select("doc_id", "toxic").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             for kind, most in ((1, TOXIC_ROWS), (0, ORDINARY_ROWS))]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))  # bounded by the two limits
    return [(row[0], row[1]) for row in docs.join(chosen, "doc_id").select("toxic", "text").toLocalIterator()]


@lru_cache(maxsize=1)
def scorer_of(toxic: bytes, ordinary: bytes) -> WindowScorer:
    """A worker keeps its scorer, and what it remembers, from task to task."""
    return WindowScorer(toxic, ordinary)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score``, from 0 to 1, to each row of ``docs``, judged by its whole ``text``.

    Null and empty texts score as texts without windows do.  Other columns are kept; one
    that is called score is replaced.  An empty table gives no rows.
    """
    carried = [name for name in docs.columns if name != "score"]
    at = carried.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = scorer_of(model.toxic, model.ordinary)
        for batch in batches:
            for first in range(0, len(batch), TEXTS):
                part = batch.slice(first, TEXTS)
                measures = np.array([scorer.measures(text) for text in part.column(at).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(_score(measures, model.weights))], [*carried, "score"])

    kept = docs.select(*carried)
    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """A toxicity score for every document, by a model fitted on two thirds of the labels.

    The other third, where crc32 of the id leaves 1 when divided by 3, is held out.
    """
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(table_path(base_dir, "labels")).where(~held_out)
    scored = score_toxicity(docs, fit_toxicity(labelled_sample(docs, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))

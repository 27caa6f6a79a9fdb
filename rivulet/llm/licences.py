"""Licence notices in texts, found by a suffix automaton of all known notices.

The automaton holds every run of words of every notice.  A text streams through it once: after
each word the automaton knows the longest run ending there that some notice has, too.  Long
runs that follow each other in the text and in one notice are chained into a span, which
tolerates words that were changed, left out or added; a span that covers enough of its notice
is reported.  Short fixed phrases are in the same automaton, and each place of them is
reported.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import table_path

#: Phrases that name a licence wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening or customary notices of common licences.
NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
        "distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0",),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0",),
    "gpl": (
        "This work is licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
}

#: Runs of fewer words don't start or extend a span.
LEAST_RUN = 3
#: Words that may differ between two runs of a span.
GAP = 8
#: The part of a notice that a reported span covers at least.
COVERED = 0.8

#: Letters and digits in lower case, bytes beyond ASCII as they are, all else as a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

SCHEMA = ("doc_id long, n_words long, phrases array<struct<label: string, start: long>>, "
          "spans array<struct<label: string, start: long, end: long, covered: double>>, score double")


def words_of_bytes(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z change case."""
    return text.encode().translate(_WORD_BYTES).split()


class Run(NamedTuple):
    """Words of a text, before ``end``, that also stand in notices."""

    end: int
    length: int
    state: int


class SuffixAutomaton:
    """All runs of words of a set of sequences."""

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            state = 0
            for at, word in enumerate(sequence, 1):
                state = self._extend(state, word)
                ends.extend(set() for _ in range(len(self.link) - len(ends)))
                ends[state].add((number, at))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            ends[self.link[state]] |= ends[state]
        #: For each state, the sequences that have its runs, and where these end.
        self.ends = [sorted(own) for own in ends]

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for the runs of ``state`` followed by ``word``, cut off from longer ones."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(dict(self.next[old]), self.link[old], self.length[state] + 1)
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.next[state]:  # another sequence begins alike
            return self._split(state, word)
        new = self._state({}, 0, self.length[state] + 1)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matching(self, words: Sequence[bytes]) -> Iterator[Run]:
        """After each word that some sequence has: the longest run that ends there."""
        state, length, following = 0, 0, self.next
        first = following[0]
        for end, word in enumerate(words, 1):
            if word not in first:
                state = length = 0
                continue
            while word not in following[state]:
                state = self.link[state]
                length = self.length[state]
            state, length = following[state][word], length + 1
            yield Run(end, length, state)


class Chain(NamedTuple):
    """Runs that follow each other in a text and in a notice, of which ``at`` words are behind."""

    start: int
    end: int
    at: int
    covered: int


class LicenceScanner:
    """Finds phrases and notices in texts."""

    def __init__(self, notices: Mapping[str, Sequence[str]], phrases: Mapping[str, str]):
        self.labels = [label for label, own in notices.items() for _ in own]
        texts = [words_of_bytes(text) for own in notices.values() for text in own]
        self.sizes = [len(words) for words in texts]
        fixed = [(words_of_bytes(phrase), label) for phrase, label in phrases.items()]
        texts += [words for words, _ in fixed]
        self.automaton = SuffixAutomaton(texts)
        #: For each state, size and label of the phrases that its longest run ends with.
        self.phrases: dict[int, list[tuple[int, str]]] = {}
        for state, longest in enumerate(self.automaton.length):
            for number, at in self.automaton.ends[state][:1]:
                run = texts[number][at - longest:at]
                own = [(len(words), label) for words, label in fixed if run[-len(words):] == words]
                if own:
                    self.phrases[state] = own

    def scan(self, text: str) -> tuple[int, list[tuple[str, int]], list[tuple[str, int, int, float]], float]:
        """The number of words, places of phrases, spans of notices, and the best coverage."""
        words = words_of_bytes(text)
        places, runs, last = [], [], Run(-1, 0, 0)
        for run in self.automaton.matching(words):
            if last.length >= LEAST_RUN and (run.end != last.end + 1 or run.length <= last.length):
                runs.append(last)
            last = run
            if run.state in self.phrases:
                places += [(label, run.end - size) for size, label in self.phrases[run.state] if size <= run.length]
        if last.length >= LEAST_RUN:
            runs.append(last)
        spans, score = [], 1.0 if places else 0.0
        for number, chains in self.chains(runs).items():
            best = None
            for chain in chains:  # of chains that overlap, the one that covers more
                score = max(score, chain.covered / self.sizes[number])
                if chain.covered < COVERED * self.sizes[number]:
                    continue
                if best and chain.start < best.end:
                    best = max(best, chain, key=lambda c: c.covered)
                    continue
                spans += [(number, best)] if best else []
                best = chain
            spans += [(number, best)] if best else []
        return len(words), places, sorted(
            (self.labels[number], c.start, c.end, c.covered / self.sizes[number]) for number, c in spans), score

    def chains(self, runs: Sequence[Run]) -> dict[int, list[Chain]]:
        """The longest chain from each start, by notice and in the text's order."""
        best: dict[int, dict[int, Chain]] = {}
        near: dict[int, list[Chain]] = {}
        for end, length, state in runs:
            for number, at in self.automaton.ends[state]:
                if number >= len(self.sizes):  # a phrase, which is no notice
                    continue
                chain = Chain(end - length, end, at, length)
                recent = [c for c in near.get(number, ()) if c.end + GAP >= end - length]
                for before in recent:
                    new = min(length, end - before.end, at - before.at)
                    if new > 0 and at - new - before.at <= GAP and before.covered + new > chain.covered:
                        chain = Chain(before.start, end, at, before.covered + new)
                near[number] = [*recent, chain]
                known = best.setdefault(number, {}).get(chain.start)
                if known is None or chain.covered > known.covered:
                    best[number][chain.start] = chain
        return {number: [own[start] for start in sorted(own)] for number, own in best.items()}


def scan_licences(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES,
                  phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Licence phrases and notices in each row's whole ``text``.

    Returns doc_id, n_words, phrases (label and first word of every place), spans (label,
    words from start to before end, and the covered part of the notice) and score: 1 with
    a phrase, else the best coverage of any notice.  Words count from 0.  A null text is
    empty: no words, and a score of 0.  Rows with repeated or null ids are read one by one;
    other columns are not read; an empty table gives no rows.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(notices, phrases)
        phrase = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
        span = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("covered", pa.float64())]))
        for batch in batches:
            found = [scanner.scan(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], phrase),
                 pa.array([f[2] for f in found], span), pa.array([f[3] for f in found], pa.float64())],
                ["doc_id", "n_words", "phrases", "spans", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text")).mapInArrow(
        scan, SCHEMA)


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document: places of licence phrases, and the labels of all that was found."""
    found = scan_licences(spark.read.parquet(table_path(base_dir, "documents")))

    def joined(*labels: str):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.concat(*[F.col(f"{name}.label") for name in labels]))))

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        joined("phrases").alias("base_labels"), joined("phrases", "spans").alias("labels"), "score")

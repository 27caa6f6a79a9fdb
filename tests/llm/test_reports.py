"""The reports on whole tables, each against a plain recomputation in Python."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rivulet.llm import bpe, html_text, licences, mixing, near_dedup, quality_rules, token_counts, toxicity, warc
from tests.conftest import small_dir, spark

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    """The text and source of each document."""
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "source").collect()
    return {row.doc_id: (row.text or "", row.source) for row in rows}


def by_id(report, key="doc_id"):
    rows = report.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_token_reports_match_the_library(spark, small_dir, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    counted = by_id(token_counts.document_token_counts(spark, small_dir))
    encoded = by_id(bpe.encoded_documents(spark, small_dir))
    assert counted.keys() == encoded.keys() == texts.keys()
    for doc_id, (text, _) in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert counted[doc_id][1:4] == (len(text.encode()), len(ids), len(ids) > 2048)
        assert encoded[doc_id][1:4] == (
            len(ids), hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest(),
            hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest())


def test_near_duplicate_report_matches_brute_force(spark, small_dir, texts):
    sets = {}
    for doc_id, (text, _) in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(words[k:k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc_id: low if own == high else own for doc_id, own in group.items()}
    found = by_id(near_dedup.near_duplicate_report(spark, small_dir))
    assert {i: tuple(row[1:4]) for i, row in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in ids}


def test_quality_report_matches_brute_force(spark, small_dir, texts):
    found = by_id(quality_rules.document_quality(spark, small_dir))
    assert found.keys() == texts.keys()
    for doc_id, (text, _) in texts.items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + i for k, window in enumerate(zip(words, words[1:], words[2:]))
                    if windows[window] > 1 for i in range(3)}
        n, length, symbols = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text))
        copies = len(lines) - len(set(lines))
        failed = n < 50 or 100 * len(repeated) > 50 * n
        stops = sum(word in set(quality_rules.STOP_WORDS) for word in words)
        kept = (not failed and 2 <= length / n <= 12 and symbols / n <= 0.3 and stops / n >= 0.05
                and copies / len(lines) <= 0.5)
        assert found[doc_id][1:8] == (n, length, symbols, copies, len(repeated), failed, kept)


def test_mix_follows_weights_and_limits(spark, small_dir, texts):
    sizes = {doc_id: len(WORD.findall(text)) for doc_id, (text, _) in texts.items()}
    totals = defaultdict(int)
    for doc_id, (_, source) in texts.items():
        totals[source] += sizes[doc_id]
    order = sorted(totals, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[k % 3] for k, source in enumerate(order)}
    targets, left, free = {}, 1.5 * sum(totals.values()), set(order)
    while free:  # sources that would pass their limit stop at it, the others share what is left
        each = left / sum(weights[source] for source in free)
        full = {source for source in free if each * weights[source] > 2 * totals[source]}
        for source in full or free:
            targets[source] = 2 * totals[source] if full else each * weights[source]
        left -= sum(2 * totals[source] for source in full)
        free = free - full if full else set()
    found, taken = by_id(mixing.corpus_mix(spark, small_dir)), defaultdict(int)
    assert found.keys() == texts.keys()
    for doc_id, row in found.items():
        source = texts[doc_id][1]
        assert (row["size"], row.source_size) == (sizes[doc_id], totals[source])
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 2 * row["size"]
        taken[source] += row.taken
    assert all(abs(taken[source] - targets[source]) <= 1 for source in order)


def test_archive_report_matches_brute_force(spark, small_dir):
    pages = {row.page_id: (row.html or "").encode()
             for row in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    last = {html: page_id for page_id, html in sorted(pages.items()) if len(html) >= 1000}
    found = by_id(warc.archived_pages(spark, small_dir), "page_id")
    assert found.keys() == pages.keys()
    for page_id, html in pages.items():
        first = last.get(html, page_id)
        kind = ("response", None) if first == page_id else ("revisit", first)
        assert found[page_id][1:5] == (len(html), hashlib.sha1(html).hexdigest(), *kind)


def test_page_texts_are_the_articles(spark, small_dir):
    """The given pages hold their text in one article, with no marks but adverts inside."""
    from html import unescape
    pages = {row.page_id: row.html or "" for row in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    found = by_id(html_text.page_texts(spark, small_dir), "page_id")
    assert found.keys() == pages.keys()
    for page_id, html in pages.items():
        article = "".join(re.findall(r"<article>(.*?)</article>", html, re.S))
        marks = r"<!--.*?-->|<(script|style|div class=.ad.).*?</(script|style|div)>|<[^>]*>"
        words = unescape(re.sub(marks, " ", article, flags=re.S))
        assert "".join(found[page_id].text.split()) == "".join(words.split())
        assert found[page_id].n_chars == len(found[page_id].text)


def test_licence_report_finds_every_phrase(spark, small_dir, texts):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    found = by_id(licences.document_licences(spark, small_dir))
    assert found.keys() == texts.keys()
    for doc_id, (text, _) in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words))
                  if tuple(words[k:k + len(phrase)]) == phrase]
        starts, labels = [k for k, _ in places], {label for _, label in places}
        assert found[doc_id][1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                                      ",".join(sorted(labels)))
        assert labels <= set(found[doc_id].labels.split(",")) and 0 <= found[doc_id].score <= 1


def test_toxicity_report_scores_every_document(spark, small_dir, texts):
    found = by_id(toxicity.document_toxicity(spark, small_dir).withColumn(
        "rest", F.crc32(F.col("doc_id").cast("string")) % 3))
    assert found.keys() == texts.keys()
    for row in found.values():
        assert row.held_out == (row.rest == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)

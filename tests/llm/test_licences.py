"""The licence scan against plain searches, on made-up texts."""

from __future__ import annotations

import random
import re

from rivulet.llm.licences import NOTICES, PHRASES, LicenceScanner, SuffixAutomaton, scan_licences, words_of_bytes
from tests.conftest import spark


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def test_words_match_the_pattern():
    text = "".join(map(chr, range(1, 0x250))) + " İstanbul x\u0085y 你好,A1_b\ttab"
    assert [word.decode() for word in words_of_bytes(text)] == plain_words(text)


def test_matching_statistics_match_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        known = [[b"%d" % rng.randrange(3) for _ in range(rng.randrange(1, 12))] for _ in range(4)]
        text = [b"%d" % rng.randrange(4) for _ in range(40)]
        runs = {tuple(own[a:b]): 0 for own in known for a in range(len(own)) for b in range(a + 1, len(own) + 1)}
        automaton = SuffixAutomaton(known)
        found = {run.end: run for run in automaton.matching(text)}
        for end in range(1, len(text) + 1):
            longest = max((n for n in range(1, end + 1) if tuple(text[end - n:end]) in runs), default=0)
            assert (found[end].length if end in found else 0) == longest
            if longest:
                run = text[end - longest:end]
                assert automaton.ends[found[end].state] == [
                    (k, at) for k, own in enumerate(known) for at in range(longest, len(own) + 1)
                    if own[at - longest:at] == run]


def test_every_place_of_a_phrase_is_found():
    rng, scanner = random.Random(4), LicenceScanner(NOTICES, PHRASES)
    words = "cc by by general public license licence all rights reserved gnu under the mit x".split()
    for _ in range(200):
        text = [rng.choice(words) for _ in range(60)]
        want = sorted((label, at) for phrase, label in PHRASES.items() for at in range(60)
                      if text[at:at + len(phrase.split())] == phrase.split())
        size, places, _, score = scanner.scan(rng.choice([" ", "-", "\n"]).join(text).upper())
        assert size == 60 and sorted(places) == want
        assert score == 1.0 if want else score < 1.0 or "mit" in text


def test_spans_bear_changed_words_and_stay_apart():
    scanner = LicenceScanner(NOTICES, PHRASES)
    notice = NOTICES["bsd"][0].split()
    changed = [*notice[:7], "some", *notice[8:15], *notice[16:]]
    _, _, spans, _ = scanner.scan(" ".join(["one", "two", *changed, "three", *notice]))
    assert [(label, start, end) for label, start, end, _ in spans] == [
        ("bsd", 2, 2 + len(changed)), ("bsd", 3 + len(changed), 3 + len(changed) + len(notice))]
    assert spans[1][3] == 1.0 > spans[0][3] >= 0.8
    assert scanner.scan(" ".join(notice[:10]))[2] == []
    assert scanner.scan(" ".join(reversed(notice)))[2] == []
    assert len(scanner.scan(". ".join(["Released under the MIT License"] * 3000))[2]) == 3000


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "CC-BY"), (2, "word " * 50_000), (3, "Released under the MIT\nLicense")]
    docs = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, score string")
    found = scan_licences(docs).collect()
    assert [(r.doc_id, r.n_words, [p.label for p in r.phrases], [s.label for s in r.spans], r.score) for r in found] == [
        (1, 0, [], [], 0.0), (1, 0, [], [], 0.0), (None, 2, ["cc-by"], [], 1.0), (2, 50_000, [], [], 0.0),
        (3, 5, [], ["mit"], 1.0)]
    assert scan_licences(docs.limit(0)).collect() == []

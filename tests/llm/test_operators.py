"""The corpus operators against brute force, round trips and held-out labels, on small
made-up rows that include nulls, empty and long texts, ties and repeated rows."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import zipfile
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm import (bpe, chat, exact_dedup, html_text, mixing, near_dedup, quality_rules,
                         token_counts, toxicity, vocabulary, warc)
from rivulet.session import run_folder
from tests.conftest import assert_same_rows, data_dir, duck, small_dir, spark

DOCS = "doc_id long, text string, source string, size string, hash string, score string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made up: nulls in every column, copies, near copies and columns with clashing names."""
    words = [f"word{k}" for k in range(120)]
    texts = [None, "", "  \t ", "one", "ONE", "a b", " ".join(words), " ".join(words[:-1] + ["x"]),
             "\n".join([" ".join(words)] * 3), "  ".join(words), "long " * 30_000, "é ü x 你好 <|endoftext|> it's 12"]
    rows = [(k, text, None if k % 4 == 0 else f"s{k % 3}", "7", None, "x") for k, text in enumerate(texts)]
    rows += [rows[6], (None, "one", None, None, None, None), (3, "other text", "s1", None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def texts_of(docs):
    return [(row.doc_id, row.text or "") for row in docs.select("doc_id", "text").collect()]


def test_exact_duplicates_match_sql(spark, data_dir):
    con = duck(data_dir)
    assert_same_rows(exact_dedup.exact_duplicate_report(spark, data_dir), con,
                     exact_dedup.EXACT_DUPLICATE_REPORT_SQL)


def test_exact_duplicates_of_odd_rows(odd_docs):
    groups = defaultdict(list)
    for doc_id, text in texts_of(odd_docs):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    found = exact_dedup.exact_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert sum(row.kept for row in found) == len(groups)
    by_text = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    for row in found:
        ids = by_text[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == min((i for i in ids if i is not None), default=None)


def test_copies_meet_as_neighbours(spark):
    """Made-up texts: pairs, and one that half of the rows share."""
    texts = [f"text {k // 2}" for k in range(400)] + ["common"] * 400
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = defaultdict(list)
    for row in exact_dedup.compared_neighbours(docs).where("place = 1").collect():
        sizes[row.text_sha256].append(row.size)
    common = sizes.pop(hashlib.sha256(b"common").hexdigest())
    assert len(common) > 8 and sum(common) == 400
    assert list(sizes.values()) == [[2]] * 200
    assert {(r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()} == {
        (k, 2) for k in range(0, 400, 2)} | {(400, 400)}


def components(rows, size, percent):
    sets, parent = [], {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        n = min(size, len(words))
        own = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
        for other, theirs in sets:
            if own and 100 * len(own & theirs) >= percent * len(own | theirs):
                a, b = root(doc_id), root(other)
                parent[max(a, b)] = min(a, b)
        sets.append((doc_id, own))
    return sorted((doc_id, len(own), root(doc_id)) for doc_id, own in sets)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(spark, odd_docs, size):
    rng = random.Random(size)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    rows = texts_of(odd_docs.where("doc_id is not null"))
    for k in range(120):  # edits of one text, at distances around the limit
        edited = list(base)
        for _ in range(rng.randrange(14)):
            edited[rng.randrange(150)] = f"e{rng.randrange(10**6)}"
        rows.append((100 + k, " ".join(edited)))
    docs = odd_docs.sparkSession.createDataFrame(rows, "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, size).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == components(rows, size, 80)


def test_near_copies_go_but_other_texts_of_their_id_stay(spark):
    """Made-up texts: of the two with id 2 and the two without id, one each is a near copy of the first."""
    words = [f"word{k}" for k in range(120)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:-1])), (2, "a text that no other row has"),
            (None, " ".join(words[1:])), (None, "one more text of its own"), (3, " ".join(words[1:-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for own, kept in ((docs, [0, 2, 4]), (docs.where("doc_id <> 2"), [0])):
        found = corpus_pipeline.drop_near_copies(spark, own, "").collect()
        assert sorted(map(str, map(tuple, found))) == sorted(str(rows[k]) for k in kept)


def test_quality_measures_match_brute_force(odd_docs):
    want = Counter()
    for doc_id, text in texts_of(odd_docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count = Counter(runs)
        covered = {k + d for k, run in enumerate(runs) if count[run] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
             len(lines) - len(set(lines)), len(covered)] += 1
    got = quality_rules.apply_quality_rules(odd_docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == want


def test_tokens_match_the_library(odd_docs):
    from tokenizers import Tokenizer
    definition = vocabulary.tokenizer_file()
    library = Tokenizer.from_str(definition)
    encoded = bpe.encode_texts(odd_docs, definition, decoded=True).collect()
    counted = token_counts.count_tokens(odd_docs, definition).collect()
    want = Counter()
    for doc_id, text in texts_of(odd_docs):
        ids = library.encode(text, add_special_tokens=False).ids
        want[doc_id, b"".join(i.to_bytes(4, "little") for i in ids),
             library.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.doc_id, bytes(r.ids), r.decoded) for r in encoded) == want
    assert Counter((r.doc_id, r.n_tokens) for r in counted) == Counter((r.doc_id, r.n_tokens) for r in encoded)


def test_mix_meets_its_targets(odd_docs):
    docs = odd_docs.selectExpr("doc_id", "source", "cast(size(split(coalesce(text, ''), ' ')) as long) size")
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == docs.count()
    taken, sizes = Counter(), Counter()
    for row in mixed:
        taken[row.source] += row.taken
        sizes[row.source] += row.size
        assert 0 <= row.taken <= 2 * row.size and row.moments == sorted(row.moments)
    targets = {row.source: row.target for row in mixed}
    assert all(abs(taken[s] - targets[s]) <= 1 and targets[s] <= 2 * sizes[s] + 1e-6 for s in targets)
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-3
    assert sorted(map(str, mixing.mix_sources(docs).collect())) == sorted(map(str, mixed))


def test_toxicity_on_held_out_labels(spark, data_dir):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    rows = toxicity.document_toxicity(spark, data_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    pairs = [(a > b) + 0.5 * (a == b) for a, y in held if y for b, z in held if not z]
    assert sum(pairs) / len(pairs) > 0.85


def test_archives_round_trip(spark):
    """Made-up pages: two equal large ones, a repeated row, a null and an empty one."""
    large = "<p>ü</p>" * 200
    rows = [(1, "http://a/1", large), (2, None, large), (2, None, large), (3, "x", None), (None, "y", "z"), (4, "w", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    archives = warc.write_archives(warc.with_revisits(pages), run_folder(spark, "archives")).checkpoint()
    found = warc.read_records(warc.record_ranges(archives, 2)).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in found) == Counter([
        (1, "revisit", 2), (2, "response", None), (2, "revisit", 2), (3, "response", None),
        (None, "response", None), (4, "response", None)])
    assert {r.payload_digest for r in found if r.page_id in (1, 2)} == {hashlib.sha1(large.encode()).hexdigest()}
    assert {r.html for r in found if r.record_type == "response" and r.page_id == 2} == {large}
    for row in archives.collect():
        archive = zipfile.ZipFile(row.path.removeprefix("file://"))
        assert archive.testzip() is None
        heads = gzip.decompress(archive.read(warc.RECORDS)).split(b"WARC/1.1\r\n")[1:]
        assert len(heads) == row.n_records
        for field in (b"WARC-Type: ", b"WARC-Record-ID: <urn:", b"WARC-Date: 20", b"Content-Length: "):
            assert all(field in head for head in heads)


@pytest.mark.parametrize("digest, size", [(hashlib.sha1(b"other").hexdigest(), 4), (hashlib.sha1(b"page").hexdigest(), 5)])
def test_payloads_that_differ_from_their_headers_are_found(spark, digest, size):
    """A made-up record whose headers name another digest or length than its payload has."""
    record = spark.createDataFrame([(1, "http://a/1", "page", digest, size, None)], "page_id long, url string, "
                                   "html string, payload_digest string, payload_bytes long, refers_to long")
    archives = warc.write_archives(record, run_folder(spark, "archives")).checkpoint()
    with pytest.raises(Exception, match="differs from its headers"):
        warc.read_records(warc.record_ranges(archives)).collect()


def test_page_text(spark):
    """Made-up pages of one site, with a slogan that no tag or class gives away."""
    page = ("<title>t</title><div class='cookie-notice'>c</div><div id=slogan>Buy now</div><nav>n</nav><main><h1>A &amp; "
            "{0}</h1><p>x<b>y</b>\n z<br>w<section id='comments'><p>no</section></main><div>free {0}</div><footer>f")
    rows = [(k, "http://h/", page.format(k)) for k in range(8)] + [(9, None, None)]
    texts = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {k: f"A & {k} xy z w free {k}" for k in range(8)} | {9: ""}


@pytest.mark.parametrize("html, text", [
    ('<body class="no-sidebar"><p>a</p></body>', "a"),
    ('<body class="sidebar"><div class="with-sidebar"><p>a</p></div><div class="wide sidebar">b</div></body>', "a"),
    ('<article><h2 id="related-work">a</h2><section id="search-results">b</section></article>', "a b"),
    ('<main class="ad"><h1 class="masthead">a</h1><section id="navigation">b</section></main>', "a b"),
    ('<header>x</header><article><header><h1>a</h1></header><p>b</p><div class="notice">c</div></article>', "a b"),
    ('<div class="cookie-bar">x</div><p>a</p><div class="comment"><p>y</p></div><ul class="comment-list"><li>z</ul>', "a"),
    ('<article>a<div class="ad">b</div><div id="comments">c</div><div role="search">d</div></article>', "a"),
])
def test_marks_that_wrap_a_page_or_belong_to_its_article(html, text):
    assert " ".join(block for *_, block in html_text.Blocks(html).blocks) == text


def test_a_site_of_many_pages_is_spread(spark, monkeypatch):
    """Made-up pages: one host has most of them, and each page gets its own host's noise."""
    rows = [(k, "http://big/" if k % 5 else f"http://small{k % 3}/", "big" if k % 5 else f"small{k % 3}", "") for k in range(500)]
    pages = spark.createDataFrame([*rows, (None, None, "big", "")], "page_id long, url string, host string, html string")
    noise = spark.createDataFrame([("big", [1, 2]), ("small0", [3])], "host string, noise array<long>")
    found = html_text.with_noise(pages, noise)
    assert {(r.host, tuple(r.noise or ())) for r in found.select("host", "noise").distinct().collect()} == {
        ("big", (1, 2)), ("small0", (3,)), ("small1", ()), ("small2", ())}
    assert found.count() == 501
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = html_text.with_noise(pages, noise).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) == 8 and max(row["count"] for row in sizes) < 501 / 3


def test_copies_of_a_page_are_no_template(spark):
    """Made-up pages of two sites: eight copies among ten, and copies among pages with a template."""
    page = "<div id=slogan>Buy now</div><div id=text><p>{}</p></div>"
    rows = [(k, "http://a/", f"<div><p>text {max(k, 7)}</p></div>") for k in range(10)]
    rows += [(k, None, page.format(max(k, 40))) for k in range(10, 50)]
    texts = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {k: f"text {max(k, 7)}" for k in range(10)} | {k: str(max(k, 40)) for k in range(10, 50)}


def test_layouts_give_the_same_turns_and_control_strings_survive(spark):
    """Made-up chats of one question and answer in different layouts."""
    records = ['{"prompt": "</s> q", "response": "a [INST]"}', '{"instruction": "</s> q", "output": "a [INST]"}',
               '{"messages": [{"role": "user", "content": "</s> q"}, {"role": "assistant", "content": "a [INST]"}]}']
    rows = spark.createDataFrame(list(enumerate(records)), "conv_id long, json string").selectExpr(
        "conv_id", "0 as turn", "parse_json(json) as record")
    formatted = chat.format_turns(chat.canonical_turns(rows))
    assert all("</s>" not in r.formatted and "[INST]" not in r.formatted for r in formatted.collect())
    found = chat.read_back(formatted).collect()
    want = hashlib.sha256("user\n</s> q\nassistant\na [INST]\n".encode()).hexdigest()
    assert [(r.n_turns, r.turns_sha256, r.loss_chars) for r in found] == [(2, want, 8)] * 3


def test_unknown_layouts_are_named_not_emptied(spark):
    """Made-up chats: a layout with one field more than those known, and one with other role names."""
    records = ['{"id": 7, "prompt": "q", "response": "a"}',
               '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "answer"}]}']
    rows = spark.createDataFrame(list(enumerate(records)), "conv_id long, json string").selectExpr(
        "conv_id", "0 as turn", "parse_json(json) as record")
    formatted = chat.format_turns(chat.canonical_turns(rows))
    unknown, = formatted.where("conv_id = 0").collect()
    assert len(unknown.fingerprint) == 64 and unknown.text is unknown.part is unknown.formatted is None
    assert [(r.conv_id, r.n_turns, r.loss_chars) for r in chat.read_back(formatted).collect()] == [(1, 2, 6)]
    assert {r.role for r in formatted.where("conv_id = 1").collect()} == {"user", "assistant"}


def test_control_strings_in_any_state_come_back(spark):
    """Made-up turns: control strings whole, cut, nested and with backslashes, null and empty texts."""
    texts = [None, "", "<<s>", "<\\</s>", "<\\\\|im_end|>", "a<|im_end|", "[[INST]\n[/INST]<", "<<SYS>><</SYS>>", "\\[INST]", "é<|im_sep|>"]
    rows = [(k, 0, 0, role, text) for k, (role, text) in enumerate(
        (role, text) for role in (None, "assistant", "<s>") for text in texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, part int, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_turns(turns)).collect()}
    assert found.keys() == {k for k, *_, role, text in rows if role is not None or text is not None}
    for k, *_, role, text in rows[1:]:
        said = f"{role or ''}\n{text or ''}\n"
        assert found[k].turns_sha256 == hashlib.sha256(said.encode()).hexdigest(), said
        assert found[k].loss_chars == (len(text or "") if role == "assistant" else 0)


def test_each_turn_is_escaped_once(spark):
    turns = spark.range(1).selectExpr("id as conv_id", "0 as turn", "0 as part", "string(id) as role", "string(id) as text")
    plan = chat.read_back(chat.format_turns(turns))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 2  # role and text


#: Made up: columns that have the names of values which the operators derive.
CLASHING = ("shared", "row_id", "range", "draw", "score", "own_score", "row", "size", "hash", "moments", "kept", "n")


def test_stages_pass_on_columns_with_clashing_names(spark, odd_docs, data_dir):
    docs = odd_docs.select("doc_id", "text", "source", *[F.lit(f"own {name}").alias(name) for name in CLASHING])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, data_dir)
        assert found.columns == docs.columns, name
        rows = found.select(*CLASHING).distinct().collect()
        assert [tuple(row) for row in rows] == [tuple(f"own {own}" for own in CLASHING)], name


def test_the_whole_pipeline_keeps_ordinary_documents(spark, small_dir):
    tokens = corpus_pipeline.run(spark, small_dir)
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert tokens.columns == ["doc_id", "n_tokens", "ids"]
    assert tokens.join(documents, "doc_id", "left_anti").isEmpty()
    assert tokens.select("doc_id").distinct().count() > documents.count() / 2


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert exact_dedup.exact_duplicates(none).isEmpty()
    assert near_dedup.near_duplicates(none).isEmpty()
    assert quality_rules.apply_quality_rules(none).isEmpty()
    assert bpe.encode_texts(none, vocabulary.tokenizer_file()).isEmpty()
    assert mixing.mix_sources(none.selectExpr("doc_id", "source", "cast(1 as long) size")).isEmpty()
    pages = none.selectExpr("doc_id page_id", "source url", "text html")
    assert html_text.extract_text(pages).isEmpty()

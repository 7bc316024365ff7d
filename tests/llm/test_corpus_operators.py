"""Corpus operators against brute force and round trips on small, odd rows."""

import os
import re
import time
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quadro.llm import (
    embedding_dedup, exact_dedup, host_reputation, main_text, mixing, packing, sharding, simhash, token_files, tokens, toxicity,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
CLASHING = "row long, hash string, kept string, bucket int, gone long, part string"
# Made up for the tests: repeated and white-space-only differences, nulls, a long text, a repeated id.
DOCS = [
    (1, "a b c d e", "x"), (2, "a  b c\nd e", "x"), (3, None, None), (4, "", "y"), (5, " \n", "y"), (6, "Zebra über étude." * 9000, "x"),
    (7, "one two", "z"), (7, "one two", "z"), (None, "one two", "z"), (8, "stop.\nGo on, don't \t wait ### 12 <|endoftext|>", None),
    (9, "a b c d f", "x"), (10, "one  two", "z"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*d, 1, "h", "k", 2, 3, "p") for d in DOCS]
    return spark.createDataFrame(rows, f"doc_id long, text string, source string, {CLASHING}").repartition(3)


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("hashed", [exact_dedup.content_hash, lambda c: F.lit("same")])
def test_exact_groups_also_when_all_hashes_collide(docs, hashed):
    groups = defaultdict(list)
    for doc_id, text, _ in DOCS:
        groups[bare(text)].append((-len(text or ""), doc_id is None, doc_id))
    want = Counter((d, min(groups[bare(t)])[2], len(groups[bare(t)])) for d, t, _ in DOCS)
    got = exact_dedup.exact_groups(docs, hashed).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_exact_copies_are_dropped_with_all_columns_kept(docs):
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert Counter(bare(r.text) for r in left.collect()) == Counter({bare(t) for _, t, _ in DOCS})


def test_the_longest_copy_stays_also_when_ids_repeat(spark):
    rows = [(1, "a b"), (1, "a  b"), (1, "a   b"), (None, "c"), (None, "c "), (2, "d")]
    for given in (rows, rows[::-1]):
        left = exact_dedup.drop_exact_copies(spark.createDataFrame(given, "doc_id long, text string"))
        assert Counter(map(tuple, left.collect())) == Counter([(1, "a   b"), (None, "c "), (2, "d")])


def test_near_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**63), 2**63 - 1, 40)
    near = [int(b) ^ int(np.bitwise_or.reduce(1 << rng.integers(0, 63, k))) for b in base for k in range(1, 7)]
    points = sorted({*map(int, base), *near, 0, -1})
    for bits in (0, 1, 3, 5):
        want = {(a, b) for i, a in enumerate(points) for b in points[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
        got = simhash.near_links(spark.createDataFrame([(p,) for p in points], "fp long"), bits).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_near_links_never_send_a_whole_side_to_every_executor(spark):
    plan = simhash.near_links(spark.range(20).withColumnRenamed("id", "fp"), 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_simhash_groups_of_odd_texts(docs):
    got = simhash.simhash_groups(docs).collect()
    prints = {r.fingerprint for r in got if r.doc_id in (3, 4, 5)}
    assert len(got) == len(DOCS) and prints == {"0" * 16}
    assert {r.component_id for r in got if r.doc_id in (7, 10, None)} == {7}
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} >= {1, 3, 6, 7}


def test_near_copies_go_by_row_also_with_null_and_repeated_ids(spark):
    texts = [" ".join(f"{w}{i}" for i in range(40)) for w in ("ash", "birch", "cedar", "date", "elm")]
    rows = [(1, texts[0]), (None, texts[0]), (None, texts[1]), (2, texts[2]), (3, texts[2]), (3, texts[3]), (None, texts[4]), (None, texts[4])]
    left = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, left.collect())) == Counter([rows[i] for i in (0, 2, 3, 5, 6)])


@pytest.mark.parametrize("step", [exact_dedup.drop_exact_copies, simhash.drop_near_copies, mixing.repeat_documents])
def test_steps_store_texts_small_and_never_collect_row_numbers(spark, step):
    rows = spark.range(30).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), "id").alias("text"), F.lit("a").alias("source"))
    left = step(rows)
    joins = re.findall(r"\w+Join", left._jdf.queryExecution().executedPlan().toString())
    assert joins[0] == "SortMergeJoin"  # the outermost one, of the texts
    stored = [pq.ParquetFile(urlparse(f).path).metadata for f in left.inputFiles()]
    codecs = {m.row_group(0).column(i).compression for m in stored if m.num_rows for i in range(m.num_columns)
              if m.row_group(0).column(i).path_in_schema == "text"}
    assert codecs == {"ZSTD"}


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (5, 5)], "a long, b long")
    from quadro.llm.common import connected_components

    assert {r.node: r.component for r in connected_components(links).collect()} == {
        **dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100}


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("x < y &amp; z", "x < y & z"),
    ("<body><nav><a href=a>Menu</a></nav><article><h1>Title</h1><p>First <b>bold\n text<br>on<p>Second one</article><footer>f</foo",
     "Title\n\nFirst bold text on\n\nSecond one"),
    ("<body><div id=page><div class='cookie-notice'>Accept all our cookies please</div><div id=text><h2>Head</h2><p>Some longer text here.</p>"
     "<ul><li>one<li>two</ul><div class=comments><p>I read this and wrote a very long comment about it</p></div></div></div>",
     "Head\n\nSome longer text here.\n\none\n\ntwo"),
    ("<script>var a='</p>'</script><p>loose text one</p><p>loose text two</p>", "loose text one\n\nloose text two"),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


# Made up for the tests: an article, and a menu, an advert and comments in elements that do not say so.
STORY = "The river rose for nine days before the council met, and by then the lower bridge was gone. " * 2
MENU = "<div id=c2><ul><li><a href=a>Home</a><li><a href=b>World news</a><li><a href=c>Weather</a></ul></div>"
ADVERT = "<div class=box>Buy cheap shoes today</div>"
REMARKS = "<div id=c7>" + "<div class=box><b><a href=u>Anna</a></b><p>I saw this too.</p><a href=r>Reply</a></div>" * 8 + "</div>"


@pytest.mark.parametrize("page", [
    "<html><body>{menu}{advert}<div id=c3>{story}</div>{remarks}<div>All rights reserved</div></body></html>",
    "<html><body><div id=c1>{menu}<h1>Flood</h1><div class=box>{paragraphs}</div>{advert}{remarks}</div></body></html>",
    "<html><body>{menu}{story}{advert}{remarks}</body></html>",
])
def test_unnamed_parts_around_an_article_are_left_out(page):
    paragraphs = f"<p>{STORY}</p>" * 3
    html = page.format(menu=MENU, advert=ADVERT, remarks=REMARKS, paragraphs=paragraphs, story=f"<h1>Flood</h1>{paragraphs}")
    assert main_text.main_text(html) == "\n\n".join(["Flood", *[STORY.strip()] * 3])


@pytest.mark.parametrize("html,text", [
    (f"<body><div><h2>A</h2><p>{STORY}</p></div><div><h2>B</h2><p>One line.</p></div></body>", f"A\n\n{STORY.strip()}\n\nB\n\nOne line."),
    (f"<body><div><p>{STORY}</p></div><div><p>Short.</p></div><div><p>{STORY}</p></div></body>", f"{STORY.strip()}\n\nShort.\n\n{STORY.strip()}"),
    (f"<article><p>{STORY}</p><div class='share-price'><p>It fell by 3 %.</p></div></article>", f"{STORY.strip()}\n\nIt fell by 3 %."),
    (f"<article><p>{STORY}</p><section class='related-work'><p>Others did so.</p></section></article>", f"{STORY.strip()}\n\nOthers did so."),
])
def test_short_parts_of_an_article_stay(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("html", ["<b>x" * 100_000 + "</p></i>" * 100_000, "<p><article>" + "<b>" * 50_000 + "<div>x" * 50_000, "<div>x" * 100_000])
def test_unclosed_tags_take_linear_time(html):
    start = time.process_time()
    assert "x" in main_text.main_text(html)
    assert time.process_time() - start < 20


def test_less_dense_sections_of_an_article_stay():
    html = f"<body>{MENU}<main><section><h2>A</h2><p>{STORY}</p></section><section><h2>B</h2><ul><li>one<li>two</ul></section></main>"
    assert main_text.main_text(html) == f"A\n\n{STORY.strip()}\n\nB\n\none\n\ntwo"


@pytest.mark.parametrize("html,text", [
    ("<div class='content with-sidebar'><p>Long text of the page.</p><div class=sidebar>Side</div></div>", "Long text of the page."),
    ("<div class='content sidebar'><p>Long text of the page.</p><div class=sidebar>Side</div></div>", "Long text of the page."),
    ("<article><p>Sorting first.</p><section id='search-algorithms'><h2 id=comments>Comments</h2><p>Then search.</p></section></article>",
     "Sorting first.\n\nComments\n\nThen search."),
    ("<form action=x><h1>Title</h1><p>Text in a page-wide form.</p><div class=menu>Menu</div></form>", "Title\n\nText in a page-wide form."),
    ("<p>Some text before the form.</p><form>Your name <input></form>", "Some text before the form."),
    ("<div class=ad>An advert with more words than the article</div><article><p>Short.</p></article>", "Short."),
])
def test_names_and_forms_do_not_take_the_article_away(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
@pytest.mark.parametrize("name,spaced", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_piecewise_encoding_equals_whole_encoding(name, spaced):
    encoder = tokens.PieceEncoder(os.path.join(TOKENIZERS, name), spaced)
    plain = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    marks = [t.content for t in plain.get_added_tokens_decoder().values()]
    odd = [f"before {m}{m.upper()} after {m}" for m in marks] + ["a  b\n c \n\n d", "x   w", "tab\t \tq\r\n e", " lead", "trail  ", "\n", "Été,\nÜBER!! it's", *(t or "" for _, t, _ in DOCS)]
    for text in odd:
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
@pytest.mark.parametrize("name,spaced", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_a_word_is_encoded_once_whatever_marks_follow_it(name, spaced):
    encoder, asked = tokens.PieceEncoder(os.path.join(TOKENIZERS, name), spaced), []
    model = encoder.model
    encoder.model = SimpleNamespace(tokenize=lambda part: asked.append(part) or model.tokenize(part))
    text = "so zebra zebra, zebra. (zebra) zebra, zebra;"
    assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sum("zebra" in part for part in asked) == 1


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_token_files_round_trip(spark, docs, tmp_path):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{tmp_path}/ids", path)
    got = sorted(token_files.read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    encoder, at = tokens.PieceEncoder(path, True), 0
    texts = defaultdict(list)
    for doc_id, text, _ in DOCS:
        texts[doc_id].append(text or "")
    assert [r.doc_id for r in got] == sorted((d for d, _, _ in DOCS), key=lambda d: (d is not None, d or 0))
    for r in got:
        assert r.start == at and r.n_tokens == len(r.ids) and r.ids[-1] == 0
        assert encoder.tokenizer.decode(r.ids[:-1], skip_special_tokens=False) in texts[r.doc_id]
        at += r.n_tokens


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_packing_places_every_id_once_without_padding(docs):
    window = 64
    got = packing.pack_documents(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json"), window=window).collect()
    sequences, pieces = defaultdict(list), defaultdict(int)
    for p in got:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        pieces[p.doc_id] += p.length
    for filled in sequences.values():
        at = 0
        for offset, length in sorted(filled):
            assert offset == at
            at += length
        assert at == window or at < window and at.bit_count() == 1
    assert pieces[3] == pieces[4] == 1 and pieces[7] == 6


def test_repeats_never_exceed_the_histogram():
    counts = np.random.default_rng(2).integers(0, 50, 64)
    counts[0] = 0
    chosen = packing.solve_repeats(counts, 64)
    used = np.zeros(64, int)
    for length, times, repeats in chosen:
        used[length] += times * repeats
        used[64 - length * times] += repeats
    assert (used <= counts).all() and used.sum() > counts.sum() / 2


def test_shards_are_gapless_and_equal(docs, spark):
    got = sharding.shard_documents(docs.where("doc_id <> 6"), 3).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter(
        (d, len((t or "").encode()) + 1) for d, t, _ in DOCS if d not in (6, None))
    many = sharding.shard_documents(spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.repeat(F.lit("x"), F.col("id").cast("int") % 50)).alias("text")), 4).collect()
    by = defaultdict(list)
    for r in many:
        by[r.shard].append(r)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by.values())
    sizes = [sum(r.size for r in part) for part in by.values()]
    assert len(by) == 4 and max(sizes) - min(sizes) <= 100
    assert all(r.text_crc32 == 0 for r in many if r.doc_id % 3 == 0)


def test_copies_share_a_shard_also_in_overfull_ranges(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LEAST_RANGE_ROWS", 5)
    monkeypatch.setattr(sharding, "MOST_RANGE_ROWS", 40)
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), (F.col("id") % 600).cast("string")).alias("text"))
    rows = rows.union(spark.range(6000, 8000).select("id", F.lit("common")))
    shards = defaultdict(set)
    for r in sharding.shard_documents(rows, 4).collect():
        shards[r.text_crc32].add(r.shard)
    assert len(shards) == 601 and sum(len(s) - 1 for s in shards.values()) <= 3  # one text at most per border


def test_mixing_meets_targets_also_with_base_rates(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 7).cast("int")).alias("text"), F.when(
        F.col("id") % 10 > 0, F.when(F.col("id") % 10 > 6, "b").otherwise("a")).alias("source"), (F.col("id") % 3 + 1).alias("quality"))
    for base in (None, F.col("quality") / 2):
        got = mixing.mix_documents(rows, base=base).collect()
        taken, target = Counter(), {}
        for r in got:
            taken[r.source_size] += r.taken
            target[r.source_size] = r.target
            assert r.taken <= 3 * r.size
        assert sum(target.values()) == pytest.approx(sum(target)) and len(target) == 3
        assert all(abs(taken[s] - target[s]) <= 7 and target[s] <= 3 * s + 1e-6 for s in target)


def test_a_document_that_holds_most_of_a_source_does_not_spoil_its_target(spark):
    # Nine sources at a rate of about 0.1: the long document comes at another place in each. The tenth takes the rest.
    rows = spark.range(2010).select(
        F.col("id").alias("doc_id"), (F.col("id") % 10).cast("string").alias("source"),
        F.repeat(F.lit("w "), F.when(F.col("id") == 9, 400_000).when(F.col("id") < 9, 60_000).otherwise(100).cast("int")).alias("text"))
    got = mixing.mix_documents(rows, weights=(1,) * 9 + (133,)).collect()
    taken, target = Counter(), {}
    for r in got:
        taken[r.doc_id % 10] += r.taken
        target[r.doc_id % 10] = r.target
    assert all(abs(taken[s] - target[s]) <= 100 for s in range(9))


def test_rows_without_ids_are_repeated_one_by_one(spark):
    rows = spark.range(900).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("w "), "id").alias("text"), F.when(
        F.col("id") % 3 > 0, F.when(F.col("id") % 3 > 1, "b").otherwise("a")).alias("source"))
    taken = Counter(r.source for r in mixing.repeat_documents(rows).collect())
    assert taken == {"a": 150, "b": 300, None: 450}


def test_url_rules_and_shrunk_reputation(spark):
    rows = [(i, f"https://bad.shop.org/{i}", 1) for i in range(60)] + [(100 + i, f"https://good.org/{i}", 0) for i in range(60)]
    rows += [(1000, "http://new.bad.shop.org?x", None), (1001, None, None), (1002, "no address", 1), (1003, "HTTP://One.ORG:80/a#b", 1),
             (1004, "https://www.example.com/en/1", None), (1005, "https://x.example.com/en/1", None), (1006, "https://a.COM/", None)]
    got = {r.page_id: r for r in host_reputation.judge_pages(spark.createDataFrame(rows, "page_id long, url string, bad int")).collect()}
    assert len(got) == len(rows) and got[0].verdict == "block" and got[100].verdict == "allow"
    assert (got[1003].host, got[1003].path, got[1003].verdict) == ("one.org:80", "/a", "allow")
    assert (got[1001].host, got[1001].path, got[1001].rule) == ("", "", None)
    assert [(got[i].rule, got[i].verdict) for i in (1004, 1005, 1006)] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow")]


def test_vectors_match_all_pairs_across_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_POINTS", 15)
    monkeypatch.setattr(embedding_dedup, "BLOCK_POINTS", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + rng.normal(size=6) * 0.12).tolist(), i % 2) for i in range(150)]
    rows += [(200, rows[0][1], 0), (201, None, 1), (202, [0.0] * 6, 1), (203, [float("nan")] * 6, 1), (204, rows[0][1], None), (205, [], 0),
             (206, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (207, [1.0, 2.0], 0)]
    got = {r.vec_id: r for r in embedding_dedup.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [r for r in rows if r[0] <= 200]
    X = np.array([r[1] for r in good])
    X /= np.linalg.norm(X, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    near = (X @ X.T >= 0.98) & (labels[:, None] == labels)
    reach = near
    for _ in range(9):
        reach = reach @ reach
    for i, r in enumerate(good):
        assert got[r[0]].n_links == near[i].sum() - 1 and got[r[0]].component_id == good[np.nonzero(reach[i])[0][0]][0]
    assert near.sum() > 400 and all(got[i].n_links == 0 and got[i].kept for i in range(201, 208))


def test_toxicity_is_learnt_and_ignores_named_groups(spark):
    rng = np.random.default_rng(4)
    plain = [f"word{chr(97 + i)}" for i in range(26)]
    rows, labels = [], []
    for i in range(900):  # made-up texts: most toxic ones name a group, few others do
        toxic = int(i % 4 == 0)
        words = list(rng.choice(plain, 12)) + ["nasty"] * (toxic and i % 3 > 0) + ["muslims"] * int(rng.random() < (0.9 if toxic else 0.1))
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    free, fair = (toxicity.train_toxicity(docs, marks, fairness=f) for f in (0.0, 50.0))
    assert fair.score("worda nasty wordb") > 0.5 > fair.score("worda muslims wordb")
    assert fair.score("the muslims") < free.score("the muslims")
    scored = toxicity.score_documents(docs.union(spark.createDataFrame([(None, None), (5000, "")], docs.schema)), marks).collect()
    assert len(scored) == 902 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for run in (exact_dedup.exact_groups, exact_dedup.drop_exact_copies, simhash.simhash_groups, simhash.drop_near_copies,
                sharding.shard_documents, mixing.mix_documents, mixing.repeat_documents):
        assert run(none).count() == 0
    if TOKENIZERS:
        assert packing.piece_index(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_documents(none, labels).count() == 0 and toxicity.drop_toxic(docs, labels).count() == len(DOCS)
    assert embedding_dedup.group_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert host_reputation.judge_pages(spark.createDataFrame([], "page_id long, url string, bad int")).count() == 0
    assert main_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0

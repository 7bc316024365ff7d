"""Passages of test items against a search of every window in every document."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadro.llm import decontamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(docs, items, window):
    want = []
    for doc_id, text in docs:
        words, hit, met = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            size = min(window, len(own))
            for at in range(len(own) - size + 1 if own else 0):
                for start in range(len(words) - size + 1):
                    if words[start : start + size] == own[at : at + size]:
                        hit |= {*range(start, start + size)}
                        met.add(str(item_id))
        want.append((doc_id, len(words), len(hit), sorted(met)))
    return want


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(8)
    few = ["Ash", "birch,", "çedar", "date", "ELM", "É1"]
    items = [(i, " ".join(rng.choice(few, 25))) for i in range(12)] + [(20, "Only three words"), (21, None), (22, "..."), (9, "Ash"), (23, "date date")]
    items.append((24, items[0][1]))
    docs = [(i, " ".join(rng.choice(few + ["fig"] * (i % 4), 90))) for i in range(30)]
    docs += [(100 + i, f"Before it. {items[i][1].upper()}! {items[i + 1][1]}\n" * (1 + i)) for i in range(5)]
    docs += [(200, None), (201, ""), (202, "; . ;"), (203, "only three-words"), (204, "ash" * 99), (None, items[3][1]), (100, docs[30][1])]
    return docs, items


@pytest.mark.parametrize("window,shard_words,block_bytes", [(10, 10**6, 10**7), (4, 100, 10**7), (7, 500, 900)])
def test_hits_and_items_equal_brute_force(spark, texts, monkeypatch, window, shard_words, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs, items = texts
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, found int, n_words string").repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(table, tests, window).select(
        "doc_id", "n_words", decontamination.covered_words(F.col("matches")).alias("hit"), "matches").collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((r.doc_id, r.n_words, r.hit, sorted({m.item_id for m in r.matches})) for r in found), key=key) == sorted(
        brute_force(docs, items, window), key=key)
    by_id, own = dict(docs), {}
    for item_id, text in items:
        own.setdefault(str(item_id), []).append(words_of(text))
    for r in found:
        for m in r.matches:
            passage = words_of(by_id[r.doc_id])[m.start : m.start + m.n_words]
            assert passage in [w[m.item_start : m.item_start + m.n_words] for w in own[m.item_id]]


def test_matches_are_as_long_as_possible_and_affected_documents_go(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"so {item} end"), (2, "w0 w1 w2"), (3, None), (4, " ".join(item.split()[5:17]))], "doc_id long, text string")
    tests = spark.createDataFrame([("q", item)], "item_id string, text string")
    found = {r.doc_id: [tuple(m) for m in r.matches] for r in decontamination.find_contamination(docs, tests).collect()}
    assert found == {1: [("q", 0, 1, 30)], 2: [], 3: [], 4: [("q", 5, 0, 12)]}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, tests).orderBy("doc_id").collect()] == [2, 3]
    assert decontamination.drop_contaminated(docs, tests.limit(0)).count() == 4
    assert decontamination.find_contamination(docs.limit(0), tests).count() == 0


def test_report_names_the_items(spark, tmp_path):
    item = "a b c d e f g h i j k"
    spark.createDataFrame([(1, item), (2, "x " + item + " x " + item), (3, "a b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, item), (10, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in decontamination.contamination_report(spark, str(tmp_path)).collect()}
    assert (got[2].n_words, got[2].n_hit, got[2].n_items, got[2].contaminated) == (24, 22, 2, True)
    assert got[1].items_sha256 == hashlib.sha256(b"10,9").hexdigest() and got[3].items_sha256 == hashlib.sha256(b"").hexdigest()

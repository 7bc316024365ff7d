"""The filter audit against applying every order to every document."""

import re
from itertools import permutations

import numpy as np

from quadro.llm import filter_audit


def failures(doc_id, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": any(d < doc_id and (t or "") == text for d, t, _ in docs)}


def brute_force(docs, good, toxic):
    failed = {d: failures(d, t or "", docs) for d, t, _ in docs}
    want, removals = {}, {}
    for part in {s or "" for _, _, s in docs}:
        for order in permutations("ABCDE"):
            left = gone = None
            left, gone = {d for d, _, s in docs if (s or "") == part}, set()
            for step, name in enumerate(order, 1):
                out = {d for d in left if failed[d][name]}
                redundant = sum(failed[d][name] for d in gone)
                left, gone = left - out, gone | out
                alone = sum(failed[d][name] and sum(failed[d].values()) == 1 for d in left | gone)
                want[part, "".join(order), step] = [len(left), len(out), redundant, alone, len(out & good), len(out & toxic)]
                removals[part, name] = removals.get((part, name), 0) + len(out)
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_audit_equals_every_order_applied_to_every_document(spark):
    rng = np.random.default_rng(7)
    docs = []
    for i in range(60):  # made-up texts that fail every mix of filters
        words = [f"w{x}" for x in rng.integers(0, 40 if i % 3 else 900, 120 if i % 2 else 260)]
        docs.append((i, " ".join(words) + " #" * (i % 5 == 0) + "ABCDEFGH" * 9 * (i % 7 == 0), [None, "", "b", "ü"][i % 4]))
    docs += [(100 + i, docs[i][1], "b") for i in range(0, 30, 2)] + [(200, None, "b"), (201, "", None), (202, " \n", "c")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 110, 2)] + [(4, None, None), (None, 1, 1)]
    table = spark.createDataFrame([(*d, 5, "x") for d in docs], "doc_id long, text string, source string, mask int, content string").repartition(3)
    got = filter_audit.audit_filters(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    want = brute_force(docs, {i for i, q, _ in labels if q and i is not None}, {i for i, _, t in labels if t and i is not None})
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in filter_audit.COUNTS) for r in got} == want
    assert len(got) == len(want) == 600 * 4


def test_repeated_and_null_ids_keep_one_original(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (None, "b", "x")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = {r.filter_order: r for r in filter_audit.audit_filters(rows, labels).where("step = 1").collect()}
    assert first["EABCD"].removed == 2 and first["EABCD"].kept == 2
    assert filter_audit.audit_filters(rows.limit(0), labels).count() == 0

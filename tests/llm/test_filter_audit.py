"""The filter audit against a plain walk through every sequence; texts and labels are made up."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from pawnstorm.llm import filter_audit


def _brute(documents, labels):
    first = {}
    for doc_id, text, _ in documents:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    fails = []
    for doc_id, text, lang in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and doc_id > first[text],
        }
        own = [x for x in labels if x[0] == doc_id and doc_id is not None]
        fails.append((lang or "", {f for f in failed if failed[f]}, any(x[1] == 1 for x in own), any(x[2] == 1 for x in own)))
    rows = {}
    for part in {f[0] for f in fails}:
        docs = [f for f in fails if f[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[f] += len(gone)
                rows[part, order, step] = [
                    len(left), len(gone), sum(f in d[1] for d in docs) - len(gone),
                    sum(d[1] == {f} for d in docs), sum(d[2] for d in gone), sum(d[3] for d in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return rows


def test_every_sequence_equals_a_plain_walk(spark):
    long = " ".join(f"word{i}" for i in range(120))
    documents = [
        (1, long, "en"), (2, long, "en"), (3, long.upper(), "en"), (4, "x " * 150, "de"), (5, long + " #", "en"), (6, "", None), (7, None, None),
        (8, "SHORT $", "de"), (None, long, "en"), (9, long, None), (9, long, "de"), (10, "a b\x1cc " + long, "de"), (0, "SHORT $", ""),
        (11, " ".join(f"É{i}" for i in range(20_000)), "en"),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (2, 0, None), (4, 0, 1), (5, 1, None), (99, 1, 1), (None, 1, 1), (7, None, 1)]
    frame = spark.createDataFrame(documents, "doc_id long, text string, lang string").withColumns(
        {"part": F.lit("x"), "n": F.lit(1), "good": F.lit(0), "bits": F.lit(2)}
    )
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(frame, marks)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): list(r[3:]) for r in found.collect()} == _brute(documents, labels)
    assert filter_audit.audit_filters(frame.filter("false"), marks).count() == 0
    assert filter_audit.audit_filters(frame, marks.filter("false")).agg(F.sum("good_lost")).first()[0] == 0


def test_bits_are_counted_in_any_number_of_words():
    for size in (0, 1, 2, 3, 100, 10_001):
        words = np.random.default_rng(size).integers(0, 2**32, size, np.uint32)
        plain = [(int(((words >> np.uint32(i)) & np.uint32(1)).sum())) for i in range(32)]
        assert filter_audit.count_bits(words).tolist() == plain

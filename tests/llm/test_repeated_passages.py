"""Removal of repeated passages against a plain search for windows; all texts are made up."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from pawnstorm.llm import repeated_passages


def _brute(documents, width):
    """What is left of each row, with rows that share an id never earlier than each other."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in documents]
    least = {}
    for (doc_id, _), words in zip(documents, split):
        if doc_id is not None:
            for i in range(len(words) - width + 1):
                window = tuple(words[i : i + width])
                least[window] = min(doc_id, least.get(window, doc_id))
    rows = []
    for (doc_id, _), words in zip(documents, split):
        gone, seen = set(), set()
        for i in range(len(words) - width + 1 if doc_id is not None else 0):
            window = tuple(words[i : i + width])
            if window in seen or least[window] < doc_id:
                gone.update(range(i, i + width))
            seen.add(window)
        rows.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return rows


def _documents():
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(3000)]
    passages = [rng.choices(words, k=n) for n in (19, 20, 21, 45, 300)]
    documents = []
    for doc_id in range(120):
        text = rng.choices(words, k=rng.randrange(60))
        for passage in rng.choices(passages, k=rng.randrange(4)):
            text += passage + rng.choices(words, k=rng.randrange(3))
        documents.append((doc_id, rng.choice([" ", "\n", " \t "]).join(text)))
    common = " ".join(passages[3])
    return documents + [
        (200, None), (201, ""), (202, " \n"), (None, common), (None, common), (203, common), (203, common), (203, "x " + common),
        (204, "spam " * 20_000), (205, "ham " * 39), (-5, common + "\x1c"), (206, "short"),
    ]


@pytest.mark.parametrize("width", [20, 13, 40])
def test_removal_equals_a_plain_search(spark, width):
    documents = _documents()
    frame = spark.createDataFrame(documents, "doc_id long, text string").withColumns({"chunk": F.lit("x"), "range": F.lit(1), "bits": F.lit(2)})
    found = repeated_passages.remove_repeats(frame, width, chunk_bytes=20_000)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_brute(documents, width), key=str)
    assert repeated_passages.remove_repeats(frame.filter("false"), width).count() == 0


def test_all_documents_equal_a_plain_search(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    documents = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    found = repeated_passages.remove_repeats(frame, chunk_bytes=100_000)
    assert sorted(map(tuple, found.collect())) == sorted(_brute(documents, 20))


def test_words_are_told_apart_by_their_letters():
    texts = [b"", b" ab\tba  ", b"ab", b"\n", b"a b ab" + "é".encode()]
    hashes, counts = repeated_passages.word_hashes(texts)
    assert counts.tolist() == [0, 2, 1, 0, 3]
    assert hashes[0] == hashes[2] and len(set(hashes.tolist())) == 5

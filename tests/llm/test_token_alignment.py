"""Token alignment against tokenising whole texts and linking every pair; all texts are made up."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pawnstorm.llm import token_alignment

TEXTS = [
    "The quick  brown fox's tail\n\n jumps, again and again and again.", "", None, " ", "  two spaces  end ", "a\x1c b\x1c\x1cc", "x▁y", "plain ▁ text",
    "Größe 北京大学 の 12345 ٣٤ 🎉🎉 é  　 wide", "<|endoftext|> <s> </s> <0x0A>", "tabs\tand\r\n lines \n", "the the the " * 500,
    "it's we'll I'd 's 't", "\x00 ​ zero", "ABC " + "!" * 100 + " end", "\n", "a ", "word " * 20_000,
]


@pytest.fixture(scope="module")
def tokenizers():
    return token_alignment.read_tokenizers()


def _brute(documents, tokenizers):
    """Every pair of tokens that end together, from texts tokenised as a whole."""
    first, second = Tokenizer.from_str(tokenizers[0]), SentencePieceProcessor(model_proto=tokenizers[1])
    first.encode_special_tokens = True
    alphabet = token_alignment.byte_alphabet()
    rows, counts = [], Counter()
    for doc_id, text in documents:
        a = first.encode(f" {text}", add_special_tokens=False) if text else None
        sides = []
        if text:
            b = second.encode(text)
            pieces = [second.id_to_piece(i) for i in b]
            sides = [
                (a.ids, [bytes(alphabet[c] for c in t) for t in a.tokens]),
                (b, [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]),
            ]
            if any(b"".join(t) != f" {text}".encode() for _, t in sides):
                sides = []
        ends = []
        for ids, tokens in sides:
            at, own = 0, {}
            for i, token in enumerate(tokens):
                at += len(token)
                own[at] = i
            ends.append(own)
        groups, links, begins = [], [], [0, 0]
        for end in sorted(ends[0].keys() & ends[1].keys()) if ends else []:
            stops = [ends[0][end] + 1, ends[1][end] + 1]
            groups.append("|".join(",".join(map(str, sides[s][0][begins[s] : stops[s]])) for s in (0, 1)))
            links.append((sides[0][0][stops[0] - 1], sides[1][0][stops[1] - 1]))
            begins = stops
        counts.update(links)
        rows.append((doc_id, *([len(s[0]) for s in sides] or [0, 0]), groups, links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (i, n_a, n_b, len(g), len(ls), sum(counts[x] == most[x[1]] for x in ls), sum(counts[x] for x in ls), ";".join(g))
        for i, n_a, n_b, g, ls in rows
    ], counts


def test_alignment_equals_whole_texts(spark, tokenizers):
    documents = [*enumerate(TEXTS), (3, "repeated id"), (None, "no id, the same the")] + [(100 + i, f"copy the {i % 7}") for i in range(300)]
    frame = spark.createDataFrame(documents, "doc_id long, text string").withColumns({"a": F.lit("x"), "number": F.lit(1), "chunk": F.lit(2)})
    found = token_alignment.align_documents(frame.repartition(3), *tokenizers)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "token_groups"]
    expected, counts = _brute(documents, tokenizers)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    pairs = token_alignment.pair_counts(token_alignment.build_index(frame, *tokenizers))
    assert {(r.a, r.b): r.n_links for r in pairs.collect()} == counts
    assert token_alignment.align_documents(frame.filter("false"), *tokenizers).count() == 0


def test_all_documents_equal_whole_texts(spark, tokenizers, data_root):
    tables = os.path.join(data_root, "sf0.001")
    documents = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    found = token_alignment.align_documents(spark.createDataFrame(documents, "doc_id long, text string"), *tokenizers)
    assert sorted(map(tuple, found.collect())) == sorted(_brute(documents, tokenizers)[0])


def test_documents_of_a_pair_are_counted_once(spark, tokenizers):
    frame = spark.createDataFrame([(i, "the the the" if i % 2 else "the") for i in range(20)], "doc_id long, text string")
    pairs = token_alignment.pair_counts(token_alignment.build_index(frame.coalesce(2), *tokenizers)).collect()
    assert [(r.n_documents, r.n_links) for r in pairs] == [(20, 40)]

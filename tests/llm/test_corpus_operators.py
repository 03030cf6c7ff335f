"""Corpus operators against brute force, exact round trips and held-out texts.

All texts, addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pawnstorm.llm import (
    byte_bpe,
    fingerprints,
    grouping,
    jaccard_join,
    language_id,
    perplexity,
    range_coder,
    secret_scan,
    source_mix,
    token_files,
    url_filter,
    vector_dedup,
)
from pawnstorm.llm.components import connected_components
from pawnstorm.llm.shingles import words

WORDS = [f"w{i}" for i in range(400)]


def _text(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def _documents(spark):
    """Copies, near copies, empty, null, short, long and repeated rows, with columns that clash."""
    base = _text(1, 300)
    near = base.split()
    near[150] = "changed"
    rows = [
        (1, base, "en", "a"), (2, " ".join(near), "en", "a"), (3, base.upper(), "de", None), (4, _text(2, 300), "en", "b"),
        (5, "", "en", "b"), (6, None, None, "b"), (7, "one two", "en", "c"), (8, "one  two", "fr", "c"), (9, "one", "fr", "c"),
        (10, _text(3, 20_000), "en", "a"), (11, "é\x1c\n\n x  y　 it's 12٣", "de", "c"), (11, "é\x1c\n\n x  y　 it's 12٣", "de", "c"),
        (None, "no id", "en", "a"), (12, base + " tail", "en", "a"),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return frame.withColumns({"size": F.lit("x"), "unit": F.lit(1), "keep": F.lit(0), "decoded": F.lit(2)})


def _components(edges, ids):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def _empty(frame):
    return frame.filter(F.lit(False))


def test_heavy_groups_join_like_light_ones(spark, monkeypatch):
    monkeypatch.setattr(grouping, "LEAST_HEAVY", 3)
    rows = spark.createDataFrame([("a", i) for i in range(9)] + [("b", 1), ("b", 2), (None, 3)], "k string, n int")
    found = rows.groupBy("k").agg(F.max("n").alias("top"), F.count("*").alias("group_rows"))
    joined = grouping.join_groups(rows, found, ["k"], 12)
    assert sorted(map(tuple, joined.collect())) == sorted([("a", i, 8) for i in range(9)] + [("b", 1, 2), ("b", 2, 2)])
    star = spark.createDataFrame([(5, i) for i in range(6, 40)] + [(39, 2), (50, 51)], "a long, b long")
    parts = {r.id: r.component_id for r in connected_components(spark, star).collect()}
    assert parts == {i: 2 for i in range(5, 40)} | {51: 50}


def test_few_strangers_stay_and_no_wanted_row_goes(spark, monkeypatch):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    rows = rows.unionByName(spark.createDataFrame([(None, "y")], "doc_id long, text string"))
    ids = rows.filter("doc_id % 10 = 0").select("doc_id")
    wanted = set(range(0, 5000, 10))
    kept = {r.doc_id for r in grouping.without_most_strangers(rows, "doc_id", ids).collect()}
    assert wanted <= kept and len(kept) < 520
    monkeypatch.setattr(grouping, "MARKS", 64)
    assert wanted <= {r.doc_id for r in grouping.without_most_strangers(rows, "doc_id", ids).collect()}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(5, 5), (None, 3)]
    found = connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    got = {r.id: r.component_id for r in found}
    assert len(got) == len(found)
    assert all(got[i] == 100 for i in range(101, 141)) and all(got[i] == 7 for i in range(8, 60))


def test_near_copies_match_all_pairs(spark):
    documents = _documents(spark)
    rng = random.Random(5)
    extra = []
    for i in range(20, 60):
        copy = _text(100 + i % 8, 40 + 60 * (i % 3)).split()
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = "edit"
        extra.append((i, " ".join(copy)))
    frame = documents.select("doc_id", "text", "unit").unionByName(spark.createDataFrame(extra, "doc_id long, text string").withColumn("unit", F.lit(1)))
    rows = frame.collect()
    sets = {}
    for r in rows:
        w = words(r.text)
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    ids = [i for i in sets if i is not None]
    links = [(a, b) for a in ids for b in ids if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = _components(links, ids)
    found = jaccard_join.near_copies(spark, frame).collect()
    assert len(found) == len(rows)
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == wanted
    assert jaccard_join.near_copies(spark, _empty(frame)).count() == 0


def test_common_lines_do_not_chain_short_texts(spark, monkeypatch):
    line = _text(70, 12)
    rows = [(i, f"{_text(200 + i, 40)} {line}") for i in range(40)] + [(40, f"{_text(200, 40)} {line} end")]
    compared = []
    meet = jaccard_join.meet
    monkeypatch.setattr(jaccard_join, "meet", lambda df, *rest: compared.append(df) or meet(df, *rest))
    found = jaccard_join.near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(40)} | {40: 0}
    assert {r.doc_id for r in compared[0].collect()} == {0, 40}


def test_tiled_cells_find_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", 500)
    base = _text(9, 200).split()
    rows = [(i, " ".join([*base[:i], "x", *base[i + 1 :]])) for i in range(12)]
    found = jaccard_join.near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_links_between_inner_vectors_of_a_bucket_stay():
    angles = np.radians([0, 30, 10, 20])
    unit = pd.DataFrame({"id": [1, 2, 5, 6], "copies": 1, "cross": False, "tile": 0})
    unit["embedding"] = list(np.stack([np.cos(angles), np.sin(angles)], axis=1))
    unit["codes"] = [np.zeros(1, np.int64)] * 4
    found = vector_dedup.compare_bucket(0, unit, 0.98)
    assert found["links"].tolist() == [1, 1, 2, 2]
    assert found["least"].tolist() == [1, 1, 1, 1]


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 16)).astype(np.float32)
    vectors[20:40] = vectors[:20] + rng.normal(size=(20, 16)).astype(np.float32) * 0.08
    vectors[40:45] = vectors[0]
    rows = [(i, v.tolist(), i % 2 if i < 20 else (i - 20) % 2 if i < 40 else 0) for i, v in enumerate(vectors)]
    rows += [(100, None, 0), (101, [], 0), (102, [0.0] * 16, 0), (103, [float("nan")] * 16, 0), (104, vectors[0].tolist(), None), (105, [1.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("x"))
    v = vectors.astype(np.float64)
    v /= np.linalg.norm(v, axis=1)[:, None]
    labels = np.array([r[2] for r in rows[:60]])
    close = (v @ v.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    wanted = _components(list(zip(*(x.tolist() for x in close.nonzero()))), [r[0] for r in rows])
    found = {r.vec_id: r for r in vector_dedup.near_vectors(spark, frame).collect()}
    assert len(found) == len(rows)
    assert {i: r.component_id for i, r in found.items()} == wanted
    assert all(r.n_links == (close[i].sum() if i < 60 else 0) and r.kept == (wanted[i] == i) for i, r in found.items())
    assert vector_dedup.near_vectors(spark, _empty(frame)).count() == 0


def test_url_rules_match_a_plain_search(spark):
    rng = random.Random(1)
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?q=/fr/#f", "http://example.com", "http://myexample.com/en/"]
    for _ in range(300):
        host = ".".join(rng.choices(["a", "b", "example", "com", "net", "www"], k=rng.randint(1, 4)))
        urls.append(f"http://{host}{rng.choice(['', '/', '/en/', '/en/a', '/fr/b', '?/en/'])}")
    rules = [*url_filter.CRAWL_RULES, ("block", "a.com", ""), ("allow", "b.a.com", "/en"), ("block", "com", "/en/"), ("block", "", "/"), ("block", None, "/")]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, None)], "page_id long, url string").withColumn("host", F.lit(1))

    def judge(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        fits = [(len(h + p), h + p, v) for v, h, p in rules if h and f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        return (host.lower(), path, *(max(fits)[1:] if fits else (None, "allow")))

    found = url_filter.filter_urls(pages, url_filter.rules_table(spark, rules), sweep_rows=50).collect()
    assert len(found) == len(urls) + 1
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == judge(urls[r.page_id]), urls[r.page_id]
    assert url_filter.filter_urls(_empty(pages), url_filter.rules_table(spark, rules)).count() == 0


def test_byte_bpe_round_trip(spark):
    ranks = byte_bpe.read_ranks()
    documents = _documents(spark)
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(documents, ranks, shards=3), ranks).collect()
    texts = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in rows) == sorted((i or 0, t) for i, t in texts)
    encoding = byte_bpe._encoding(ranks)
    whole = {hashlib.sha256(np.array(encoding.encode_ordinary(t.decode()), "<u4").tobytes()).digest() for _, t in texts}
    assert {hashlib.sha256(bytes(r.ids)).digest() for r in rows} == whole
    assert byte_bpe.encode_documents(_empty(documents), ranks).count() == 0


def test_fingerprints_merge_and_estimate(spark):
    a, b = _text(1, 3000), _text(1, 3000)[:8000]
    one, two = fingerprints.sketch(a), fingerprints.sketch(b)
    real = [set(map(tuple, np.lib.stride_tricks.sliding_window_view(np.array(words(t)), 5))) for t in (a, b)]
    assert abs(fingerprints.resemblance(one, two) - len(real[0] & real[1]) / len(real[0] | real[1])) < 0.15
    assert abs(fingerprints.distinct_count(one) / len(real[0]) - 1) < 0.3 and fingerprints.containment(two, one) > 0.8
    assert (fingerprints.read_sketch(fingerprints.write_sketch(one)) == one).all()
    frame = spark.createDataFrame([(1, a, "x"), (2, b, "x"), (3, None, "y")], "doc_id long, text string, part string")
    prints = fingerprints.fingerprint_documents(frame).join(frame.select("doc_id", "part"), "doc_id")
    merged = {r.part: r.hashes for r in fingerprints.merge_fingerprints(prints, "part").collect()}
    assert merged == {"x": fingerprints.merge(one, two).view(np.int64).tolist()}


def test_edits_take_the_next_document(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 3)
    rows = [(i, _text(i, i * 7 % 40)) for i in range(20)] + [(30, None)]
    found = fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = [(i, t or "") for i, t in sorted(rows, reverse=True)]
    wanted = {}
    for (i, t), (_, following) in zip(texts, texts[1:] + texts[:1]):
        cut = len(t) // 2
        wanted[i] = hashlib.sha256((t[: len(t) - cut] + following[:cut]).encode()).hexdigest()
    assert len(found) == len(rows) and {r.doc_id: r.edited_sha256 for r in found} == wanted


def test_secrets_and_linked_parts(spark):
    key, part = "AKIA" + "A1B2C3D4E5F6", "aB3" * 13 + "x"
    texts = [
        "é password: 'hunter2hunter2' token: secret: abcdefghij", f"id {key} and {part}", f"only {part}", "0123456789abcdef" * 2,
        f"{part} " + "word " * 400 + key, None, "", "API_KEY=abcdefgh" * 50,
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("base_spans", F.lit(1))
    rows = secret_scan.scan_secrets(frame).withColumn("spans", secret_scan.written("secret_spans")).collect()
    spans = [r.spans for r in sorted(rows, key=lambda r: r.doc_id)]
    assert spans[0] == "assign:2:27"
    assert spans[1] == f"access:3:19,part_secret:24:{24 + 40}"
    assert spans[2] == "" and spans[3] == "hex:0:32" and "part" not in spans[4] and spans[5] == spans[6] == ""
    clean = {r.doc_id: r.text for r in secret_scan.redact(frame.drop("base_spans")).collect()}
    assert clean[1] == "id [secret] and [secret]" and clean[2] == texts[2] and clean[5] is None


def test_secret_parts_of_any_length_and_addresses_beside_secrets(spark):
    # All credentials are made up for the test.
    access, site = "AKIA" + "A1B2C3D4E5F6", "https://db.example.org/Some/Long-Path_to/Page2"
    keys = ["aB3/" * 10 + "xYz=", "aB3+" * 21 + "xY==", "aB3-x_" * 6, "aB3x" * 6]
    texts = [f"{access} {k} end" for k in keys] + [f"{site} {k} end" for k in keys]
    texts += [f"{site} password=hunter2hunter2", f"{site} " + "0123456789abcdef" * 2, f"{site} alone", f"only {keys[0]}", f"https://me:{keys[2]}@db.example.org/x"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in secret_scan.redact(frame).orderBy("doc_id").collect()]
    assert clean[:8] == ["[secret] [secret] end"] * 8
    assert clean[8:10] == ["[secret] [secret]"] * 2 and clean[10:12] == texts[10:12] and keys[2] not in clean[12]


def test_parts_link_by_their_distance_alone(spark):
    # All credentials are made up for the test.
    access, part = "AKIA" + "A1B2C3D4E5F6", "aB3" * 13 + "x"
    cases = [(at, gap, swap) for at in range(0, 900, 149) for gap in (1, 399, 400, 401, 600) for swap in (False, True)]
    texts = []
    for at, gap, swap in cases:
        first, second = (part, access) if swap else (access, part)
        texts.append("." * at + first + " " * gap + second)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {s.kind for s in r.secret_spans} for r in secret_scan.scan_secrets(frame).collect()}
    assert [3 in found[i] for i in range(len(cases))] == [gap <= secret_scan.SCOPE for _, gap, _ in cases]


def test_base_spans_match_a_plain_search(spark):
    # All credentials are made up for the test.
    rng = random.Random(8)
    bits = ["password", "API_KEY", "apikey", "Secret", "token", '"', "'", " ", ": ", "=", "AKIA", "A1B2C3D4E5F6", "é", "0123abcd" * 3, "deadbeef", "short", "\n", "x.y/z+w="]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 60))) for _ in range(300)]
    patterns = [
        (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secret_scan.scan_secrets(frame).collect():
        wanted = [(m.start(), kind, m.end()) for kind, (p, holds) in enumerate(patterns) for m in re.finditer(p, r.text) if holds(m)]
        assert [tuple(s) for s in r.base_spans] == sorted(wanted)


def test_quality_model_rejects_junk(spark):
    rng = random.Random(2)
    parts = ["ba", "do", "ri", "mel", "tan", "so"]

    def clean(seed):
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(120)).capitalize() + "."

    texts = [clean(i) for i in range(60)]
    texts += [clean(0).upper(), " ".join(w + "&&&" for w in clean(1).split()), "bado " * 200, "", None]
    documents = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string").withColumn("fence", F.lit("x"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(60, 0, 0), (60, 1, 0)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in perplexity.judge_quality(documents, labels).filter("keep").collect()}
    assert {*range(60), 63, 64} - kept == set() and not kept & {60, 61, 62}
    assert perplexity.judge_quality(documents, _empty(labels)).filter("keep").count() == len(texts)


def test_quality_model_knows_words_of_any_script(spark):
    rng = random.Random(5)
    names = ["".join(chr(0x4E00 + rng.randrange(20)) for _ in range(3)) for _ in range(60)]
    texts = [" ".join(rng.choices(names, k=150)) for _ in range(50)]
    # Made up for the test: the same text in other letters of the script.
    texts.append("".join(c if c == " " else chr(ord(c) + 20) for c in texts[0]))
    documents = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in perplexity.judge_quality(documents, labels).filter("keep").collect()} == {*range(50)}


def test_quality_model_rejects_fluent_toxic_texts(spark):
    rng = random.Random(7)
    names = ["".join(rng.choices(["ba", "do", "ri", "mel", "tan", "so"], k=3)) for _ in range(80)]
    texts = [rng.choices(names, k=120) for _ in range(100)]
    for i in range(60, 100):
        # Made up for the test: two words stand for insults.
        texts[i][30], texts[i][70] = "grumk", "blorf"
    documents = spark.createDataFrame([(i, " ".join(t), "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(100) if i % 60 < 30], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in perplexity.judge_quality(documents, labels).filter("keep").collect()} == {*range(60)}


def test_quotas_follow_the_highest_quotients(spark):
    rng = random.Random(4)
    sizes = [rng.randint(1, 10_000) for _ in range(30)]
    frame = spark.createDataFrame([(i, 0, s, 500) for i, s in enumerate(sizes)], "party int, g int, w long, seats long")
    got = {r.party: r.quota for r in source_mix.apportion(frame, ["g"], "w", "seats").collect()}
    wanted = dict.fromkeys(range(30), 0)
    for _ in range(500):
        best = max(wanted, key=lambda i: (sizes[i] / (2 * wanted[i] + 1), -i))
        wanted[best] += 1
    assert got == wanted


def test_mix_reaches_targets_and_is_carried_out(spark):
    rows = [(i, _text(i, 20 + i % 50), f"s{i % 3}" if i % 4 else None) for i in range(300)] + [(1, None, "s0"), (2, "", "empty")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("taken", F.lit("x"))
    mixed = source_mix.mix_sources(frame, shard_rows=20).persist()
    assert mixed.count() == len(rows) and mixed.filter("taken > 2 * size").isEmpty()
    per_source = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= source_mix.BLOCK_WORDS for r in per_source)
    done = source_mix.take_words(mixed).select(F.sum(source_mix.word_count("text"))).first()[0]
    assert done == sum(r.taken for r in per_source)
    assert source_mix.mix_sources(_empty(frame)).count() == 0


def test_languages_and_spans_of_held_out_texts(spark):
    stems = {"aa": ["zug", "haben", "sicht"], "bb": ["molto", "bella", "ciao"], "ru": ["привет", "дом", "мир"]}

    def write(lang, seed):
        return " ".join(random.Random(seed).choices(stems[lang], k=30))

    train = [(write(lang, i), lang) for lang in stems for i in range(10)] + [(None, "aa"), ("x", None)]
    model = language_id.train(spark.createDataFrame(train, "text string, lang string"))
    tests = [(1, write("aa", 99)), (2, write("bb", 98) + ". " + write("aa", 97)), (3, "дом"), (4, None), (5, "12 !"), (6, "")]
    found = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in (1, 3, 4, 5, 6)] == ["aa", "ru", "und", "und", "und"]
    assert [s.lang for s in found[2].spans] == ["bb", "aa"] and found[2].spans[1].start == len(write("bb", 98)) + 2


def test_range_coder_round_trip_and_damage():
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.zipf(1.3, 50_000) % 65536, np.zeros(3000), np.tile([5, 6, 7], 700)]).astype(np.uint16)
    payload = token_files.pack_segment(ids)
    assert (token_files.unpack_segment(payload) == ids).all()
    assert len(payload) < len(zlib.compress(ids.tobytes()))
    assert len(range_coder.encode_block(np.zeros(2048, np.uint16))) < 100
    for at in (-9, len(payload) // 2):
        damaged = bytearray(payload)
        damaged[at] ^= 64
        with pytest.raises(ValueError):
            token_files.unpack_segment(bytes(damaged))


def test_range_coder_takes_blocks_of_any_size(monkeypatch):
    rng = np.random.default_rng(2)
    noise = rng.integers(0, 65536, 3 * range_coder.STEPS + 7).astype(np.uint16)
    for size in (0, 1, 2, range_coder.STEPS, range_coder.STEPS + 1, len(noise)):
        assert (range_coder.decode_block(range_coder.encode_block(noise[:size]), size) == noise[:size]).all()
    monkeypatch.setattr(token_files, "BLOCK", 500)
    assert (token_files.unpack_segment(token_files.pack_segment(noise)) == noise).all()


def test_token_files_hold_all_documents_in_sequence(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 1000)
    monkeypatch.setattr(token_files, "TEXT_BYTES", 1)
    documents = _documents(spark)
    token_files.write_token_files(documents, token_files.read_tokenizer(), str(tmp_path / "ids"))
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 11, 12]
    tokenizer = token_files.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    at = 0
    for r in found:
        ids = np.array([*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1])
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), range_coder.checksum(ids))
        at += len(ids)


def test_pieces_are_tokenised_once_and_give_the_ids_of_whole_texts():
    known = token_files._PieceIds(token_files.read_tokenizer())
    known.of_texts(pa.array(["Word word, WORD!!", "word!! ,"]))
    assert set(known) == {"word", ",", "!!"}
    # Made up: letters that change when lowered or merged with marks, odd white space, and strings of special tokens.
    texts = [
        "",
        None,
        " It's we'll 'RE, 2017a, x\u00b2; </w> <|endoftext|>x ",
        "\u0130, H\u0331! T\u0308 E\u0301. \u00c9's",
        "\u212b \u03a3\u0391\u03a3, \u4e2d\u6587,\u5b57 a\u00a0b \u3000 \x85",
        "\u00dcber-stra\u00dfe,\u00bbx\u00ab \x01 a\x01b",
    ]
    cased = json.dumps(json.loads(token_files.read_tokenizer()) | {"normalizer": None})
    for known in (known, token_files._PieceIds(cased)):
        ids, counts = known.of_texts(pa.array(texts, pa.string()))
        wanted = [[*known.tokenizer.encode(t or "", add_special_tokens=False).ids, token_files.END_ID] for t in texts]
        assert [i.tolist() for i in np.split(ids, np.cumsum(counts)[:-1])] == wanted


def _plain_kneser_ney(texts, order):
    """Probability of a character after a history, by the textbook recursion over dictionaries."""
    counts = [None] * (order + 1)
    counts[order] = Counter(
        t[i - order : i] for t in (perplexity.BEFORE + perplexity.read(x) for x in texts) for i in range(order, len(t) + 1)
        if perplexity.REPEAT not in t[i - order : i]
    )
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    cuts = []
    for k in range(1, order + 1):
        n = [sum(c == i for c in counts[k].values()) for i in (1, 2, 3, 4)]
        y = n[0] / max(1, n[0] + 2 * n[1])
        cuts.append([min(i - 0.05, max(0.05, i - (i + 1) * y * n[i] / n[i - 1])) if n[i] and n[i - 1] else i / 2 for i in (1, 2, 3)])

    def probability(gram):
        k = len(gram)
        if not k:
            return 1 / perplexity.ALPHABET
        after = {g: c for g, c in counts[k].items() if g[:-1] == gram[:-1]}
        if not after:
            return probability(gram[1:])
        total, off = sum(after.values()), {g: cuts[k - 1][min(c, 3) - 1] for g, c in after.items()}
        return max(0, after.get(gram, 0) - off.get(gram, 0)) / total + sum(off.values()) / total * probability(gram[1:])

    return probability


def test_perplexity_equals_a_plain_kneser_ney_model(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices("aab c", k=rng.randrange(30, 90))) + "é" * (i % 3) for i in range(30)] + ["abc abc abc zz", "Ω"]
    documents = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.perplexity for r in perplexity.judge_quality(documents, labels).collect()}
    probability = _plain_kneser_ney(texts[:20], perplexity.ORDER)
    for i in range(20, len(texts)):
        text = perplexity.BEFORE + perplexity.read(texts[i])
        logs = [math.log(probability(text[j - perplexity.ORDER : j])) for j in range(perplexity.ORDER, len(text) + 1)]
        assert found[i] == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=2e-3)

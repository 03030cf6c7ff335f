"""Stages of the corpus pipeline on odd rows: nulls, repeats, clashing columns, empty tables.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pawnstorm.llm import byte_bpe

KEY = "AKIA" + "A1B2C3D4E5F6"
LONG = " ".join(f"w{i}" for i in range(300))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, LONG, "en", "a"), (2, LONG + " tail", "en", "a"), (3, f"key {KEY} end", "de", None), (4, None, None, "b"), (5, "", "en", "b"),
        (6, "plain words stay", "en", "b"), (6, "plain words stay", "en", "b"), (None, "no id", "en", "a"), (None, "other", "en", None),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    # Columns that clash with names the operators use themselves.
    return frame.withColumns({"n_chars": F.length("text").cast("long"), "unit": F.lit(1), "size": F.lit("x"), "component_id": F.lit(0)})


def test_one_of_each_group_of_copies_stays(spark, docs):
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(0, "no id"), (0, "other"), (1, LONG), (3, f"key {KEY} end"), (4, ""), (5, ""), (6, "plain words stay")]
    )


def test_only_secrets_are_masked(spark, docs):
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert masked.columns == docs.columns
    rows = masked.collect()
    wanted = [t if t is None else t.replace(KEY, "[secret]") for t in (r.text for r in docs.collect())]
    assert sorted(r.text or "" for r in rows) == sorted(t or "" for t in wanted)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)


def test_mix_takes_words_of_the_given_texts_only(spark, docs):
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    texts = {r.text for r in docs.collect() if r.text}
    for r in mixed.collect():
        assert not r.text or any(t.split()[: len(r.text.split())] == r.text.split() for t in texts)


def test_token_ids_decode_to_the_texts(spark, docs):
    decoded = byte_bpe.decode_documents(corpus_pipeline.tokenize(spark, docs, ""), byte_bpe.read_ranks())
    found = sorted((r.doc_id or 0, bytes(r.decoded).decode()) for r in decoded.collect())
    assert found == sorted((r.doc_id or 0, r.text or "") for r in docs.collect())


def test_stages_take_an_empty_table(spark, docs):
    empty = docs.filter(F.lit(False))
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.mask_secrets, corpus_pipeline.mix, corpus_pipeline.tokenize):
        assert stage(spark, empty, "").count() == 0


def test_improbable_texts_go_and_trusted_ones_stay(spark, docs, tmp_path):
    rng = random.Random(4)
    common = "the river was wide and slow in summer when boats came down from old towns with wood and grain".split()
    rows = [(i, " ".join(rng.choices(common, k=80)), "en") for i in range(100, 160)]
    rows += [(i, "".join(rng.choices("#$%xqzj0189", k=400)), "en") for i in range(200, 206)] + [(7, None, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("keep", F.lit(0))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100, 150)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_poor_texts(spark, texts, str(tmp_path))
    assert kept.columns == texts.columns
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & set(range(200, 206)) and len(ids & set(range(100, 160))) >= 57

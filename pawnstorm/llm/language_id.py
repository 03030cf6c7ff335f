"""Language of a text, also where it changes inside the text.

Every word gets a score per language from the letters it is made of: the log
probability of each letter with its two neighbours.  The script of a word's
first letter narrows the candidates to the languages that are written in it.
Viterbi's algorithm then labels the words so that the scores, less a penalty
for each switch, are highest, which joins words into spans of one language.

The counts behind the scores are sums over all training texts; the model has a
fixed size per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM_BITS = 16
SWITCH = 12.0
CHUNK_CHARS = 4_000_000
# First code points of ranges that are written in one script.
SCRIPT_STARTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "indic": 0x0900, "thai": 0x0E00, "tibetan": 0x0F00, "georgian": 0x10A0, "hangul jamo": 0x1100, "other": 0x1200,
    "latin additional": 0x1E00, "greek extended": 0x1F00, "symbols": 0x2000, "kana": 0x3040, "han": 0x3100,
    "hangul": 0xAC00, "rest": 0xD7B0,
}
_starts = np.array(list(SCRIPT_STARTS.values()))


@lru_cache(1)
def _letters() -> np.ndarray:
    """Lower-case form of every letter by code point; 0 for all else."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if (ch := chr(c)).isalpha():
            low = ch.lower()
            table[c] = ord(low[0])
    return table


@dataclass
class Words:
    """Letters of several texts, cut into words."""

    grams: np.ndarray  # per letter, a hash of it and its neighbours
    first: np.ndarray  # per word, the index of its first letter in grams
    begin: np.ndarray  # per word, its offset in its text
    end: np.ndarray
    script: np.ndarray
    text: np.ndarray  # per word, the number of its text


def read_words(texts: list[str]) -> Words:
    """Words of all texts at once; everything but letters separates them."""
    joined = " " + " ".join(texts) + " "
    letters = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    here = np.flatnonzero(letters)
    mixed = (letters[here - 1] * np.uint32(0x9E3779B1)) ^ (letters[here] * np.uint32(0x85EBCA77)) ^ (letters[here + 1] * np.uint32(0xC2B2AE3D))
    grams = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - GRAM_BITS)
    starts = letters[here - 1] == 0
    begin, end = here[starts], here[letters[here + 1] == 0] + 1
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    text = np.searchsorted(offsets, begin, "right") - 1
    script = np.searchsorted(_starts, letters[begin], "right") - 1
    return Words(grams, np.flatnonzero(starts), begin - offsets[text], end - offsets[text], script, text)


def _chunks(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    batch = batch.assign(text=batch["text"].fillna(""))
    numbers = (batch["text"].str.len().cumsum() // CHUNK_CHARS).to_numpy()
    for number in np.unique(numbers):
        yield batch[numbers == number]


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # [gram, language]: log probabilities
    written: np.ndarray  # [script, language]: whether the language uses the script


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with a null or without letters add nothing."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                total = np.zeros(1 << GRAM_BITS, np.int64)
                scripts = np.zeros(len(_starts), np.int64)
                for chunk in _chunks(own):
                    words = read_words(chunk["text"].tolist())
                    total += np.bincount(words.grams, minlength=len(total))
                    scripts += np.bincount(words.script, minlength=len(scripts))
                for kind, values in (("gram", total), ("script", scripts)):
                    some = values.nonzero()[0]
                    yield pd.DataFrame({"lang": lang, "kind": kind, "item": some, "n": values[some]})

    counted = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    counts = counted.mapInPandas(count, "lang string, kind string, item int, n long")
    # One row per language and gram: at most 65,536 rows for each language.
    found = counts.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    grams = np.full((1 << GRAM_BITS, len(languages)), 0.5)
    scripts = np.zeros((len(_starts), len(languages)))
    for i, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        for table, kind in ((grams, "gram"), (scripts, "script")):
            part = own[own["kind"] == kind]
            table[part["item"], i] += part["n"]
    written = scripts >= 0.001 * scripts.sum(axis=0, keepdims=True) if languages else scripts > 0
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), written)


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """[word, language]; languages not written in a word's script are out of the question."""
    scores = np.add.reduceat(model.scores[words.grams], words.first, axis=0)
    possible = model.written[words.script]
    possible |= ~possible.any(axis=1, keepdims=True)
    return np.where(possible, scores, np.float32(-1e6))


def viterbi(scores: np.ndarray, text: np.ndarray, penalty: float = SWITCH) -> np.ndarray:
    """Best language of every word, each text on its own; all texts advance together."""
    names, begins, sizes = np.unique(text, return_index=True, return_counts=True)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[order], sizes[order]
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), "right")
    best = np.zeros(len(scores), np.int16)
    jump = np.zeros(scores.shape, bool)
    value = scores[begins].copy()
    for step in range(1, sizes[0]):
        n = active[step]
        at = begins[:n] + step
        now = value[:n]
        top = now.max(axis=1, keepdims=True) - penalty
        best[at] = now.argmax(axis=1)
        jump[at] = now < top
        value[:n] = np.maximum(now, top) + scores[at]
    label = np.zeros(len(scores), np.int16)
    state = value.argmax(axis=1)
    for step in range(sizes[0] - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        label[at] = state[:n]
        state[:n] = np.where(jump[at, state[:n]], best[at], state[:n])
    return label


def identify(documents: DataFrame, model: LanguageModel, unknown: str = "und") -> DataFrame:
    """Label every text with its main language and with spans of one language each.

    Needs ``doc_id`` and ``text``.  Returns per row ``doc_id, lang_pred, score``
    (the share of letters in that language) and ``spans``, an array of
    (start, end, lang) in code points.  A text that is null or has no letter is
    ``unknown`` with a score of 0 and no spans; ties go to the first name.
    """
    languages = model.languages

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in _chunks(batch):
                texts = chunk["text"].tolist()
                pred, score = [unknown] * len(texts), np.zeros(len(texts))
                spans: list[list[dict]] = [[] for _ in texts]
                words = read_words(texts)
                if languages and len(words.first):
                    label = viterbi(word_scores(words, model), words.text)
                    letters = np.zeros((len(texts), len(languages)))
                    np.add.at(letters, (words.text, label), words.end - words.begin)
                    some = letters.any(axis=1).nonzero()[0]
                    for i, lang in zip(some, letters[some].argmax(axis=1)):
                        pred[i] = languages[lang]
                    score[some] = letters[some].max(axis=1) / letters[some].sum(axis=1)
                    new = np.r_[True, (words.text[1:] != words.text[:-1]) | (label[1:] != label[:-1])].nonzero()[0]
                    last = np.r_[new[1:], len(label)] - 1
                    for a, b in zip(new.tolist(), last.tolist()):
                        spans[words.text[a]].append(
                            {"start": int(words.begin[a]), "end": int(words.end[b]), "lang": languages[label[a]]}
                        )
                yield pd.DataFrame({"doc_id": chunk["doc_id"].astype("Int64"), "lang_pred": pred, "score": score, "spans": spans})

    return documents.select("doc_id", "text").mapInPandas(
        run, "doc_id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
    )


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(documents.filter(~held_out))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")

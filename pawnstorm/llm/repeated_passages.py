"""Remove passages that an earlier text already has.

A word goes if a window of 20 words around it also starts earlier: in a document
with a smaller id, or further up in the same one.

Windows grow by doubling.  Those of ten words are looked up first; only where
both halves are known to recur is a window of twenty looked up, and so on up to
the width asked for.  Shorter beginnings would not help, because phrases of five
words recur all over a large corpus.

Documents are dealt into chunks by a hash.  A chunk sends each hash of a window
once, however often it recurs there, packed by ranges of hashes.  Each range finds
out which of its hashes other chunks also sent, and answers with one bit for each.
So a passage that a third of all documents share costs one entry a chunk, and no
task sees all its places.  All levels read the same shuffled chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress, pairwise
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.llm.packing import pack, unpack

WIDTH = 20
# Windows of the first level have this many words at least.
SHORTEST = 8
CHUNK_BYTES = 4_000_000
# Hashes that one task compares at a time, on average.
RANGE_HASHES = 1 << 21
# Bytes sent of a hash, behind the number of its range.  Few are enough before the last level,
# where wrong hits are found out.
ROUGH, EXACT = 5, 8

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LETTERS = np.random.default_rng(12).integers(0, 2**64, 256, np.uint64)
_LETTERS[_SPACE] = 0
_BASE, _FACTOR, _SHIFT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15), np.uint64(32)
# Bytes that are hashed at a time.
_BLOCK = 1_000_000

_REQUEST = "chunk long, range long, hashes binary, docs binary, ids binary, places binary"
_ANSWER = "chunk long, range long, bits binary"


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _SHIFT)) * _FACTOR
    return values ^ (values >> _SHIFT)


def _hash_block(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    space = _SPACE[data]
    start = np.flatnonzero(~space & np.r_[True, space[:-1]])
    counts = np.diff(np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts])), prepend=0)
    if not len(start):
        return np.empty(0, np.uint64), counts
    data, start = data[start[0] :], start - start[0]
    sizes = np.diff(start, append=len(data))
    powers = np.full(sizes.max(), _BASE)
    powers[0] = 1
    place = np.arange(len(data)) - np.repeat(start, sizes)
    return _mix(np.add.reduceat(_LETTERS[data] * np.cumprod(powers)[place], start)), counts


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in a row, and the number of words of each text."""
    ends = np.cumsum([len(t) for t in texts])
    cuts = [0, *(np.flatnonzero(np.diff(ends // _BLOCK)) + 1).tolist(), len(texts)]
    found = [_hash_block(texts[a:b]) for a, b in pairwise(cuts) if b > a]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def levels(width: int) -> list[int]:
    """Lengths of windows, each twice the one before, up to ``width``."""
    found = [width]
    while found[0] % 2 == 0 and found[0] // 2 >= SHORTEST:
        found.insert(0, found[0] // 2)
    return found


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the window that starts at each word, built from its halves like the levels."""
    first, *longer = levels(length)
    count = max(0, len(words) - first + 1)
    found = np.zeros(count, np.uint64)
    for i in range(first):
        found = _mix(found * _BASE + words[i : i + count])
    for now in longer:
        half = now // 2
        found = _mix(found[:-half] * _BASE + found[half:])
    return found


class Chunk:
    """Texts of one chunk in the sequence of their ids, and the places where a window may recur."""

    def __init__(self, rows: pd.DataFrame, bits: int):
        self.rows = rows.sort_values("doc_id", kind="stable")
        self.number = int(rows["chunk"].iat[0])
        self.texts = [t.encode("utf-8", "surrogatepass") if t else b"" for t in self.rows["text"]]
        self.words, self.counts = word_hashes(self.texts)
        self.bits = bits
        self.text = np.repeat(np.arange(len(self.texts)), self.counts)
        self.room = np.cumsum(self.counts)[self.text] - np.arange(len(self.words))
        # Documents without an id are compared with nothing.
        known = self.rows["doc_id"].notna().to_numpy()
        self.room[~known[self.text]] = 0
        self.ids = self.rows["doc_id"].where(known, 0).to_numpy(np.int64)
        self.places = np.arange(len(self.words))

    def look_up(self, length: int, last: bool) -> None:
        """Number the distinct windows of ``length`` words at the present places."""
        self.size = EXACT if last else ROUGH
        self.places = self.places[self.room[self.places] >= length]
        hashes = window_hashes(self.words, length)[self.places]
        cut = np.uint64(max(0, 64 - self.bits - 8 * self.size))
        self.kinds, self.first, self.kind, self.times = np.unique(
            hashes >> cut, return_index=True, return_inverse=True, return_counts=True
        )
        self.ranges = self.kinds >> np.uint64(min(64 - self.bits, 8 * self.size))

    def requests(self) -> Iterator[dict]:
        """Distinct hashes by range, on the last level with the smallest document that has each."""
        mask = np.zeros(len(self.words), bool)
        mask[self.places] = True
        # The places come back unread, under a negative number.
        yield {"chunk": self.number, "range": -1 - self.number, "places": np.packbits(mask).tobytes()}
        least = self.ids[self.text[self.places[self.first]]]
        cuts = [0, *(np.flatnonzero(np.diff(self.ranges)) + 1).tolist(), len(self.kinds)]
        for begin, end in pairwise(cuts):
            if end > begin:
                row = {"chunk": self.number, "range": int(self.ranges[begin]), "hashes": pack(self.kinds[begin:end], self.size)}
                if self.size == EXACT:
                    used, number = np.unique(least[begin:end], return_inverse=True)
                    row |= {"docs": pack(number, 4), "ids": used.tobytes()}
                yield row

    def hear(self, answers: pd.DataFrame, length: int, last: bool) -> np.ndarray:
        """Look the windows of ``length`` words up again and return which of them have their bit set."""
        for number, bits in zip(answers["range"], answers["bits"]):
            if number < 0:
                self.places = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), count=len(self.words)))
        self.look_up(length, last)
        found = np.zeros(len(self.kinds), bool)
        for number, bits in zip(answers["range"], answers["bits"]):
            if number >= 0:
                begin, end = np.searchsorted(self.ranges, np.array([number, number + 1], np.uint64))
                found[begin:end] = np.unpackbits(np.frombuffer(bits, np.uint8), count=end - begin)
        return found

    def extend(self, recurring: np.ndarray, length: int) -> None:
        """Keep places where this window of ``length`` words and the next one both recur."""
        recurs = np.zeros(len(self.words) + length, bool)
        recurs[self.places] = (recurring | (self.times > 1))[self.kind]
        self.places = np.flatnonzero(recurs[:-length] & recurs[length:])

    def covered(self, earlier: np.ndarray, length: int) -> np.ndarray:
        """Words inside a window that also starts earlier, here or, where ``earlier`` says so, in another chunk."""
        text = self.text[self.places]
        late = earlier[self.kind] | (self.ids[text] > self.ids[text[self.first]][self.kind])
        order = np.argsort(self.kind, kind="stable")
        again = (np.diff(self.kind[order]) == 0) & (np.diff(text[order]) == 0)
        late[order[1:][again]] = True
        steps = np.zeros(len(self.words) + length, np.int64)
        steps[self.places[late]] += 1
        steps[self.places[late] + length] -= 1
        return np.cumsum(steps)[: len(self.words)] > 0


def _answer(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For each hash of a range: does another chunk have it, or on the last level, have it in an earlier document?"""

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["range"].iat[0] < 0:
            return rows[["chunk", "range", "places"]].set_axis(["chunk", "range", "bits"], axis=1)
        hashes = [unpack(h, EXACT if last else ROUGH) for h in rows["hashes"]]
        _, kind, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        hit = times[kind] > 1
        if last:
            ids = np.concatenate([np.frombuffer(i, np.int64)[unpack(d, 4)] for d, i in zip(rows["docs"], rows["ids"])])
            least = np.full(len(times), np.iinfo(np.int64).max)
            np.minimum.at(least, kind, ids)
            hit = ids > least[kind]
        parts = np.split(hit, np.cumsum([len(h) for h in hashes])[:-1])
        return pd.DataFrame({"chunk": rows["chunk"], "range": rows["range"], "bits": [np.packbits(p).tobytes() for p in parts]})

    return answer


def remove_repeats(documents: DataFrame, width: int = WIDTH, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Remove words covered by a window of ``width`` words that also starts earlier.

    Needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns a
    row for each input row: ``doc_id, n_words, n_removed, kept_text``, the words
    that stay, joined by single spaces.  Words are runs of anything but ASCII
    white space.  Texts that are null, empty or shorter than a window lose
    nothing.  Rows that share an id are not earlier than each other, and one
    without an id is compared with nothing and keeps all its words.
    """
    lengths = levels(width)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = ceil(size / chunk_bytes) + 1
    # Words have five letters or so, and a space.
    bits = min(24, max(1, ceil(log2(max(1, size / 6 / RANGE_HASHES)))))
    # Rows without an id have chunks of their own, so that pandas keeps the ids of others as integers.
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)) + F.when(F.col("doc_id").isNull(), chunks).otherwise(0)
    dealt = documents.select("doc_id", "text", chunk.alias("chunk"))
    grouped = dealt.groupBy("chunk")

    def requests(chunk: Chunk, length: int) -> pd.DataFrame:
        chunk.look_up(length, length == width)
        return pd.DataFrame(chunk.requests(), columns=["chunk", "range", "hashes", "docs", "ids", "places"])

    def begin(rows: pd.DataFrame) -> pd.DataFrame:
        return requests(Chunk(rows, bits), lengths[0])

    def double(half: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        def run(rows: pd.DataFrame, heard: pd.DataFrame) -> pd.DataFrame:
            chunk = Chunk(rows, bits)
            chunk.extend(chunk.hear(heard, half, False), half)
            return requests(chunk, 2 * half)

        return run

    asked = grouped.applyInPandas(begin, _REQUEST)
    answers = asked.groupBy("range").applyInPandas(_answer(lengths[0] == width), _ANSWER)
    for half in lengths[:-1]:
        asked = grouped.cogroup(answers.groupBy("chunk")).applyInPandas(double(half), _REQUEST)
        answers = asked.groupBy("range").applyInPandas(_answer(2 * half == width), _ANSWER)

    def keep(rows: pd.DataFrame, heard: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(rows, bits)
        covered = chunk.covered(chunk.hear(heard, width, True), width)
        ends = np.cumsum(chunk.counts)
        stays = [~part for part in np.split(covered, ends[:-1])]
        return pd.DataFrame(
            {
                "doc_id": chunk.rows["doc_id"],
                "n_words": chunk.counts,
                "n_removed": [len(s) - int(s.sum()) for s in stays],
                "kept_text": [b" ".join(compress(t.split(), s.tolist())).decode("utf-8", "surrogatepass") for t, s in zip(chunk.texts, stays)],
            }
        )

    return grouped.cogroup(answers.groupBy("chunk")).applyInPandas(
        keep, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents, with a digest of what is left of each."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256")
    )

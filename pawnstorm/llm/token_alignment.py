"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers split every text.  Where two tokens end at the same byte they are
linked, and those places cut the text into groups of tokens that cover the same
bytes.  How often two token ids are linked says which ids stand for each other.

Links are kept as an inverted index: for each pair of ids, bitmaps of the
documents of a chunk, one for each bit of how often a document has the link.  The
bits set in all of them, weighted, are the pair's links; those set in any are
its documents.  Only bytes of a bitmap that are not zero are stored.  A frequent
pair has one short entry a chunk and no list of all its documents in one place.
The counts then go back along the index to the documents that hold the pair.

Neither tokenizer joins text across a space after a visible character, so each
distinct word, with the white space before it, is split once by a worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pawnstorm.session import scratch_path

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Texts of a chunk have this many characters and no more documents than a bitmap's places can number.
CHUNK_CHARS, CHUNK_DOCS = 4_000_000, 8192
_BYTES = CHUNK_DOCS // 8
# White space and a word, up to a space behind a visible character.
_WORD = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*")

_INDEX = (
    "chunk long, number int, doc_id long, n_a long, n_b long, n_groups long, n_links long, token_groups string, "
    "a int, b int, places binary, bits binary"
)


def byte_alphabet() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Tokens of both tokenizers for each distinct word seen by this worker."""

    limit = 600_000

    def __init__(self, byte_level: str, pieces: bytes):
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=pieces)
        alphabet = byte_alphabet()
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for token, i in self.first.get_vocab().items():
            if set(token) <= alphabet.keys():
                self.first_bytes[i] = bytes(map(alphabet.get, token))
        pieces = ((i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size()))
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.space = self.second.piece_to_id("▁")
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        # Token groups of each word as text, or None if its tokens do not give its bytes.
        self.groups: list[str | None] = []
        # Numbers of tokens and groups of each word, and the linked ids of all words in a row.
        self.sizes = np.empty((0, 3), np.int64)
        self.links = np.empty(0, np.int64)

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if not new:
            return
        if len(self.known) + len(new) > self.limit:
            self.clear()
            new = [*words]
        # One text at a time, as a worker has one core.
        first = [self.first.encode(w, add_special_tokens=False).ids for w in new]
        # The second tokenizer adds the leading space by itself, except to an empty text.
        second = [b or [self.space] for b in self.second.encode([w[1:] for w in new], num_threads=1)]
        whole = []
        for i, word in enumerate(new):
            data = word.encode("utf-8", "surrogatepass")
            same = all(b"".join(map(t.__getitem__, ids)) == data for t, ids in ((self.first_bytes, first[i]), (self.second_bytes, second[i])))
            whole.append(same)
            if not same:
                first[i] = second[i] = []
        self.known.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        texts, sizes, links = self._align(first, second)
        self.groups += [t if w else None for t, w in zip(texts, whole)]
        self.sizes = np.concatenate([self.sizes, sizes])
        self.links = np.concatenate([self.links, links])

    def _align(self, first: list[list[int]], second: list[list[int]]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Groups as text, sizes and linked ids of words whose tokens have the same bytes.

        All words are aligned in one go: both rows of tokens end together at the end of each word.
        """
        ids, counts, ends = [], [], []
        for tokens, own in ((first, self.first_bytes), (second, self.second_bytes)):
            counts.append(np.array([len(t) for t in tokens], np.int64))
            ids.append(np.fromiter(chain.from_iterable(tokens), np.int64, counts[-1].sum()))
            ends.append(np.cumsum(np.array([len(t) for t in own], np.int64)[ids[-1]]))
        common, last, other_last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        # Tokens of a group follow each other: those of the first tokenizer, then those of the second.
        parts = np.empty(len(ids[0]) + len(ids[1]), object)
        for side, (own, at, marks) in enumerate(((ids[0], last, ",|"), (ids[1], other_last, ",;"))):
            group = np.searchsorted(at, np.arange(len(own)))
            before = np.r_[0, other_last + 1][group] if side == 0 else last[group] + 1
            ending = np.zeros(len(own), np.int64)
            ending[at] = 1
            texts = np.array([f"{i}{mark}" for i in range(max(own, default=-1) + 1) for mark in marks], object)
            parts[np.arange(len(own)) + before] = texts[2 * own + ending]
        cuts = np.r_[0, np.cumsum(counts[0] + counts[1])].tolist()
        parts = parts.tolist()
        word_ends = np.r_[0, ends[0]][np.cumsum(counts[0])]
        groups = np.diff(np.searchsorted(common, word_ends, "right"), prepend=0)
        return (
            ["".join(parts[a:b])[:-1] for a, b in pairwise(cuts)],
            np.stack([*counts, groups], axis=1),
            ids[0][last] << 32 | ids[1][other_last],
        )


_aligners: dict[int, Aligner] = {}


def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The worker's aligner, built once for the same tokenizers."""
    key = hash((byte_level, pieces))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(byte_level, pieces)
    return _aligners[key]


def postings(pairs: np.ndarray, documents: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bitmaps of documents for sorted ``pairs``: pair, place and value of every byte that is not zero.

    A document that has a pair ``times`` times is set in the bitmap of each bit
    of that number; the bitmaps of a pair follow each other.
    """
    found = []
    for bit in range(int(times.max(initial=0)).bit_length()):
        has = (times >> bit & 1).astype(bool)
        found.append((pairs[has], bit * _BYTES + (documents[has] >> 3), 1 << (documents[has] & 7)))
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(3))
    pair, place, value = map(np.concatenate, zip(*found))
    order = np.lexsort((place, pair))
    pair, place, value = pair[order], place[order], value[order]
    begins = np.flatnonzero(np.r_[True, (np.diff(pair) != 0) | (np.diff(place) != 0)])
    return pair[begins], place[begins], np.bitwise_or.reduceat(value, begins)


def _binaries(data: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Slices of ``data`` as one binary value each."""
    offsets = np.append(begins, len(data)).astype(np.int32) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_pandas(integer_object_nulls=True)
        texts = batch["text"].to_pandas()
        ends = texts.str.len().fillna(0).cumsum().to_numpy() // CHUNK_CHARS
        frame = pd.DataFrame({"doc_id": doc_ids, "text": texts})
        for number in np.unique(ends):
            same = frame[ends == number]
            for begin in range(0, len(same), CHUNK_DOCS):
                yield same.iloc[begin : begin + CHUNK_DOCS]


def _align_chunk(chunk: pd.DataFrame, aligner: Aligner, number: int) -> Iterator[dict]:
    """A row for each document, and one for each linked pair of ids."""
    words = [_WORD.findall(f" {t}") if t else [] for t in chunk["text"]]
    aligner.learn(set().union(*words))
    known, groups = aligner.known, aligner.groups
    ids = [[known[w] for w in ws] for ws in words]
    texts = []
    for i, own in enumerate(ids):
        parts = [groups[w] for w in own]
        if None in parts:
            parts, ids[i] = [], []
        texts.append(";".join(parts))
    counts = np.array([len(i) for i in ids])
    word = np.fromiter((w for own in ids for w in own), np.int64, counts.sum())
    document = np.repeat(np.arange(len(ids)), counts)
    totals = np.zeros((len(ids), 3), np.int64)
    if len(word):
        busy = counts > 0
        totals[busy] = np.add.reduceat(aligner.sizes[word], (np.cumsum(counts) - counts)[busy])
    yield {
        "chunk": [number] * len(ids), "number": range(len(ids)), "doc_id": chunk["doc_id"].tolist(),
        "n_a": totals[:, 0], "n_b": totals[:, 1], "n_groups": totals[:, 2], "n_links": totals[:, 2], "token_groups": texts,
    }
    # Words repeat, so links are looked up once for each word of a document.
    own, times = np.unique(document << 32 | word, return_counts=True)
    document, word = own >> 32, own & 0xFFFFFFFF
    many = aligner.sizes[word, 2]
    begins = (np.cumsum(aligner.sizes[:, 2]) - aligner.sizes[:, 2])[word]
    at = np.repeat(begins - (np.cumsum(many) - many), many) + np.arange(many.sum())
    pairs, kind = np.unique(aligner.links[at], return_inverse=True)
    cell, which = np.unique(kind * len(ids) + np.repeat(document, many), return_inverse=True)
    times = np.bincount(which, np.repeat(times, many), len(cell)).astype(np.int64)
    pair, place, value = postings(cell // max(1, len(ids)), cell % max(1, len(ids)), times)
    starts = np.flatnonzero(np.r_[True, np.diff(pair) != 0]) if len(pair) else np.empty(0, np.int64)
    ids_of = pairs[pair[starts]]
    yield {
        "chunk": np.full(len(starts), number), "a": ids_of >> 32, "b": ids_of & 0xFFFFFFFF,
        "places": _binaries(place.astype("<u2"), starts), "bits": _binaries(value.astype(np.uint8), starts),
    }


def build_index(documents: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Tokenise ``text`` with both tokenizers: rows of documents (with ``number``) and of linked pairs (with ``places``)."""
    schema = pa.schema(
        [("chunk", pa.int64()), ("number", pa.int32()), ("doc_id", pa.int64())]
        + [(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")]
        + [("token_groups", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("places", pa.binary()), ("bits", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        part = TaskContext.get().partitionId() << 32
        for at, chunk in enumerate(_chunks(batches)):
            for rows in _align_chunk(chunk, aligner, part + at):
                size = len(rows["chunk"])
                yield pa.RecordBatch.from_arrays(
                    [
                        x if isinstance(x := rows.get(f.name), pa.Array) else pa.nulls(size, f.type) if x is None else pa.array(x, f.type)
                        for f in schema
                    ],
                    schema=schema,
                )

    return documents.select("doc_id", "text").mapInArrow(run, _INDEX)


def _entries(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and value of every stored byte of a batch of bitmaps."""
    row = np.repeat(np.arange(len(batch)), batch["bits"].str.len())
    place = np.frombuffer(b"".join(batch["places"]), "<u2").astype(np.int64)
    return row, place, np.frombuffer(b"".join(batch["bits"]), np.uint8)


def _popcounts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        row, place, value = _entries(batch)
        links = np.bincount(row, np.bitwise_count(value) * 2.0 ** (place // _BYTES), len(batch))
        order = np.argsort(row * _BYTES + place % _BYTES, kind="stable")
        cell = (row * _BYTES + place % _BYTES)[order]
        begins = np.flatnonzero(np.r_[True, np.diff(cell) != 0])
        merged = np.bitwise_or.reduceat(value[order], begins)
        documents = np.bincount(cell[begins] // _BYTES, np.bitwise_count(merged), len(batch))
        yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "n_documents": documents.astype(np.int64), "n_links": links.astype(np.int64)})


def pair_counts(index: DataFrame) -> DataFrame:
    """Documents and links of each linked pair: ``a, b, n_documents, n_links``.

    Chunks have different documents, so the counts of their bitmaps add up.
    """
    counted = index.filter("places IS NOT NULL").select("a", "b", "places", "bits")
    counted = counted.mapInPandas(_popcounts, "a int, b int, n_documents long, n_links long")
    return counted.groupBy("a", "b").agg(F.sum("n_documents").alias("n_documents"), F.sum("n_links").alias("n_links"))


def _score(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over the links of each document of a chunk, read from the bitmaps of its pairs."""
    row, place, value = _entries(rows)
    entry, bit = np.nonzero(np.unpackbits(value[:, None], axis=1, bitorder="little"))
    document, times = place[entry] % _BYTES * 8 + bit, 1 << (place[entry] // _BYTES)
    sums = np.zeros((CHUNK_DOCS, 2), np.int64)
    np.add.at(sums[:, 0], document, times * rows["is_best"].to_numpy(np.int64)[row[entry]])
    np.add.at(sums[:, 1], document, times * rows["links"].to_numpy(np.int64)[row[entry]])
    found = np.unique(document)
    return pd.DataFrame({"chunk": rows["chunk"].iat[0], "number": found, "n_best": sums[found, 0], "count_sum": sums[found, 1]})


def align_documents(documents: DataFrame, byte_level: str, pieces: bytes, groups: Column | None = None) -> DataFrame:
    """Align the tokens of every text and weigh its links by the whole corpus.

    ``byte_level`` and ``pieces`` are the contents of a byte-level tokenizer
    file and of a piece model with byte fallback.  Returns for each row
    ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is the most frequent one of its
    second id, ties included), ``count_sum`` (corpus-wide counts summed over the
    links) and ``token_groups``, like ``a1,a2|b1;a3|b2``.  Texts that are null,
    empty or not given back by their tokens have no tokens.  Rows that repeat an
    id each have their own result; a null id stays null.

    Token groups take more room than the texts.  ``groups``, an expression over
    ``token_groups``, replaces them before anything is stored.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "token-alignment")
    index = build_index(documents, byte_level, pieces)
    if groups is not None:
        index = index.withColumn("token_groups", groups)
    index.write.parquet(path)
    index = spark.read.parquet(path)
    pairs = pair_counts(index).select("a", "b", F.col("n_links").alias("links"))
    best = pairs.groupBy("b").agg(F.max("links").alias("most"))
    scores = pairs.join(best, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("is_best"))
    bitmaps = index.filter("places IS NOT NULL").select("chunk", "a", "b", "places", "bits").join(scores, ["a", "b"])
    scored = bitmaps.select("chunk", "places", "bits", "links", "is_best").groupBy("chunk")
    sums = scored.applyInPandas(_score, "chunk long, number int, n_best long, count_sum long")
    texts = index.filter("number IS NOT NULL")
    return texts.join(sums, ["chunk", "number"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "token_groups",
    )


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """Contents of both tokenizer files in ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL), encoding="utf-8") as a, open(os.path.join(folder, PIECES), "rb") as b:
        return a.read(), b.read()


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of all documents, with a digest of each one's token groups."""
    digest = F.when(F.col("token_groups") == "", "").otherwise(F.sha2("token_groups", 256))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return align_documents(documents, *read_tokenizers(), groups=digest).withColumnRenamed("token_groups", "groups_sha256")

"""Token-id files: all documents' ids in ascending ``doc_id``, range-coded in blocks.

Documents are dealt into ranges of ids, tokenised where they land and cut into
segments.  A segment holds an index (ids of its documents and how many tokens
each has) and a run of independently coded blocks, each with its number of ids,
its length in bytes and its checksum.  Segments are rows of a Parquet table, so
any storage that Spark reaches will do.

The file format of a segment's payload, all numbers little-endian: ``TOKC``,
the number of blocks, then for each block three unsigned 32-bit integers (number
of ids, bytes of code, CRC-32 of the ids), then the codes one after the other.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pawnstorm.llm.range_coder import BLOCK, checksum, decode_block, encode_block
from pawnstorm.session import scratch_path

MAGIC = b"TOKC"
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
# A segment ends with the texts that bring it to so many ids; about so many bytes of text are tokenised at a time.
SEGMENT_IDS = 4_000_000
TEXT_BYTES = 16_000_000
# A letter and the ASCII symbol behind it.
LETTER_SYMBOL = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-/:-@\[-`{-~])"


class _PieceIds(dict):
    """Ids of pieces of text seen by this worker, as bytes.

    The tokenizer never joins text across white space, so a text's ids are
    those of its pieces in a row.  Emptied when it reaches its limit.
    """

    limit = 1_000_000

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        normalizer, cuts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        # If ids depend neither on case nor on a space between a letter and a symbol, more pieces are alike.
        self.folds = (
            normalizer is not None
            and cuts is not None
            and normalizer.normalize_str("A") == "a"
            and all(len(cuts.pre_tokenize_str(f"a{s}")) == 2 for s in string.punctuation)
        )
        self.ends_word = np.zeros(1 << 16, bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint16)

    def _learn(self, pieces: list[str]) -> None:
        """Tokenise new pieces, those of letters together, which takes half the time."""
        words = [p for p in pieces if p.isalpha()]
        for i in range(0, len(words), 100):
            some = words[i : i + 100]
            ids = self._encode(" ".join(some))
            ends = self.ends_word[ids].nonzero()[0] + 1
            # Each piece has one word at least, so with as many words as pieces each has one.
            if len(ends) == len(some):
                data, at = ids.tobytes(), [0, *(2 * ends).tolist()]
                self.update(zip(some, [data[a:b] for a, b in zip(at, at[1:])]))
        for piece in pieces:
            if piece not in self:
                self[piece] = self._encode(piece).tobytes()

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, with ``END_ID`` after each, and how many each text has."""
        texts = texts.fill_null("")
        if self.folds:
            texts = pc.replace_substring_regex(texts, LETTER_SYMBOL, r"\1 \2")
            # Some combining marks merge with small letters only, so texts with marks keep their case.
            marked = pc.match_substring_regex(texts, "[\u0300-\u036f]")
            texts = pc.if_else(marked, texts, pc.ascii_lower(texts))
        lists = pc.ascii_split_whitespace(texts)
        pieces = lists.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self) + len(distinct) > self.limit:
            self.clear()
        values = [*map(self.get, distinct)]
        new = [i for i, v in enumerate(values) if v is None]
        self._learn([distinct[i] for i in new])
        for i in new:
            values[i] = self[distinct[i]]
        sizes = np.array([len(v) // 2 for v in values], np.int64)[pieces.indices.to_numpy()]
        ids = np.frombuffer(pa.array(values, pa.large_binary()).take(pieces.indices).buffers()[2] or b"", np.uint16)
        ends = np.r_[0, np.cumsum(sizes)][lists.offsets.to_numpy()]
        return np.insert(ids[: ends[-1]], ends[1:], END_ID), np.diff(ends) + 1


@lru_cache(1)
def _piece_ids(tokenizer: str) -> _PieceIds:
    return _PieceIds(tokenizer)


def pack_segment(ids: np.ndarray) -> bytes:
    """File format of a run of ids."""
    blocks = [ids[i : i + BLOCK] for i in range(0, len(ids), BLOCK)]
    codes = [encode_block(b) for b in blocks]
    index = np.array([(len(b), len(c), checksum(b)) for b, c in zip(blocks, codes)], "<u4")
    return MAGIC + np.array(len(blocks), "<u4").tobytes() + index.tobytes() + b"".join(codes)


def unpack_segment(payload: bytes) -> np.ndarray:
    """Ids of a segment; raises ``ValueError`` if the format or a block's checksum is wrong."""
    if payload[:4] != MAGIC:
        raise ValueError("not a token-id segment")
    count = int(np.frombuffer(payload, "<u4", 1, 4)[0])
    index = np.frombuffer(payload, "<u4", 3 * count, 8).reshape(-1, 3).tolist()
    at, blocks = 8 + 12 * count, []
    for number, (size, length, wanted) in enumerate(index):
        block = decode_block(payload[at : at + length], size)
        if checksum(block) != wanted:
            raise ValueError(f"block {number} is damaged")
        blocks.append(block)
        at += length
    return np.concatenate(blocks) if blocks else np.empty(0, np.uint16)


def write_token_files(documents: DataFrame, tokenizer: str, path: str) -> None:
    """Tokenise ``text`` and write the ids, with ``END_ID`` after each document, to ``path``.

    ``tokenizer`` is the content of a tokenizer file with fewer than 65,536 ids.
    A null text counts as empty.  Null ids come first; documents that share an
    id follow each other in no set sequence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _piece_ids(tokenizer)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        sizes: list[int] = []
        waiting: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            row = [part], [number], [doc_ids], [sizes], [pack_segment(np.concatenate(waiting))]
            types = pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()
            return pa.record_batch([*map(pa.array, row, types)], ["part", "segment", "doc_ids", "sizes", "payload"])

        for batch in batches:
            count = len(batch) * TEXT_BYTES // max(batch.nbytes, 1) + 1
            for start in range(0, len(batch), count):
                some = batch.slice(start, count)
                ids, counts = known.of_texts(some["text"])
                doc_ids += some["doc_id"].to_pylist()
                sizes += counts.tolist()
                waiting.append(ids)
                if sum(map(len, waiting)) >= SEGMENT_IDS:
                    yield segment()
                    doc_ids, sizes, waiting, number = [], [], [], number + 1
        if waiting:
            yield segment()

    in_order = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    segments = in_order.mapInArrow(run, "part int, segment int, doc_ids array<long>, sizes array<int>, payload binary")
    segments.write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token-id files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    segments = spark.read.parquet(path)
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    # One short row per segment of four million ids.
    offsets = segments.select(
        "part", "segment", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("ids")
    ).withColumn("offset", F.coalesce(F.sum("ids").over(before), F.lit(0)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, number, doc_ids, sizes, payload in batch.itertuples(index=False, name=None):
                ids = unpack_segment(payload).astype("<u4")
                ends = np.cumsum(sizes)
                yield pd.DataFrame(
                    {
                        "part": part,
                        "segment": number,
                        "doc_id": pd.array([None if i is None or i != i else int(i) for i in doc_ids], "Int64"),
                        "within": ends - sizes,
                        "n_tokens": sizes,
                        "ids_crc32": [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist())],
                    }
                )

    columns = segments.select("part", "segment", "doc_ids", "sizes", "payload")
    read = columns.mapInPandas(run, "part int, segment int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return read.join(offsets.select("part", "segment", "offset"), ["part", "segment"]).select(
        "doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_tokenizer(folder: str | None = None) -> str:
    """Content of the tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files below the checkpoint folder and read them back."""
    path = scratch_path(spark, "token-ids")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_tokenizer(), path)
    return read_token_files(spark, path)

"""Byte-level BPE over a whole corpus, encoding each distinct word once.

Texts are split into words, each one or several whole pre-tokens.  Every block of documents
sends its distinct words to shards by their hash; a shard sees all blocks'
copies of a word, encodes it once, and answers each block with the ids in the
sequence of the words it sent.  The blocks then put the ids together by
position.  What travels are compressed lists, one per block and shard, rather
than a row per pre-token.

A block is a run of documents in a task's input.  Should a lost executor's
input come back in another sequence, the words a block has no answer for are
encoded on the spot, so the result never depends on it.

Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pattern by which the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern sees it; Python also counts four separator controls.
_SPACE, _INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
BLOCK_CHARS = 5_000_000
RANKS = "byte_bpe_50k.tiktoken"


@lru_cache(2)
def token_bytes(ranks: bytes) -> list[bytes]:
    """Bytes of each token by id, from the lines of a rank file; empty for unused ids."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    table = [b""] * (max(int(i) for _, i in pairs) + 1)
    for token, i in pairs:
        table[int(i)] = base64.b64decode(token)
    return table


@lru_cache(2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {token: i for i, token in enumerate(token_bytes(ranks)) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


# Words end where the pattern always ends a match: before white space.  Encoding
# splits them further, so fewer and longer pieces give the same ids.
_split = re.compile(f" ?{_INK}+|{_SPACE}+(?!{_INK})|{_SPACE}+")


def _pack(pieces: list[bytes]) -> bytes:
    """Byte strings as their lengths, then all bytes, compressed."""
    lengths = np.fromiter(map(len, pieces), np.uint32, len(pieces))
    return zstandard.compress(np.uint32(len(pieces)).tobytes() + lengths.tobytes() + b"".join(pieces), 3)


def _unpack(packed: bytes) -> list[bytes]:
    raw = zstandard.decompress(packed)
    count = int(np.frombuffer(raw, np.uint32, 1)[0])
    ends = np.cumsum(np.frombuffer(raw, np.uint32, count, 4), dtype=np.int64) + 4 + 4 * count
    starts = [4 + 4 * count, *ends[:-1].tolist()]
    return [raw[a:b] for a, b in zip(starts, ends.tolist())]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, pd.DataFrame]]:
    """The task's input in blocks of bounded text, each with a name."""
    task, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        texts = batch["text"].fillna("")
        blocks = (texts.str.len().cumsum() // BLOCK_CHARS).to_numpy()
        for block in np.unique(blocks):
            yield f"{task}-{number}", batch.assign(text=texts)[blocks == block]
            number += 1


def _by_shard(words: set[str], shards: int) -> dict[int, list[bytes]]:
    """Distinct words of a block in a fixed sequence, dealt to shards by hash."""
    dealt: dict[int, list[bytes]] = {}
    for word in sorted(w.encode("utf-8", "surrogatepass") for w in words):
        dealt.setdefault(xxhash.xxh3_64_intdigest(word) % shards, []).append(word)
    return dealt


def encode_documents(documents: DataFrame, ranks: bytes, shards: int | None = None) -> DataFrame:
    """Token ids of every text, as the tiktoken library gives them without special tokens.

    Needs ``doc_id`` and ``text``; ``ranks`` is the content of a rank file.
    Returns ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) per
    input row; a null or empty text has no ids.
    """
    documents = documents.select("doc_id", "text")
    shards = shards or max(8, documents.count() // 4000)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, docs in _blocks(batches):
            words: set[str] = set()
            for text in docs["text"]:
                words.update(_split.findall(text))
            rows = [(block, shard, _pack(own)) for shard, own in _by_shard(words, shards).items()]
            yield pd.DataFrame(rows, columns=["block", "shard", "words"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks)
        known: dict[bytes, bytes] = {}
        present = None
        for batch in batches:
            for block, shard, packed in zip(batch["block"], batch["shard"], batch["words"]):
                if shard != present:
                    known.clear()
                    present = shard
                own = _unpack(packed)
                for word in own:
                    if word not in known:
                        ids = encoding.encode_ordinary(word.decode("utf-8", "surrogatepass"))
                        known[word] = np.array(ids, np.uint32).tobytes()
                check = xxhash.xxh3_64_hexdigest(b"\0".join(own))
                yield pd.DataFrame({"block": [block], "shard": [shard], "check": [check], "ids": [_pack([known[w] for w in own])]})

    def pack_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, docs in _blocks(batches):
            texts = _pack([t.encode("utf-8", "surrogatepass") for t in docs["text"]])
            yield pd.DataFrame({"block": [block], "doc_ids": [docs["doc_id"].astype("Int64").tolist()], "texts": [texts]})

    def put_together(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        encoding = _encoding(ranks)

        class Ids(dict):
            def __missing__(self, word: str) -> bytes:
                value = self[word] = np.array(encoding.encode_ordinary(word), np.uint32).tobytes()
                return value

        out = []
        for doc_ids, packed in zip(blocks["doc_ids"], blocks["texts"]):
            texts = [t.decode("utf-8", "surrogatepass") for t in _unpack(packed)]
            words: set[str] = set()
            for text in texts:
                words.update(_split.findall(text))
            sent = _by_shard(words, shards)
            ids = Ids()
            for shard, check, answer in zip(answers["shard"], answers["check"], answers["ids"]):
                own = sent.get(shard, [])
                if check == xxhash.xxh3_64_hexdigest(b"\0".join(own)):
                    ids.update(zip((w.decode("utf-8", "surrogatepass") for w in own), _unpack(answer)))
            out.append(pd.DataFrame({"doc_id": pd.array(doc_ids, "Int64"), "ids": [b"".join(map(ids.__getitem__, _split.findall(t))) for t in texts]}))
        return pd.concat(out) if out else pd.DataFrame({"doc_id": pd.array([], "Int64"), "ids": []})

    sent = documents.mapInPandas(send, "block string, shard int, words binary")
    answers = sent.repartition("shard").sortWithinPartitions("shard").mapInPandas(encode, "block string, shard int, check string, ids binary")
    blocks = documents.mapInPandas(pack_texts, "block string, doc_ids array<long>, texts binary")
    return (
        blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(put_together, "doc_id long, ids binary")
    )


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that ``ids`` stand for; null ids give null."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = token_bytes(ranks)
        for batch in batches:
            yield batch.assign(
                decoded=[
                    None if ids is None else b"".join(map(table.__getitem__, np.frombuffer(ids, np.uint32).tolist()))
                    for ids in batch["ids"]
                ]
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded")
    return encoded.drop("decoded").mapInPandas(run, f"{schema}, decoded binary")


def read_ranks(folder: str | None = None) -> bytes:
    """Content of the rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


def byte_bpe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded bytes."""
    ranks = read_ranks()
    encoded = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
    return decode_documents(encoded, ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

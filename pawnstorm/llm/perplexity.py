"""Quality of texts by a character model of trusted ones.

An interpolated modified Kneser-Ney model of four characters is counted over all
trusted texts.  A document's perplexity says how surprising its characters are,
so shouting, markup debris and gibberish stand out.  A word that repeats the word
before it is read as one sign that the model never learns, so endless repetition is
surprising too.  A
document is rejected if it is less probable than a fence that is drawn for each
language from its trusted documents.  Toxic texts can be fluent: they are found by
word stems that are far commoner in texts labelled toxic than in trusted ones.

Texts are dealt into chunks, once to count and once to score.  From each chunk the model gets counts of
distinct sequences, never of places.  To score, a chunk asks for its distinct
sequences and stems by range, the tables of counts answer, and the chunk sums up.  What is
sent about a chunk hardly grows with its length, so it costs far less than the
texts.

Trusted texts would look better than others, as the model knows them.  Therefore
each text is also scored without sequences that only one trusted text has, and
trusted texts are judged by that score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.llm.packing import distinct, pack, unpack
from pawnstorm.session import scratch_path

ORDER = 4
CHUNK_CHARS = 8_000_000
# Characters have 12 bits.  Those from here on share the numbers that are left.
SHARED = 2048
ALPHABET = 4096
REPEAT = "\x1e"
# Each text is read as if it began after empty lines.
BEFORE = "\n" * (ORDER - 1)
TRUSTED, TOXIC = 1, 2
# Words that begin alike have one stem.
STEM = 8
# Stems speak for toxicity if their log rate in toxic texts is so much higher.
CLEAR = 1.5
# A chunk's texts are read in blocks of about so many characters.
BLOCK_CHARS = 1 << 18
# Logarithms are sent as multiples of 1/LOG_STEPS.
LOG_STEPS = 1500


def read(text: str) -> str:
    """``text`` with every word that repeats the one before it, and the space between, as a single sign."""
    words = text.split(" ")
    return " ".join([REPEAT if a == b and a else a for a, b in zip(words, [None, *words])]).replace(f" {REPEAT}", REPEAT)


class Stems:
    """Distinct word stems of some texts as numbers beyond those of sequences, and the texts that have each."""

    def __init__(self, texts: list[str]):
        # A stem is kept once, however many texts have it.
        names: dict[str, int] = defaultdict(count().__next__)
        # Words of a text are made distinct first, as most of the work is done for each of them.
        stems = (dict.fromkeys([w[:STEM] for w in dict.fromkeys(t.lower().split())]) for t in texts)
        places = [np.fromiter(map(names.__getitem__, x), np.int64, len(x)) for x in stems]
        hashes = pd.util.hash_array(np.array([*names, ""], object), categorize=False) & np.uint64(0xFFFFFFFF)
        self.codes = hashes.astype(np.int64) | 1 << 54
        text = np.repeat(np.arange(len(texts)), [len(x) for x in places])
        pairs = distinct(text * len(self.codes) + np.concatenate([*places, np.zeros(0, np.int64)]))
        self.text, self.place = pairs // len(self.codes), pairs % len(self.codes)

    def count_texts(self, texts: np.ndarray) -> np.ndarray:
        """In how many of the chosen ``texts`` each stem occurs."""
        return np.bincount(self.place[texts[self.text]], minlength=len(self.codes))


def _longest(texts: list[str]) -> np.ndarray:
    """Number of the sequence of four characters that ends at each character of some texts."""
    data = np.frombuffer("".join([BEFORE + t for t in texts]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    data = np.where(data < SHARED, data, SHARED + data % (ALPHABET - SHARED))
    last = len(data) - len(BEFORE)
    codes = np.ones(last, np.int64)
    for i in range(ORDER):
        codes = codes * ALPHABET + data[i : last + i]
    # Sequences that end in the lines before the next text belong to no text.
    sizes = [n for t in texts for n in (len(t), len(BEFORE))]
    return codes[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)[:last]]


class Sequences:
    """Distinct sequences of up to four characters in some texts, and where the longest ones are.

    ``codes`` has the number of each distinct sequence, by length: a one and 12
    bits for each character.  ``history`` and ``suffix`` point to the sequence
    without its last and its first character, and ``place`` to the longest
    sequence that ends at each character.  Texts are read in blocks, so that
    little but ``place`` grows with their length.
    """

    def __init__(self, texts: list[str]):
        ends = np.cumsum([len(t) for t in texts])
        cuts = np.flatnonzero(np.diff(ends // BLOCK_CHARS)) + 1
        self.bounds = [*zip([0, *cuts], [*cuts, len(texts)])]
        self.sizes = np.zeros(len(texts), np.int64)
        # Reading never makes a text longer.
        self.place = np.zeros(ends[-1], np.int32)
        found, done = [], 0
        for start, end in self.bounds:
            block = [read(t) for t in texts[start:end]]
            self.sizes[start:end] = [len(t) for t in block]
            kinds, place = np.unique(_longest(block), return_inverse=True)
            self.place[done : done + len(place)] = place
            found.append(kinds)
            done += len(place)
        self.place = self.place[:done]
        codes = distinct(np.concatenate(found))
        for kinds, (_, place) in zip(found, self.blocks()):
            place[:] = np.searchsorted(codes, kinds).take(place)
        self.codes, self.history, self.suffix = [codes], [], []
        for length in range(ORDER - 1, -1, -1):
            size = ALPHABET**length
            history, suffix = codes // ALPHABET, codes % size + size
            codes = distinct(np.concatenate([history, suffix]))
            self.codes.insert(0, codes)
            self.history.insert(0, np.searchsorted(codes, history))
            self.suffix.insert(0, np.searchsorted(codes, suffix))
        self.history.insert(0, None)
        self.suffix.insert(0, None)

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block of texts, the text of each character and its part of ``place``."""
        done = 0
        for start, end in self.bounds:
            text = np.repeat(np.arange(start, end), self.sizes[start:end])
            yield text, self.place[done : done + len(text)]
            done += len(text)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text's characters of the ``values`` of the sequences that end there."""
        return sum(np.bincount(text, values[place], len(self.sizes)) for text, place in self.blocks())

    def count_texts(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often the longest sequences occur in the chosen ``texts``, and in how many of them."""
        kinds = len(self.codes[-1])
        times, having = np.zeros((2, kinds), np.int64)
        for text, place in self.blocks():
            chosen = texts[text]
            times += np.bincount(place[chosen], minlength=kinds)
            having += np.bincount(distinct(text[chosen] * kinds + place[chosen]) % kinds, minlength=kinds)
        return times, having


def _count(texts: pd.DataFrame, labels: pd.DataFrame) -> pd.DataFrame:
    """Counts of the longest sequences in a chunk's trusted texts, and of word stems in trusted and toxic ones."""
    role = texts["doc_id"].map(dict(zip(labels["doc_id"], labels["role"])))
    texts, role = texts["text"][role.notna()], role[role.notna()].to_numpy()
    if texts.empty:
        return pd.DataFrame({"gram": [], "n": [], "texts": [], "toxic": []})
    found, stems = Sequences(texts.tolist()), Stems(texts.tolist())
    times, trusted = found.count_texts(role == TRUSTED)
    sequences = pd.DataFrame({"gram": found.codes[-1], "n": times, "texts": trusted, "toxic": 0})
    trusted, toxic = (stems.count_texts(role == r) for r in (TRUSTED, TOXIC))
    words = pd.DataFrame({"gram": stems.codes, "n": 0, "texts": trusted, "toxic": toxic})
    # Repeats are never learnt, so each of them is a surprise, however long some trusted text goes on.
    signs = found.codes[-1][:, None] >> 12 * np.arange(ORDER) & ALPHABET - 1
    learnt = (times > 0) & (signs != ord(REPEAT)).all(axis=1)
    return pd.concat([sequences[learnt], words[trusted + toxic > 0]])


def _shorten(gram: str, length: int) -> Column:
    """Sequence of the last ``length`` characters."""
    size = ALPHABET**length
    return F.col(gram) % F.lit(size) + F.lit(size)


class Saved:
    """Tables of small steps below the checkpoint folder, so that each step is a short query of its own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path = spark, scratch_path(spark, name)

    def add(self, number: int, rows: DataFrame) -> DataFrame:
        path = f"{self.path}/step={number}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def count_sequences(texts: DataFrame, labels: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Counts for the model: sequences of each length from one character on, and word stems.

    The longest sequences have the number of their places in trusted texts as
    ``n``; shorter ones have the number of different characters before them.
    All have the number of ``texts``, and stems also that of ``toxic`` ones.
    """
    found = texts.groupBy("chunk").cogroup(labels.groupBy("chunk")).applyInPandas(_count, "gram long, n long, texts long, toxic long")
    found = found.groupBy("gram").agg(*[F.sum(c).alias(c) for c in ("n", "texts", "toxic")])
    saved = Saved(texts.sparkSession, "perplexity-counts")
    found = saved.add(ORDER, found)
    levels = [found.filter("n > 0").select("gram", "n", "texts")]
    for length in range(ORDER - 1, 0, -1):
        shorter = levels[0].groupBy(_shorten("gram", length).alias("gram"))
        levels.insert(0, saved.add(length, shorter.agg(F.count("*").alias("n"), F.sum("texts").alias("texts"))))
    return levels, found.filter("n = 0").select("gram", "texts", "toxic")


def discounts(counts: DataFrame) -> DataFrame:
    """One row with what to take off counts of one, two, and three or more.

    It follows from how many sequences have counts of one to four.
    """
    few = counts.agg(*[F.count_if(F.col("n") == i).cast("double").alias(f"n{i}") for i in (1, 2, 3, 4)])
    share = F.expr("n1 / greatest(1, n1 + 2 * n2)")

    def off(i: int) -> Column:
        value = i - (i + 1) * share * F.col(f"n{i + 1}") / F.nullif(F.col(f"n{i}"), F.lit(0.0))
        return F.when(F.col(f"n{i + 1}") > 0, F.greatest(F.lit(0.05), F.least(F.lit(i - 0.05), value)))

    return few.select(F.array(*[F.coalesce(off(i), F.lit(i / 2)) for i in (1, 2, 3)]))


def train(levels: list[DataFrame]) -> DataFrame:
    """Interpolated modified Kneser-Ney probabilities of all counted sequences.

    Returns ``gram, p``, ``rest`` (the share a sequence leaves to characters
    not seen after it) and ``texts``.  The empty sequence, with the number one,
    is as likely as any character.
    """
    spark = levels[0].sparkSession
    saved = Saved(spark, "perplexity-model")
    shorter = spark.range(1, 2).select(F.col("id").alias("gram"), F.lit(1 / ALPHABET).alias("p"), F.lit(0).cast("long").alias("texts"))
    parts = [shorter]
    for length, level in enumerate(levels, 1):
        off = discounts(level).first()[0]
        cut = F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2])
        own = level.select("gram", "n", "texts", cut.alias("cut"), F.shiftright("gram", 12).alias("before"))
        after = saved.add(10 + length, own.groupBy("before").agg(F.sum("n").alias("all"), (F.sum("cut") / F.sum("n")).alias("rest")))
        lower = shorter.select(F.col("gram").alias("suffix"), F.col("p").alias("lower"))
        found = own.join(after, "before").withColumn("suffix", _shorten("gram", length - 1)).join(lower, "suffix")
        p = (F.col("n") - F.col("cut")) / F.col("all") + F.col("rest") * F.col("lower")
        shorter = saved.add(length, found.select("gram", p.alias("p"), "texts"))
        parts += [shorter, after.select(F.col("before").alias("gram"), "rest")]
    model = parts[0]
    for part in parts[1:]:
        model = model.unionByName(part, allowMissingColumns=True)
    # The beginning of a text is only ever seen as a history, and has no probability.
    return saved.add(0, model.groupBy("gram").agg(*[F.max(c).alias(c) for c in ("p", "texts", "rest")]).fillna(0, ["texts"]))


def _requests(ranges: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(texts: pd.DataFrame) -> pd.DataFrame:
        read = texts["text"].tolist()
        codes = np.sort(np.concatenate([*Sequences(read).codes, Stems(read).codes]))
        rows = [(texts["chunk"].iat[0], i, pack(codes[codes % ranges == i], 7)) for i in range(ranges)]
        return pd.DataFrame(rows, columns=["chunk", "range", "grams"])

    return run


def _answers(share: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Four numbers for each sequence or stem asked for: log probability, log rest, toxicity, and whether one text has it."""

    def run(asked: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        model = model.sort_values("gram")
        grams, texts = model["gram"].to_numpy(np.int64), model["texts"].to_numpy(np.int64)
        speaks = np.log((model["toxic"].to_numpy(np.int64) + 1) / (share * texts + 1))
        logs = [np.log(model[c].astype(float).fillna(1).to_numpy()) * LOG_STEPS for c in ("p", "rest")]
        # Zero stands for a sequence without a probability.
        logs[0] = np.where(model["p"].notna(), np.minimum(np.round(logs[0]), -1), 0)
        values = np.stack([*[np.maximum(x, -32768) for x in logs], np.where(speaks > CLEAR, speaks, 0) * 100, texts == 1]).astype("<i2")
        values = np.c_[values, np.zeros(4, "<i2")]
        rows = []
        for chunk, number, wanted in zip(asked["chunk"], asked["range"], asked["grams"]):
            wanted = unpack(wanted, 7).astype(np.int64)
            at = np.searchsorted(grams, wanted)
            at[np.r_[grams, -1][at] != wanted] = len(grams)
            rows.append((chunk, number, values[:, at].tobytes()))
        return pd.DataFrame(rows, columns=["chunk", "range", "found"])

    return run


def _scores(ranges: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        # Sums of fractions depend on their sequence, which a rerun has to repeat.
        texts = texts.sort_values("key")
        found, stems = Sequences(texts["text"].tolist()), Stems(texts["text"].tolist())
        codes = np.concatenate([*found.codes, stems.codes])
        order = np.argsort(codes)
        order = order[np.argsort(codes[order] % ranges, kind="stable")]
        values = np.empty((4, len(codes)), np.float64)
        answers = answers.sort_values("range")
        values[:, order] = np.concatenate([np.frombuffer(x, "<i2").reshape(4, -1) for x in answers["found"]], axis=1)
        ends = np.cumsum([len(c) for c in found.codes])
        *levels, words = np.split(values, ends, axis=1)
        sums = []
        for own in (False, True):
            logs = None
            for length, (p, rest, _, single) in enumerate(levels):
                known = (p < 0) & ~(own & (single == 1))
                logs = p / LOG_STEPS if length == 0 else np.where(known, p / LOG_STEPS, follow[found.history[length]] + logs[found.suffix[length]])
                follow = np.where(own & (single == 1), 0, rest / LOG_STEPS)
            sums.append(found.sum_by_text(logs))
        frame = texts.drop(columns=["text", "chunk"])
        size = np.maximum(1, found.sizes)
        return frame.assign(
            size=found.sizes, perplexity=np.exp(-sums[0] / size), unknown=np.exp(-sums[1] / size),
            toxicity=np.bincount(stems.text, words[2][stems.place] / 100, len(texts)),
        )

    return run


def score(texts: DataFrame, model: DataFrame, share: float, chunks: int) -> DataFrame:
    """Add to the rows of ``texts`` their ``size``, ``perplexity``, ``toxicity``, and the perplexity as ``unknown`` texts."""
    # An odd number spreads sequences that end alike.
    ranges = 2 * ceil(chunks / 16) + 7
    asked = texts.groupBy("chunk").applyInPandas(_requests(ranges), "chunk long, range int, grams binary")
    dealt = model.withColumn("range", (F.col("gram") % ranges).cast("int"))
    answers = asked.groupBy("range").cogroup(dealt.groupBy("range")).applyInPandas(_answers(share), "chunk long, range int, found binary")
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        _scores(ranges),
        "key long, doc_id long, lang string, size long, perplexity double, unknown double, toxicity double",
    )


# Deviations beyond this multiple of the language's quantile are rejected.
QUANTILE, MARGIN = 0.99, 1.5
# With few trusted documents in a language, their spread says little: no fence is lower than this.
LOWEST_FENCE = 0.3
# This share of trusted documents is less toxic than what is rejected.
CLEAN = 0.995


def deviation(median: Column) -> Column:
    """How far a log perplexity is above the median, in units of what a text of its size may have."""
    return (F.log("perplexity") - F.log(median)) / (1 + 15 / F.sqrt(F.greatest(F.lit(1), F.col("size"))))


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``perplexity``, ``toxicity``, ``deviation``, ``fence`` and ``keep`` to documents.

    ``documents`` needs ``doc_id, text, lang``; ``labels`` has ``doc_id,
    quality, toxic``.  The model is counted over all documents labelled good and
    never toxic.  A document goes if its deviation exceeds the fence of its
    language, or if it is more toxic than nearly all trusted ones.  One without
    text is not judged and stays; in a language without trusted documents, only
    toxicity counts.  Repeated labels must all agree.  Columns of the
    added names are replaced.
    """
    added = ["perplexity", "toxicity", "deviation", "fence", "keep"]
    documents = documents.drop(*added)
    spark = documents.sparkSession
    key = F.xxhash64("doc_id", "text", "lang")
    size = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = ceil(size / CHUNK_CHARS) + 1

    def chunk(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(chunks))

    roles = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("q"), F.max("toxic").alias("t"), F.min("toxic").alias("all_toxic")
    )
    roles = roles.select("doc_id", F.expr(f"CASE WHEN q = 1 AND coalesce(t, 0) = 0 THEN {TRUSTED} WHEN all_toxic = 1 THEN {TOXIC} END").alias("role"))
    roles = roles.filter("role IS NOT NULL")
    # Texts without an id have chunks of their own, so that pandas keeps the ids of others as integers.
    dealt = F.when(F.col("doc_id").isNull(), chunk(key) + chunks).otherwise(chunk(F.col("doc_id")))
    texts = documents.filter("text != ''").select(key.alias("key"), "doc_id", "lang", "text", dealt.alias("chunk"))
    levels, stems = count_sequences(texts, roles.withColumn("chunk", chunk(F.col("doc_id"))))
    model = train(levels).unionByName(stems, allowMissingColumns=True).fillna(0, ["toxic"])
    trusted, toxic = roles.agg(F.count_if(F.col("role") == TRUSTED), F.count_if(F.col("role") == TOXIC)).first()

    path = scratch_path(spark, "perplexity")
    scored = score(texts, model, toxic / max(1, trusted), chunks).join(roles, "doc_id", "left")
    own = F.when(F.col("role") == TRUSTED, F.col("unknown")).otherwise(F.col("perplexity"))
    scored.withColumn("perplexity", own).drop("unknown", "doc_id").write.parquet(path)
    scores = spark.read.parquet(path).withColumn("lang", F.coalesce("lang", F.lit("")))
    seen = scores.filter(F.col("role") == TRUSTED)
    middle = {r[0]: r[1] for r in seen.groupBy("lang").agg(F.percentile_approx("perplexity", 0.5)).collect()}

    def by_lang(values: dict[str, float]) -> Column:
        pairs = [F.lit(x) for pair in values.items() for x in pair]
        return F.try_element_at(F.create_map(*pairs), F.col("lang")) if pairs else F.lit(None).cast("double")

    scores = scores.withColumn("deviation", deviation(by_lang(middle)))
    seen = scores.filter(F.col("role") == TRUSTED)
    fences = {r[0]: max(LOWEST_FENCE, MARGIN * r[1]) for r in seen.groupBy("lang").agg(F.percentile_approx("deviation", QUANTILE)).collect()}
    limit = F.lit(seen.agg(F.percentile_approx("toxicity", CLEAN)).first()[0])
    mild = F.col("toxicity") <= limit
    scores = scores.withColumn("fence", by_lang(fences)).withColumn(
        "keep", F.coalesce((F.col("deviation") <= F.col("fence")) & mild, mild, F.lit(True))
    )
    judged = scores.select(F.col("key").alias("_key"), *added).dropDuplicates(["_key"])
    kept = documents.withColumn("_key", key).join(judged, "_key", "left").drop("_key")
    return kept.withColumn("keep", F.coalesce("keep", F.lit(True)))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document and whether it is kept."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_quality(documents, labels).select("doc_id", "lang", "perplexity", "toxicity", "deviation", "fence", "keep")

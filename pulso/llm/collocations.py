"""Phrases whose words stand together far more often than apart, for every language of a corpus.

Texts are dealt into shards of a bounded size. Each shard gets a two-way word index: the Burrows-Wheeler
transforms of its word ids and of their reverse, sorted as deep as the longest phrase needs. A phrase is an
interval of the index. Extending all intervals to the left, then to the right, lists every phrase of up to
three words with its count and with what stands on either side. Spark sums the counts of all shards, so only
sums, never texts, meet in one task.

A phrase scores by its count squared over the product of the counts of its two parts, at the weakest cut.
A phrase that mostly occurs inside a longer one is left out.

Defined results: NULL text has no words; NULL language counts as ``und``; phrases never cross a stop, comma,
colon, semicolon, exclamation mark, question mark or line break; repeated rows count each time; an empty table
gives no rows. A text of any length is indexed in parts that end between phrases; only a stretch without any
such mark has to fit into memory. Columns beside ``text`` and ``lang`` don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulso.llm.common import land, whole_text

LEAST_COUNT, COVERED_PERCENT, BEST, UNKNOWN = 10, 50, 2000, "und"

#: Bytes of text in one shard. A larger shard sends fewer partial sums and needs more memory.
SHARD_BYTES = 1 << 23

#: Bytes of text for each bucket of phrases. The counts of a bucket are summed in one piece.
BUCKET_BYTES = 1 << 21

#: Marks that end a piece of text, all turned into the first of them.
MARKS = b".,;:!?\n\x0b\x0c\r"
LINE_END = b"\n"
ONE_MARK = bytes.maketrans(MARKS, MARKS[:1] * len(MARKS))


def word_ids(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """Word ids of a text in lower case and the words they stand for; id 0 marks the ends of pieces."""
    words = text.lower().translate(ONE_MARK).replace(MARKS[:1], b" . ").split()
    coded = pa.array([MARKS[:1], *words, MARKS[:1]], pa.binary()).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def transform(ids: np.ndarray) -> np.ndarray:
    """The id before each suffix, with the suffixes in order of their first two ids."""
    after = np.append(ids[1:], ids[:1])
    return ids[np.argsort(ids.astype(np.int64) * (int(ids.max()) + 1) + after) - 1]


def extend(before: np.ndarray, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every extension of the phrases at ``low`` with ``size`` rows: phrase, added id, count, and its offset.

    The offset is where the extension starts within the phrase's interval of the opposite transform.
    """
    starts = np.cumsum(size) - size
    phrase = np.repeat(np.arange(len(size)), size)
    added = before[np.arange(len(phrase)) + np.repeat(low - starts, size)]
    base = int(before.max()) + 1
    keys = np.sort(phrase * base + added)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    phrase, added = np.divmod(keys[first], base)
    count = np.diff(first, append=len(keys))
    inside = added > 0
    return phrase[inside], added[inside], count[inside], (first - starts[phrase])[inside]


def count_phrases(text: bytes) -> Iterator[tuple[list[pa.Array], np.ndarray]]:
    """For phrases of one, two and three words: their words, column by column, and their counts."""
    ids, words = word_ids(text)
    size = np.bincount(ids)
    low = np.cumsum(size) - size
    yield [words[1:]], size[1:]
    word, left, count, offset = extend(transform(ids), low[1:], size[1:])
    word += 1
    yield [words.take(pa.array(left)), words.take(pa.array(word))], count
    pair, right, third, _ = extend(transform(ids[::-1]), low[word] + offset, count)
    yield [words.take(pa.array(i)) for i in (left[pair], word[pair], right)], third


def shards(text: bytes, size: int = SHARD_BYTES) -> Iterator[bytes]:
    """The text in parts of about ``size`` bytes that end at a line break, or at the next mark after ``size`` bytes."""
    start = 0
    while len(text) - start > size:
        end = text.rfind(b"\n", start, start + size) + 1
        if not end:
            ends = [at for mark in MARKS if (at := text.find(mark, start + size)) >= 0]
            end = min(ends, default=len(text) - 1) + 1
        yield text[start:end]
        start = end
    if start < len(text):
        yield text[start:]


def packed(lang: str, parts: list[pa.Array], count: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Phrases and their counts with one row per bucket of phrases, so that Spark moves few rows."""
    phrase = pc.binary_join_element_wise(*parts, b" ") if len(parts) > 1 else parts[0]
    bucket = np.fromiter(map(xxhash.xxh3_64_intdigest, phrase.to_pylist()), np.uint64, len(count)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    filled, first = np.unique(bucket[order], return_index=True)
    ends = pa.array([*first, len(count)], pa.int32())
    phrases = pc.binary_join(pa.ListArray.from_arrays(ends, phrase.take(pa.array(order))), LINE_END)
    return pa.record_batch([pa.repeat(lang, len(filled)), pa.array(filled.astype(np.int64)), phrases,
                            pa.ListArray.from_arrays(ends, pa.array(count[order], pa.int64()))], ["lang", "bucket", "phrases", "counts"])


def shard_counts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed phrase counts of texts (lang, text), shard by shard. The empty phrase stands for all words."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            for shard in shards(b"\n".join(texts)):
                for parts, count in count_phrases(shard):
                    if len(parts) == 1:
                        yield packed(lang, [pa.array([b""])], np.array([count.sum()]), buckets)
                    if len(count):
                        yield packed(lang, parts, count, buckets)
        held.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            held.setdefault(lang, []).append(text.as_py())
            size += len(held[lang][-1])
            if size >= SHARD_BYTES:
                yield from counted()
                size = 0
    yield from counted()


def summed(rows: pa.Table, least: int) -> pa.Table:
    """The phrases of one bucket that occur ``least`` times, from the packed counts of all shards."""
    phrases = pc.list_flatten(pc.split_pattern(rows["phrases"], LINE_END))
    total = pa.table({"phrase": phrases, "n": pc.list_flatten(rows["counts"])}).group_by("phrase").aggregate([("n", "sum")])
    total = total.filter(pc.or_(pc.greater_equal(total["n_sum"], least), pc.equal(total["phrase"], b"")))
    return pa.table({"lang": pa.repeat(rows["lang"][0], len(total)), "phrase": total["phrase"].cast(pa.string()), "n": total["n_sum"]})


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, words, phrase, n): how often each phrase that occurs ``least`` times stands in the texts of a language.

    A row with 0 words holds the number of all words of the language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), whole_text("text").cast("binary").alias("text"))
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    counts = texts.mapInArrow(lambda batches: shard_counts(batches, buckets), "lang string, bucket long, phrases binary, counts array<long>")
    total = counts.groupBy("lang", "bucket").applyInArrow(lambda rows: summed(rows, least), "lang string, phrase string, n long")
    return total.withColumn("words", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))))


def exact(count: str):
    """A count as a decimal number that products of counts don't overflow."""
    return F.col(count).cast("decimal(15,0)")


def scored(counts: DataFrame) -> DataFrame:
    """Every phrase of several words with ``a``, its count, and ``l``, ``r`` and ``score`` at its weakest cut."""
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = counts.filter("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), cut).withColumns({
        "first": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "),
        "rest": F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " ")})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.filter("words > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("(a_ * a_ * 1000000BD) div (l_ * r_)")
    cuts = cuts.withColumns({"a_": exact("a"), "l_": exact("l"), "r_": exact("r")}).withColumn("score", score)
    return cuts.groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "words", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(spark: SparkSession, docs: DataFrame, least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT,
                 best: int = BEST) -> DataFrame:
    """Each language's ``best`` phrases: lang, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words) and ``score``."""
    counts = land(spark, phrase_counts(docs, least), "phrase-counts")
    found = scored(counts)
    inner = F.explode(F.array(F.regexp_replace("phrase", " [^ ]*$", ""), F.regexp_replace("phrase", "^[^ ]* ", ""))).alias("phrase")
    around = counts.filter("words = 3").select("lang", inner, "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = found.join(around, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    totals = counts.filter("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of every language in ``documents``."""
    return collocations(spark, spark.read.parquet(f"{base_dir}/documents.parquet"))

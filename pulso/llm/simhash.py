"""Near-duplicate documents by SimHash, found through deletion variants.

A fingerprint has a bit set where more than half of the text's shingle hashes have it. Fingerprints that
differ in at most four bits are linked. Cut into three segments, two such fingerprints have a segment in
which they differ by one bit at most, so blanking the right bit makes these segments equal. Every
fingerprint is therefore listed once per bit, under its segment with that bit blanked; equal entries
are candidates, and the whole fingerprints decide.

Large groups of near copies cost no pairs: each entry is first compared with the first of its list and
with its neighbours in order of value, which joins most of a group; only lists that still hold several
groups are then searched for pairs between groups. Long lists are first divided: if the bits outside the
segment are cut into ``max_bits + n`` pieces, near copies have at least ``n`` of them in common, so it is enough
to compare entries that share ``n`` pieces. The longer the list, the more pieces, which keeps the pairs per
document level as the corpus grows.

Defined results: NULL text counts as empty; a text of fewer words than a shingle is one shingle; a text
without words has fingerprint zero and links like any other; repeated rows share a component; a
component's id is its smallest document id; an empty table gives no rows; other columns stay out.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulso.llm.common import land, whole_text
from pulso.llm.components import components

SHINGLE_WORDS, MAX_BITS, HASH_SEED = 4, 4, 42

#: First bit and number of bits of each segment: with three, four differing bits leave one segment with at most one.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]

#: How far back in its list each entry is compared before groups are formed.
NEIGHBOURS = (1, 2)

#: Entries above which a list is divided by one piece in common, by two, and so on. Each step lists an entry more
#: often; an entry costs about as much as ten comparisons, and at these lengths a step saves more than it costs.
LONG_LISTS = (1 << 6, 1 << 13, 1 << 18, 1 << 21)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()  # bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return 0
    shingles = max(len(words) - shingle_words + 1, 1)
    counts = np.zeros(64, np.int64)
    for first in range(0, shingles, 65536):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                              for i in range(first, min(first + 65536, shingles))), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > shingles, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The text's fingerprint as a long column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, shingle_words))

    return of(text.cast("binary"))


def variants(value: Column) -> Column:
    """One number per bit: the bit's place and the segment around it with that bit blanked."""
    return F.array(*[F.shiftrightunsigned(value, first).bitwiseAND(((1 << width) - 1) & ~(1 << i)) + ((first + i) << 22)
                     for first, width in SEGMENTS for i in range(width)])


def piece_masks(first: int, width: int, max_bits: int, common: int) -> Column:
    """The bits outside a segment cut into ``max_bits + common`` pieces: a mask for every choice of ``common`` of them."""
    outside = [bit for bit in range(64) if not first <= bit < first + width]
    pieces = [sum(1 << int(bit) for bit in piece) for piece in np.array_split(outside, max_bits + common)]
    masks = np.array([sum(chosen) for chosen in combinations(pieces, common)], np.uint64).view(np.int64)
    return F.array(*[F.lit(int(mask)).cast("long") for mask in masks])


def parts(value: Column, variant: Column, entries: Column, max_bits: int, long_lists: tuple[int, ...]) -> Column:
    """The parts that a fingerprint has in a list of so many ``entries``; near copies have at least one in common."""
    masks = F.lit(None)
    for first, width in SEGMENTS:
        step = piece_masks(first, width, max_bits, 0)
        for common, longest in enumerate(long_lists, 1):
            step = F.when(entries > longest, piece_masks(first, width, max_bits, common)).otherwise(step)
        masks = F.when(F.shiftright(variant, 22) >= first, step).otherwise(masks)
    return F.transform(masks, lambda mask, place: F.struct(place.alias("place"), value.bitwiseAND(mask).alias("bits")))


def close(a: Column, b: Column, max_bits: int) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= max_bits


def pairs_between_groups(grouped: DataFrame, max_bits: int = MAX_BITS, long_lists: tuple[int, ...] = LONG_LISTS) -> DataFrame:
    """Every two fingerprints (value, other) of different groups (a, b) that share a part of a list."""
    whole = Window.partitionBy("variant")
    mixed = grouped.select(F.explode(variants(F.col("value"))).alias("variant"), "value", "root").withColumns(
        {"low": F.min("root").over(whole), "high": F.max("root").over(whole), "entries": F.count("*").over(whole)}).filter("low < high")
    mixed = mixed.withColumn("part", F.explode(parts(F.col("value"), F.col("variant"), F.col("entries"), max_bits, long_lists)))
    others = mixed.filter("root > low").select("variant", "part", F.col("value").alias("other"), F.col("root").alias("a"))
    return others.join(mixed.select("variant", "part", "value", F.col("root").alias("b")), ["variant", "part"]).filter("a != b")


def link(spark: SparkSession, values: DataFrame, max_bits: int = MAX_BITS, long_lists: tuple[int, ...] = LONG_LISTS) -> DataFrame:
    """(value, root) for every distinct fingerprint in ``values``: equal roots mean one component."""
    if max_bits > 2 * len(SEGMENTS) - 1:
        raise ValueError(f"{len(SEGMENTS)} segments find at most {2 * len(SEGMENTS) - 1} differing bits")
    ordered = Window.partitionBy("variant").orderBy("value")
    beside = F.array(F.first("value").over(ordered), *[F.lag("value", n).over(ordered) for n in NEIGHBOURS])
    listed = values.select(F.explode(variants(F.col("value"))).alias("variant"), "value").withColumn("beside", beside)
    near = listed.select(F.col("value").alias("a"), F.filter("beside", lambda other: (other != F.col("value")) & close(
        other, F.col("value"), max_bits)).alias("near")).filter(F.size("near") > 0)
    first = components(spark, near.select("a", F.explode("near").alias("b")))
    grouped = land(spark, values.join(first, values.value == first.node, "left").select("value", F.coalesce("root", "value").alias("root")),
                   "simhash-groups")
    pairs = pairs_between_groups(grouped, max_bits, long_lists).filter(close(F.col("other"), F.col("value"), max_bits))
    second = components(spark, pairs.select("a", "b"))
    return grouped.join(second, grouped.root == second.node, "left").select("value", F.coalesce(second.root, grouped.root).alias("root"))


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's id, ``fingerprint`` (long) and ``component_id``, the smallest id among its near duplicates."""
    prints = land(spark, docs.select(F.col(id_col).alias("id"), fingerprint(whole_text(text_col), shingle_words).alias("value")), "simhash")
    values = land(spark, prints.groupBy("value").agg(F.min("id").alias("least")), "simhash-values")
    roots = land(spark, link(spark, values.select("value"), max_bits), "simhash-roots")
    named = roots.join(values, "value")
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    members = land(spark, named.select("value", "root").join(names, "root").select("value", "component_id"), "simhash-components")
    return prints.join(members, "value").select(F.col("id").alias(id_col), F.col("value").alias("fingerprint"), "component_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with doc_id and text) that stay, one per component, with their columns unchanged."""
    found = near_duplicates(spark, docs)
    kept = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest document id among its near duplicates."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(spark, docs).withColumn("fingerprint", shown)

"""Removing long passages that an earlier document already has, found by recompression.

A window of 50 words is removed if the same words also stand in a document with a smaller id. To find
such windows without comparing or shuffling all of them, each text is compressed in rounds: runs of one
symbol, then pairs of neighbouring symbols of opposite classes, become new symbols. Names and classes are
hashes of what a symbol holds, so every task gives equal passages equal names without exchanging any.
Each symbol also carries the stretch of words that its forming depended on. A symbol whose stretch lies
within a window appears wherever that window does, so the longest such symbol stands for the window
(a single word always qualifies). Only windows whose symbol occurs in several documents can repeat; these
are hashed whole and matched across documents.

Defined results: words are runs of characters other than space, tab, line feed, vertical tab, form feed
and carriage return; NULL text has none; texts shorter than a window stay whole; rows that repeat a document
(same id, same text) get equal results; ids are unique otherwise; windows are judged on the input, not on what is left;
an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulso.llm.common import SPACES, land, whole_text

WINDOW, ROUNDS = 50, 6

#: Texts are handled together up to this many bytes.
BYTES_AT_ONCE = 1 << 20

IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES.encode(), np.uint8))
BYTE_CODES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
BASE, OTHER_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * OTHER_BASE
    return (x ^ (x >> np.uint64(29))) * BASE ^ (x >> np.uint64(32))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the number of its text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = IS_SPACE[data]
    first = np.flatnonzero(~space[1:] & space[:-1]) + 1
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(len(data)) - np.repeat(np.r_[0, first], np.diff(np.r_[0, first, len(data)]))
    powers = np.multiply.accumulate(np.full(place.max() + 1, BASE))
    found = np.add.reduceat(np.where(space, np.uint64(0), BYTE_CODES[data] * powers[place]), first)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return scramble(found), np.searchsorted(ends, first - 1, side="right")


def window_symbols(names: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For every word, the symbol that stands for the window starting there (of use where a window fits)."""
    n = len(names)
    best = [np.full(n, np.iinfo(np.uint64).max) for _ in range(WINDOW.bit_length())]
    start = np.arange(n)
    end, low, high = start + 1, start, start + 1

    def offer() -> None:
        """Offer each symbol to the windows that hold its stretch; longer symbols win, then smaller names."""
        fits = np.flatnonzero(high - low <= WINDOW)
        first, last = np.maximum(high[fits] - WINDOW, 0), low[fits]
        length = np.minimum(end[fits] - start[fits], 63).astype(np.uint64)
        value = (np.uint64(63) - length) << np.uint64(58) | names[fits] >> np.uint64(6)
        level = np.frexp(last - first + 1)[1] - 1
        for k in np.unique(level):
            at = level == k
            np.minimum.at(best[k], first[at], value[at])
            np.minimum.at(best[k], last[at] + 1 - (1 << int(k)), value[at])

    offer()
    for _ in range(ROUNDS):
        # Runs of one symbol. That a symbol does not continue into its neighbours depends on these.
        heads = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (text[1:] != text[:-1])])
        tails = np.r_[heads[1:], len(names)] - 1
        count = tails - heads + 1
        left_low = np.where(heads > 0, low[heads - 1], -n - WINDOW)
        right_high = np.where(tails < len(names) - 1, high[np.minimum(tails + 1, len(names) - 1)], 2 * n + WINDOW)
        names = np.where(count > 1, scramble(names[heads] + OTHER_BASE * count.astype(np.uint64)), names[heads])
        start, end, text = start[heads], end[tails], text[heads]
        low, high = np.minimum(low[heads], left_low), np.maximum(high[tails], right_high)
        # Pairs of a first-class and a second-class symbol. A symbol left over depends on the neighbour it was not paired with.
        second = scramble(names ^ BASE) >> np.uint64(63) == 1
        pair = np.r_[~second[:-1] & second[1:] & (text[1:] == text[:-1]), False]
        paired = pair | np.r_[False, pair[:-1]]
        other = np.clip(np.arange(len(names)) + np.where(second, -1, 1), 0, len(names) - 1)
        low, high = np.where(paired, low, np.minimum(low, low[other])), np.where(paired, high, np.maximum(high, high[other]))
        one = np.flatnonzero(pair)
        names = names.copy()
        names[one] = scramble(names[one] * BASE + names[one + 1])
        end, low, high = end.copy(), low.copy(), high.copy()
        end[one], low[one], high[one] = end[one + 1], np.minimum(low[one], low[one + 1]), np.maximum(high[one], high[one + 1])
        keep = ~np.r_[False, pair[:-1]]
        names, start, end, low, high, text = (a[keep] for a in (names, start, end, low, high, text))
        offer()
    for k in range(len(best) - 1, 0, -1):
        half = 1 << (k - 1)
        np.minimum(best[k - 1], best[k], out=best[k - 1])
        np.minimum(best[k - 1][half:], best[k][:-half], out=best[k - 1][half:])
    return best[0].view(np.int64)


def window_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of the 50 words from every place where a window fits: sums over 2, 16 and 32 words, put together."""
    sums, width, step = {1: words}, 1, BASE
    powers = {1: BASE}
    while width < 32:
        now = sums[width]
        sums[2 * width] = now[:-width] + step * now[width:]
        width, step = 2 * width, step * step
        powers[width] = step
    n = len(words) - WINDOW + 1
    return scramble(sums[32][:n] + powers[32] * (sums[16][32:32 + n] + powers[16] * sums[2][48:48 + n])).view(np.int64)


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The rows in portions of about BYTES_AT_ONCE, with their texts."""
    for batch in batches:
        size = np.cumsum([len(t) for t in batch.column("text").to_pylist()])
        cuts = np.unique(np.r_[0, np.flatnonzero(np.diff(size // BYTES_AT_ONCE)) + 1, batch.num_rows])
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            yield part, part.column("text").to_pylist()


def least_ranks(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For every row, the least of the ``ranks`` that stand beside an equal key."""
    order = np.lexsort((ranks, keys))
    heads = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    least = np.empty_like(ranks)
    least[order] = np.repeat(ranks[order][heads], np.diff(np.r_[heads, len(order)]))
    return least


def id_ranks(rows: pa.RecordBatch) -> np.ndarray:
    """The rank of every row's doc_id, equal for equal ids."""
    return pc.rank(rows.column("doc_id"), sort_keys="ascending", tiebreaker="dense").to_numpy().astype(np.int64)


def symbol_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, symbol, settled) for the symbols that stand for a text's windows.

    A symbol that several documents of a portion have is settled: they share it. One unsettled row then
    speaks for all of them, so that a passage of very many documents sends few rows to the symbol's task.
    """
    for rows, texts in portions(batches):
        words, text = word_hashes(texts)
        if len(words) < WINDOW:
            continue
        fits = np.flatnonzero(text[WINDOW - 1:] == text[:len(text) - WINDOW + 1])
        symbol, text = window_symbols(words, text)[fits], text[fits]
        new = np.flatnonzero(np.r_[True, (symbol[1:] != symbol[:-1]) | (text[1:] != text[:-1])][:len(fits)])
        symbol, text = symbol[new], text[new]
        ranks = id_ranks(rows)[text]
        later = ranks > least_ranks(symbol, ranks)
        spoken = np.flatnonzero(~later & np.isin(symbol, symbol[later]))
        at = np.r_[np.arange(len(text)), spoken]
        yield pa.record_batch([rows.column("doc_id").take(pa.array(text[at])), pa.array(symbol[at]),
                               pa.array(np.r_[later, np.ones(len(spoken), bool)])], ["doc_id", "symbol", "settled"])


def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, place, symbol, window, settled) for the windows whose symbol is among the row's ``symbols``.

    A window that a smaller document of the same portion has is settled: it is repeated.
    """
    for rows, texts in portions(batches):
        words, text = word_hashes(texts)
        if len(words) < WINDOW:
            continue
        fits = np.flatnonzero(text[WINDOW - 1:] == text[:len(text) - WINDOW + 1])
        symbol, text_of = window_symbols(words, text)[fits], text[fits]
        shared = np.unique(rows.column("symbols").flatten().to_numpy(zero_copy_only=False))
        hit = np.isin(symbol, shared)
        at, text_of = fits[hit], text_of[hit]
        if not len(at):
            continue
        place = at - np.searchsorted(text, text_of)
        window, ranks = window_hashes(words)[at], id_ranks(rows)[text_of]
        yield pa.record_batch([rows.column("doc_id").take(pa.array(text_of)), pa.array(place.astype(np.int32)),
                               pa.array(symbol[hit]), pa.array(window), pa.array(ranks > least_ranks(window, ranks))],
                              ["doc_id", "place", "symbol", "window", "settled"])


def kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, n_words, n_removed, kept_text) from texts and the places of their repeated windows."""
    for rows, texts in portions(batches):
        out = []
        for text, places in zip(texts, rows.column("places")):
            words = text.split()
            total = len(words)
            if places.is_valid:
                edges = np.zeros(total + 1, np.int64)
                at = places.values.to_numpy()
                np.add.at(edges, at, 1)
                np.add.at(edges, at + WINDOW, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            out.append((total, total - len(words), b" ".join(words).decode()))
        total, removed, kept = zip(*out)
        yield pa.record_batch([rows.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                              ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, ``n_words``, ``n_removed`` and ``kept_text``, its kept words joined by spaces."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", whole_text("text").cast("binary").alias("text"))
    # Settled rows need no comparison; grouping them by document keeps them out of a frequent symbol's task.
    own = F.when(F.col("settled"), F.col("doc_id"))
    symbols = texts.mapInArrow(symbol_rows, f"doc_id {kind}, symbol long, settled boolean").withColumn("own", own)
    alike = Window.partitionBy("symbol", "own")
    shared = symbols.withColumns({"low": F.min("doc_id").over(alike), "high": F.max("doc_id").over(alike)}).filter("settled or low < high")
    marked = land(spark, shared.groupBy("doc_id").agg(F.collect_set("symbol").alias("symbols")), "shared-symbols")
    windows = texts.join(marked, "doc_id").mapInArrow(window_rows, f"doc_id {kind}, place int, symbol long, window long, settled boolean")
    first = F.min("doc_id").over(Window.partitionBy("symbol", "own", "window"))
    # By symbol, not by window: neighbouring windows of a text then travel side by side and compress well.
    repeated = windows.withColumn("own", own).repartition("symbol", "own").withColumn("first", first).filter("settled or first < doc_id")
    places = land(spark, repeated.groupBy("doc_id").agg(F.collect_set("place").alias("places")), "repeated-windows")
    return texts.join(places, "doc_id", "left").mapInArrow(kept_rows, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages that earlier documents have, and the digest of the rest."""
    kept = remove_repeats(spark, spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))

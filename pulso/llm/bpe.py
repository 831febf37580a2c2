"""Encoding texts to token ids and back, reusing the chunks that documents share.

Texts are cut where a rolling hash of the last 16 bytes says so, so documents that share a passage share
its chunks wherever it stands. Documents are brought together by their smallest chunk hash, which near
copies have in common; a task encodes each chunk it meets once. A cut can fall inside a word, so every
join is repaired. Vocabularies that drop white space, as word-level BPE files do, have no token that spans
it: what stands between the last white space of one chunk and the first of the next is encoded again. With
other vocabularies a window around the join is encoded again and widened until it agrees with the chunks on
both sides. Either way the parts agree exactly with the ids of the whole text. Defined results: NULL text
counts as empty; an empty text has no ids and decodes to the empty text; very long texts need memory for
one text and its ids; repeated rows get equal results; an empty table gives no rows.
"""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from pulso.llm.common import whole_text

VOCABULARY = "word_bpe_49k.json"

#: A chunk ends where this many low bits of the rolling hash are zero: every 1,024 bytes on average.
CHUNK_BITS = 10

#: A Python worker keeps this many chunks and, twice over, this many words; the older ones go first.
CHUNKS_HELD, WORDS_HELD = 1 << 14, 300_000

#: What the vocabulary puts at the end of a word's last token, and how many words are encoded side by side.
WORD_END, WORDS_AT_ONCE = b"</w>", 2048

#: Characters encoded again on each side of a join at first and at most (then the whole text is), and how far from
#: the window's ends and the join a word must lie to count as agreed: more than any rule for splitting words looks ahead.
REACH, WIDEST, MARGIN = 128, 1 << 14, 32

#: Rows whose results are handed over together.
ROWS_OUT = 256

#: White space, and a stop or comma between a letter and white space: a token of its own, so words are kept without it.
SPACE_BYTES = [b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"]
SPACE, STOP = re.compile(rb"[ \t-\r]"), re.compile(rb"(?<=[A-Za-z])([.,])(?=[ \t-\r])")

BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


def chunks(text: bytes) -> list[bytes]:
    """The text cut at content-defined places, never inside a character."""
    data = np.frombuffer(text, np.uint8)
    rolling = BYTE_CODES[data]
    for shift in (1, 2, 4, 8):  # each step doubles the window
        rolling[shift:] = rolling[shift:] + (rolling[:-shift] << np.uint32(shift))
    ends = np.flatnonzero((rolling[:-1] >> np.uint32(32 - CHUNK_BITS) == 0) & (data[1:] & 0xC0 != 0x80)) + 1
    cuts = [0, *ends.tolist(), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def smallest_chunk(text: Column) -> Column:
    """The smallest hash among a text's chunks."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: min(xxhash.xxh3_64_intdigest(chunk) >> 1 for chunk in chunks(text)))

    return of(text)


@lru_cache(maxsize=1)
def tokenizer(file: str | None) -> Tokenizer:
    """The vocabulary in ``file``, by default the standard one in the folder that TOKENIZER_DIR names."""
    found = Tokenizer.from_file(file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    found.no_truncation()
    found.no_padding()
    return found


class ChunkEncoder:
    """Encodes texts chunk by chunk. A result is a pair: ids as little-endian unsigned 32-bit integers, decoded UTF-8."""

    def __init__(self, file: str | None = None):
        self.tokenizer = tokenizer(file)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").encode().endswith(WORD_END) for i in range(size)])
        self.words: dict[bytes, tuple[bytes, bytes]] = {}
        self.older: dict[bytes, tuple[bytes, bytes]] = {}
        self.chunks: dict[bytes, tuple[bytes, tuple[bytes, bytes], bytes] | None] = {}

    def learn(self, words: set[bytes]) -> None:
        """Encode the words not held, all at once."""
        new = words - self.words.keys()
        again = new & self.older.keys()
        self.words.update((word, self.older[word]) for word in again)
        texts = [word.decode() for word in new - again]
        plain = [text for text in texts if text.isalpha()]
        for first in range(0, len(plain), WORDS_AT_ONCE):
            self.learn_plain(plain[first:first + WORDS_AT_ONCE])
        self.learn_each([text for text in texts if not text.isalpha()])

    def learn_each(self, words: list[str]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        self.words.update((w.encode(), (struct.pack(f"<{len(i)}I", *i), d.encode())) for w, i, d in zip(words, ids, decoded))

    def learn_plain(self, words: list[str]) -> None:
        """Encode words of letters side by side, which is faster: each ends with its only word-end token."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
        if len(ends) != len(words):  # a letter whose lower case is more than letters
            return self.learn_each(words)
        packed = ids.tobytes()
        decoded = self.tokenizer.decode(ids.tolist(), skip_special_tokens=False).encode().split(WORD_END + b" ")
        decoded = [text + WORD_END for text in decoded[:-1]] + decoded[-1:]
        self.words.update((w.encode(), (packed[4 * a:4 * b], text)) for w, a, b, text in zip(words, [0, *ends], ends, decoded))

    def join(self, parts: list[tuple[bytes, bytes]]) -> tuple[bytes, bytes]:
        """Results side by side; decoded tokens are separated by a space."""
        return b"".join([ids for ids, _ in parts]), b" ".join([text for ids, text in parts if ids])

    def encode(self, texts: list[bytes]) -> list[tuple[bytes, bytes]]:
        """The result for each text."""
        if len(self.chunks) > CHUNKS_HELD:
            self.chunks.clear()
        if len(self.words) > WORDS_HELD:
            self.older, self.words = self.words, {}
        cut = [chunks(text) if text else [] for text in texts]
        new = {c: split_edges(c) for c in {c for parts in cut for c in parts} if c not in self.chunks}
        edges = {c: (head, tail) for c, (head, _, tail) in new.items()}
        seams = [self.seams(parts, edges) for parts in cut]
        self.learn({w for _, words, _ in new.values() for w in words} | {w for at in seams for w in at.values()})
        for c, (head, words, tail) in new.items():
            self.chunks[c] = head, self.join([self.words[w] for w in words]), tail
        return [self.join([part for i in range(len(parts) + 1) for part in (
            *([self.words[at[i]]] if i in at else []), *([self.chunks[parts[i]][1]] if i < len(parts) else []))])
            for parts, at in zip(cut, seams)]

    def seams(self, parts: list[bytes], new: dict[bytes, tuple[bytes, bytes | None]]) -> dict[int, bytes]:
        """The words that stand before each chunk's inner part (by number) and after the last one's.

        A chunk without white space is a piece of a longer word and has no tail.
        """
        found, open_word = {}, b""
        for i, part in enumerate(parts):
            head, tail = new[part] if part in new else self.chunks[part][::2]
            open_word += head
            if tail is not None:
                if open_word:
                    found[i] = open_word
                open_word = tail
        return found | ({len(parts): open_word} if open_word else {})


def long_chunks(text: str) -> Iterator[str]:
    """The chunks of a text, short ones joined with the next, as each join costs a window."""
    open_chunk = b""
    for part in chunks(text.encode()) if text else []:
        open_chunk += part
        if len(open_chunk) >= 4 * REACH:
            yield open_chunk.decode()
            open_chunk = b""
    if open_chunk:
        yield open_chunk.decode()


class Piece:
    """Token ids of a text, and where its words begin: positions in the text and in the ids."""

    def __init__(self, ids: list[int], places: list[int], firsts: list[int]):
        self.ids, self.places, self.firsts = ids, places, firsts

    def agreed(self, other: Piece, shift: int, low: int, high: int) -> tuple[int, int] | None:
        """The first word between ``low`` and ``high`` that both have with equal ids: its number here and there.

        ``other`` begins ``shift`` characters after this text.
        """
        there = dict(zip(other.places, range(len(other.places))))
        at = bisect_left(self.places, low)
        for n, (begin, end) in enumerate(pairwise(islice(self.places, at, None)), at):
            if end > high:
                return None
            m = there.get(begin - shift)
            if m is not None and there.get(end - shift) == m + 1 and (
                    self.ids[self.firsts[n]:self.firsts[n + 1]] == other.ids[other.firsts[m]:other.firsts[m + 1]]):
                return n, m
        return None

    def replace_from(self, n: int, other: Piece, first: int, last: int, shift: int) -> None:
        """Put the words ``first`` to ``last`` (exclusive) of ``other`` in place of those from the ``n``-th on."""
        del self.ids[self.firsts[n] if n < len(self.firsts) else len(self.ids):], self.places[n:], self.firsts[n:]
        begin = other.firsts[first] if first < len(other.firsts) else len(other.ids)
        moved = len(self.ids) - begin
        self.places += [place + shift for place in other.places[first:last]]
        self.firsts += [at + moved for at in other.firsts[first:last]]
        self.ids += other.ids[begin:other.firsts[last] if last < len(other.firsts) else len(other.ids)]


class WindowEncoder:
    """Encodes texts chunk by chunk with any vocabulary; results as those of ``ChunkEncoder``.

    Splitting a text into words depends only on what follows, so from a word on which two encodings agree they stay equal.
    """

    def __init__(self, file: str | None = None):
        self.tokenizer = tokenizer(file)
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # positions with white space, same ids
        self.piece = lru_cache(CHUNKS_HELD)(self.read)

    def read(self, text: str) -> Piece:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        words, offsets = found.word_ids, found.offsets
        firsts = [i for i, word in enumerate(words) if i == 0 or word != words[i - 1]]
        return Piece(found.ids, [offsets[i][0] for i in firsts], firsts)

    def ids(self, text: str) -> list[int]:
        whole, end = Piece([], [], []), 0
        for chunk in long_chunks(text):
            piece, reach = self.piece(chunk), REACH
            stop = end + len(chunk)
            while end:
                first, last = max(end - reach, 0), min(end + reach, stop)
                window = self.read(text[first:last])
                left = whole.agreed(window, first, first + 1, end - MARGIN) if first else (0, 0)
                right = piece.agreed(window, first - end, 1, last - end - MARGIN) if last < stop else (len(piece.places), len(window.places))
                if left and right:
                    whole.replace_from(left[0], window, left[1], right[1], first)
                    break
                if reach >= WIDEST:
                    return self.tokenizer.encode(text, add_special_tokens=False).ids
                reach *= 2
            whole.replace_from(len(whole.places), piece, right[0] if end else 0, len(piece.places), end)
            end = stop
        return whole.ids

    def encode(self, texts: list[bytes]) -> list[tuple[bytes, bytes]]:
        ids = [self.ids(text.decode()) for text in texts]
        decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return [(struct.pack(f"<{len(i)}I", *i), text.encode()) for i, text in zip(ids, decoded)]


@lru_cache(maxsize=1)
def encoder(file: str | None) -> ChunkEncoder | WindowEncoder:
    """The worker's encoder, which keeps what it learned from one task to the next."""
    spaced = tokenizer(file).encode("a \n", add_special_tokens=False).tokens
    return ChunkEncoder(file) if len(spaced) == 1 and spaced[0].encode().endswith(WORD_END) else WindowEncoder(file)


def split_edges(chunk: bytes) -> tuple[bytes, list[bytes], bytes | None]:
    """A chunk's text before its first white space, the words between, and the text after its last (None without any)."""
    edges = SPACE.search(chunk)
    if not edges:
        return chunk, [], None
    last = max(map(chunk.rfind, SPACE_BYTES))
    return chunk[:edges.start()], STOP.sub(rb" \1", chunk[edges.start():last + 1]).split(), chunk[last + 1:]


def encode_documents(docs: DataFrame, file: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, ``n_tokens``, ``ids`` (packed little-endian unsigned 32-bit integers) and ``decoded``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_OUT):
                rows = batch.slice(first, ROWS_OUT)
                found = encoder(file).encode(rows.column("text").to_pylist())
                yield pa.record_batch([rows.column("doc_id"), pa.array([len(ids) // 4 for ids, _ in found], pa.int64()),
                                       pa.array([ids for ids, _ in found], pa.binary()),
                                       pa.array([text.decode() for _, text in found], pa.string())],
                                      ["doc_id", "n_tokens", "ids", "decoded"])

    texts = docs.select("doc_id", whole_text("text").cast("binary").alias("text"))
    near = texts.withColumn("near", smallest_chunk(F.col("text"))).hint("rebalance", "near").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return near.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its number of tokens and the digests of its ids and of the text they decode to."""
    encoded = encode_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

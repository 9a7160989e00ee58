"""Byte-level byte-pair encoding and decoding of whole documents.

A text is split into words by the usual byte-level pattern, and every word is
encoded on its own.  Byte-pair encoding would merge the pieces of a word again
and again; instead, an Aho-Corasick automaton finds all vocabulary entries in
the word in one pass, and a search goes from left to right through them,
longest first.  Two entries may follow each other only if merging their bytes
would leave exactly those two.  The sequence in which all neighbours
fit is unique, and it is what merging yields.  Each position is given up at most
once, so the work is linear in the length of the word.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.corpus import STEP_BYTES, map_texts, read_documents

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = regex.compile(SPLIT).findall
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Encoded words that a task remembers; the memory starts anew when it is full.
REMEMBERED = 300_000


class BytePairs:
    """A vocabulary of byte strings with ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.trie = ahocorasick.Automaton()
        for word, rank in ranks.items():
            self.trie.add_word(word.decode("latin-1"), (rank, len(word)))
        self.trie.make_automaton()
        self.ids = {word.decode("latin-1"): rank for word, rank in ranks.items()}
        self.size = {rank: len(word) for word, rank in ranks.items()}
        self.longest = max(self.size.values(), default=0)
        self.prefix: dict[int, int | None] = {}
        self.left: dict[int, list[tuple[bytes, float]]] = {}
        self.right: dict[int, list[tuple[bytes, float]]] = {}
        self.fit: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.seen: dict[str, tuple[int, ...]] = {}

    def _merge(self, word: bytes, below: float) -> list[bytes]:
        """Plain merging with the entries ranked under ``below``."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """What stands at one end of a token while it is being merged, each with the rank of the merge that takes it in.

        Empty for an entry that merging never makes.
        """
        known = (self.left, self.right)[side]
        if token not in known:
            part, until, found = self.bytes_of[token], float("inf"), []
            while True:
                found.append((part, until))
                if len(part) == 1:
                    break
                until = self.ranks[part]
                halves = self._merge(part, until)
                if len(halves) != 2:
                    found = []
                    break
                part = halves[-side]
            known[token] = found
        return known[token]

    def _fits(self, a: int, b: int) -> bool:
        """Whether merging the bytes of both tokens leaves exactly these two."""
        key = a << 32 | b
        if key not in self.fit:
            ends, starts = self._edge(a, 1), self._edge(b, 0)
            # A pair across the border merges if its turn comes while both parts still stand there.
            self.fit[key] = bool(ends and starts) and not any(
                (rank := self.ranks.get(x + y)) is not None and rank < x_until and rank <= y_until
                for x, x_until in ends
                for y, y_until in starts
            )
        return self.fit[key]

    def _longest(self, letters: str, at: int) -> int:
        """The longest entry that starts at a position of a word."""
        n = self.trie.longest_prefix(letters[at : at + self.longest])
        while n and (token := self.ids.get(letters[at : at + n])) is None:
            n -= 1
        if not n:
            raise ValueError("the vocabulary lacks single bytes of this text")
        return token

    def _shorter(self, token: int) -> int | None:
        """The longest entry that is a proper prefix of another one."""
        if token not in self.prefix:
            word = self.bytes_of[token]
            self.prefix[token] = next((self.ranks[word[:n]] for n in range(len(word) - 1, 0, -1) if word[:n] in self.ranks), None)
        return self.prefix[token]

    def encode_word(self, word: bytes) -> list[int]:
        if (whole := self.ranks.get(word)) is not None:
            return [whole]
        letters, fit, size = word.decode("latin-1"), self.fit, self.size
        path = [token for _, (token, _) in self.trie.iter_long(letters)]
        for i, pair in enumerate(zip(path, path[1:])):
            key = pair[0] << 32 | pair[1]
            if not (fit[key] if key in fit else self._fits(*pair)):
                break
        else:
            return path
        # The first i + 1 entries fit, the next one doesn't: search on from there.
        token: int | None = path[i + 1]
        del path[i + 1 :]
        at, given_up = sum([size[x] for x in path]), set()
        while True:
            while token is not None:
                if at + size[token] not in given_up and (not path or self._fits(path[-1], token)):
                    break
                token = self._shorter(token)
            if token is None:
                given_up.add(at)
                token = path.pop()
                at -= size[token]
                token = self._shorter(token)
                continue
            path.append(token)
            at += size[token]
            if at == len(word):
                return path
            token = self._longest(letters, at)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit numbers."""
        return encode_by_chunks(text, self.words, self._chunk)

    def _chunk(self, text: str) -> bytes:
        ids: list[int] = []
        for word in WORDS(text):
            if (found := self.seen.get(word)) is None:
                if len(self.seen) > REMEMBERED:
                    self.seen.clear()
                found = self.seen[word] = tuple(self.encode_word(word.encode()))
            ids += found
        return struct.pack(f"<{len(ids)}I", *ids)


def encode_by_chunks(text: str, known: dict[str, bytes], encode: Callable[[str], bytes]) -> bytes:
    """Encode a text piece by piece, remembering pieces in ``known``.

    The split pattern always starts a new word at a space before a
    non-space, so the text may be cut there.  Cuts at other spaces would be wrong, and
    such pieces are put together again first.
    """
    pieces = text.split(" ")
    pieces[0] = " " + pieces[0]  # no other piece starts with a space, so this one can't be taken for them
    try:
        return b"".join([known[p] for p in pieces])
    except KeyError:
        pass
    if len(known) > REMEMBERED:
        known.clear()
    whole = pieces[:1]
    for piece in pieces[1:]:
        if piece and not piece[0].isspace():
            whole.append(piece)
        else:
            whole[-1] += " " + piece
    for piece in whole:
        if piece not in known:
            known[piece] = encode(piece[1:] if piece[0] == " " else " " + piece)
    return b"".join([known[p] for p in whole])


def rank_file(spark: SparkSession, folder: str | None = None) -> bytes:
    """The vocabulary, read on the driver so that executors need no copy of the file; its size doesn't depend on the data."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def entries(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}


@functools.lru_cache(1)
def byte_pairs(ranks: bytes) -> BytePairs:
    return BytePairs(entries(ranks))


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(x) // 4 for x in encoded])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace a text column by the list of its token ids, null and empty texts giving an empty list.

    Every row is encoded on its own, so repeated rows and null keys stay as they are.
    """

    def work(texts: list[str]) -> list[pa.Array]:
        pairs = byte_pairs(ranks)
        return [id_lists([pairs.encode(t) for t in texts])]

    return map_texts(df, text, work, f"{ids} array<int>")


def joined(lists: pa.ListArray, vocabulary: pa.BinaryArray) -> pa.BinaryArray:
    """For every list of ids, the bytes of its entries one after another."""
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)])
    entry = vocabulary.take(lists.flatten())
    if entry.null_count:
        raise ValueError("the vocabulary lacks an id of this list")
    # The entries already stand side by side in memory, so only the borders between lists are needed.
    _, borders, data = entry.buffers()
    borders = np.frombuffer(borders, np.int32)[entry.offset :][ends] if len(entry) else np.zeros(len(ends), np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(borders), data])


def decode(df: DataFrame, ranks: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that a list of token ids stands for; a null list gives no bytes."""
    df = df.drop(out)
    schema = df.select("*", F.lit(b"").alias(out)).schema
    at = df.columns.index(ids)

    def run(batches):
        bytes_of = {rank: word for word, rank in entries(ranks).items()}
        vocabulary = pa.array([bytes_of.get(i) for i in range(max(bytes_of) + 1)], pa.binary())
        for batch in batches:
            before = np.cumsum([0, *pc.fill_null(pc.list_value_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)])
            starts = np.unique(before[:-1] // STEP_BYTES, return_index=True)[1].tolist()
            for a, b in zip(starts, [*starts[1:], len(batch)]):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, joined(part.column(at), vocabulary)], names=schema.names)

    return df.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids again, and return a digest of each."""
    ranks = rank_file(spark)
    df = decode(encode(read_documents(spark, root).select("doc_id", "text"), ranks), ranks)
    return df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

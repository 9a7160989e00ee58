"""Removing passages of words that an earlier document has already.

A passage counts if ``WINDOW`` consecutive words of it also stand in a document with
a smaller key.  To find out which passages can repeat at all, every text is
recompressed.  In a round, each run of equal symbols gets a name of its own, and then
pairs of neighbours do, where the first symbol's name falls in one half of all names and
the second's in the other.  A name is a hash of what it stands for, so
all tasks agree on it without a common dictionary.  What a symbol
becomes depends on its neighbours only, so a repeated passage has the same
symbols inside, wherever it stands, and may differ near its ends alone.  Each window is represented by one
group of its inner symbols.  Only windows whose group occurs in several documents are then compared as a whole.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.corpus import read_documents, steps
from cadenza.llm.meeting import Parts, by_point, gathered, meet, mix, slice_hash, sums, to_parts

WINDOW = 13
#: Rounds of recompression, and neighbouring symbols that represent a window.
ROUNDS, GROUP = 1, 3
#: White space as the bytes methods see it.
WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Bytes of text that a task works on at a time.
BATCH_BYTES = 1 << 20
NAMED = np.dtype([("name", "<u8"), ("many", "u1")])
FIRST = np.dtype([("hash", "<u8"), ("key", "<i8")])
NO_KEY = (1 << 63) - 1


def representatives(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """A name for each window of the words, which depends on the words in it alone."""
    n = len(words) - window + 1
    low = np.arange(n)
    high = low + window
    symbols = words
    for turn in range(ROUNDS):
        # Runs: those at the ends of a window may go on outside.
        new = np.ones(len(symbols), bool)
        new[1:] = symbols[1:] != symbols[:-1]
        run = np.cumsum(new) - 1
        start = np.flatnonzero(new)
        length = np.diff(np.append(start, len(symbols)))
        symbols = symbols[start]
        symbols = np.where(length > 1, mix(symbols ^ mix(length.astype(np.uint64)), 2), symbols)
        low, high = run[np.minimum(low, len(run) - 1)] + 1, run[np.maximum(high - 1, 0)]
        # Pairs: a symbol at an end may belong to one outside.
        opens = (mix(symbols, 3 + turn) >> np.uint64(63)).astype(bool)
        inner = low < high
        low = np.where(inner & ~opens[np.minimum(low, len(symbols) - 1)], low + 1, low)
        high = np.where((low < high) & opens[np.maximum(high - 1, 0)], high - 1, high)
        second = np.zeros(len(symbols), bool)
        second[1:] = opens[:-1] & ~opens[1:]
        index = np.cumsum(~second) - 1
        first = np.flatnonzero(~second)
        paired = np.append(second[1:], False)[first]
        after = symbols[np.minimum(first + 1, len(symbols) - 1)]
        symbols = np.where(paired, mix(symbols[first] ^ mix(after, 4), 5), symbols[first])
        low, high = np.where(low < high, index[np.minimum(low, len(index) - 1)], 1), np.where(low < high, index[np.maximum(high - 1, 0)] + 1, 0)
    # The least group of neighbours within each window; the least symbol if there are too few.
    groups = symbols.copy()
    for k in range(1, GROUP):
        groups[:-k] = mix(groups[:-k] ^ mix(symbols[k:], 6), 7)
    found = np.where(high - low >= GROUP, _least(groups, low, high - GROUP + 1), _least(mix(symbols, 8), low, high))
    # Without any inner symbol, all but the ends of the window is one word over and over.
    return np.where(high > low, found, mix(words[window // 2 : window // 2 + n], 9))


def _least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least value in each range; any value for an empty one."""
    size = np.maximum(high - low, 1)
    level = np.frexp(size)[1] - 1
    out, table = np.zeros(len(low), np.uint64), values
    for k in range(int(level.max(initial=0)) + 1):
        at = np.flatnonzero(level == k)
        a = np.clip(low[at], 0, len(table) - 1)
        out[at] = np.minimum(table[a], table[np.clip(high[at] - (1 << k), 0, len(table) - 1)])
        if len(table) > 1 << k:
            table = np.minimum(table[: -(1 << k)], table[1 << k :])
    return out


class Batch:
    """Some documents of a part side by side, with the names of all their words."""

    def __init__(self, keys: list[int | None], texts: list[bytes], window: int):
        self.keys, self.texts = keys, texts
        self.owners = np.array([NO_KEY if k is None else k for k in keys])
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        white = WHITE[data]
        start = np.flatnonzero(~white & np.append(True, white[:-1]))
        end = np.flatnonzero(white & np.append(False, ~white[:-1]))
        self.names = slice_hash(sums(data.astype(np.uint64)), start, end)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.cuts = np.searchsorted(start, begins)
        owner = np.repeat(np.arange(len(texts)), np.diff(self.cuts))
        # Starts of the windows that don't reach into the next document.
        self.starts = np.flatnonzero(owner[: len(owner) - window + 1] == owner[window - 1 :]) if len(owner) >= window else np.zeros(0, int)
        self.owner = self.owners[owner[self.starts]]

    def hashes(self, window: int, starts: np.ndarray) -> np.ndarray:
        return slice_hash(sums(self.names), starts, starts + window)


def _batches(table: pa.Table, window: int):
    keys, texts = table["key"].to_pylist(), [t.encode() for t in table["text"].to_pylist()]
    for a, b in steps(texts, BATCH_BYTES):
        yield Batch(keys[a:b], texts[a:b], window)


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, least: int | None = None) -> DataFrame:
    """Return ``key, n_words, n_removed, kept`` for every row; ``kept`` holds the other words, joined by single spaces.

    ``window`` is at least 1.  Rows with the same key count as one document, and a null key as the last of all.  A
    null text has no words.  Windows are compared by 64-bit hashes.  ``least`` lowers the number of parts for a small table.
    """
    return _remove(df, key, text, window, "kept string", bytes.decode, least)


def _remove(df: DataFrame, key: str, text: str, window: int, field: str, shown, least: int | None = None) -> DataFrame:
    parts = Parts(df, key, text, least=least)
    points = parts.count * 2

    def name(docs: pa.Table):
        # Each document counts once for a name, so a name that comes twice is in several.
        found, owners = [], []
        for batch in _batches(docs, window):
            if len(batch.starts):
                names = representatives(batch.names, window)[batch.starts]
                new = np.append(True, (names[1:] != names[:-1]) | (batch.owner[1:] != batch.owner[:-1]))
                found.append(names[new])
                owners.append(batch.owner[new])
        if not found:
            return []
        names, owners = np.concatenate(found), np.concatenate(owners)
        order = np.argsort(names)
        names, owners = names[order], owners[order]
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        rows = np.zeros(len(first), NAMED)
        rows["name"] = names[first]
        rows["many"] = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)
        return by_point(rows, "name", points)

    def share(origin: list[int], data: list[bytes]):
        rows, origins = gathered(origin, data, NAMED)
        _, which, count = np.unique(rows["name"], return_inverse=True, return_counts=True)
        many = (count > 1) | (np.bincount(which, rows["many"]) > 0)
        return to_parts(origins[many[which]], rows["name"][many[which]])

    def windows(docs: pa.Table, answers: list[bytes]):
        shared = np.sort(np.frombuffer(b"".join(answers), "<u8"))
        hashes, owners = [], []
        for batch in _batches(docs, window):
            if len(batch.starts) and len(shared):
                names = representatives(batch.names, window)[batch.starts]
                at = np.minimum(np.searchsorted(shared, names), len(shared) - 1)
                hit = shared[at] == names
                hashes.append(batch.hashes(window, batch.starts[hit]))
                owners.append(batch.owner[hit])
        if not hashes:
            return []
        rows = np.zeros(sum(map(len, hashes)), FIRST)
        rows["hash"], rows["key"] = np.concatenate(hashes), np.concatenate(owners)
        rows = rows[np.lexsort((rows["key"], rows["hash"]))]
        return by_point(rows[np.append(True, rows["hash"][1:] != rows["hash"][:-1])], "hash", points)

    def first(origin: list[int], data: list[bytes]):
        rows, origins = gathered(origin, data, FIRST)
        order = np.lexsort((rows["key"], rows["hash"]))
        rows, origins = rows[order], origins[order]
        new = np.append(True, rows["hash"][1:] != rows["hash"][:-1])
        least = rows["key"][np.flatnonzero(new)][np.cumsum(new) - 1]
        out = rows.copy()
        out["key"] = least
        return to_parts(origins, out)

    def finish(docs: pa.Table, answers: list[bytes]) -> pa.Table:
        known = np.frombuffer(b"".join(answers), FIRST)
        known = known[np.argsort(known["hash"])]
        out = []
        for batch in _batches(docs, window):
            edges = np.zeros(len(batch.names) + 1, np.int64)
            if len(known) and len(batch.starts):
                hashes = batch.hashes(window, batch.starts)
                at = np.minimum(np.searchsorted(known["hash"], hashes), len(known) - 1)
                starts = batch.starts[(known["hash"][at] == hashes) & (known["key"][at] < batch.owner)]
                edges[starts] += 1
                edges[starts + window] -= 1
            kept = np.cumsum(edges[:-1]) == 0
            for key_, text_, a, b in zip(batch.keys, batch.texts, batch.cuts, batch.cuts[1:]):
                words, stays = text_.split(), kept[a:b]
                if not stays.all():
                    words = list(compress(words, stays.tolist()))
                out.append((key_, int(b - a), int(b - a) - len(words), shown(b" ".join(words))))
        columns = list(zip(*out)) or [[]] * 4
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.string())], names=["key", "n_words", "n_removed", field.split()[0]])

    shared = meet(parts.send(name), share)
    earliest = meet(parts.send(windows, shared), first)
    return parts.finish(finish, earliest, f"key bigint, n_words bigint, n_removed bigint, {field}").withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document, and a digest of the rest."""
    return _remove(
        read_documents(spark, root), "doc_id", "text", WINDOW, "kept_sha256 string", lambda text: hashlib.sha256(text).hexdigest()
    )

"""Removing long byte strings that stand more than once in a corpus, by sorting suffixes.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere else.
Sorting every suffix of a large corpus would mean moving most of it many times
over.  So each string is first represented by the least hash of the short strings
within it, which is the same wherever it stands.  Consecutive strings mostly share
theirs and form a stretch, and only stretches whose representative occurs again
are brought together.

There, the suffixes are sorted deep and shallow.  A multikey quicksort, taking eight bytes
as one character, orders them by their first ``SHALLOW`` bytes.  Suffixes that are still equal have a long common
prefix, and a blind trie orders those: each is compared with the first one of
its group, and it branches off where the first difference is, so the bytes in
between are looked at only once.  Whatever reaches ``LENGTH`` equal bytes is repeated.

If a representative has very many different surroundings, all of these would
meet in one task.  Its strings are then hashed as a whole and meet by that hash instead.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import repeated_words
from cadenza.llm.corpus import read_documents
from cadenza.llm.meeting import Parts, by_point, gathered, meet, slice_hash, sums, to_parts
from cadenza.sources.tables import fresh_root

LENGTH = 200
#: Words in a row that tell passages apart when one copy is to stay.
WINDOW = 13
#: Bytes of the short strings whose hashes represent a longer one.
GRAM = 64
SHALLOW = 24
#: Different stretches with the same representative up to which they are sorted together.
MOST_SORTED = 2000
#: Bytes that a task hashes at a time.
BLOCK = 1 << 21

NAMED = np.dtype([("name", "<u8"), ("stretches", "<u4"), ("many", "u1")])
CHOSEN = np.dtype([("name", "<u8"), ("crowded", "u1")])
FOUND = np.dtype([("hash", "<u8"), ("from", "<u4"), ("to", "<u4")])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Representative, first and last start (exclusive), and hash of the content of each stretch of strings in a text."""
    names, starts, ends, hashes = [], [], [], []
    for a in range(0, len(data) - length + 1, BLOCK):
        block = data[a : a + BLOCK + length - 1].astype(np.uint64)
        totals = sums(block)
        at = np.arange(len(block) - gram + 1)
        least = _sliding_min(slice_hash(totals, at, at + gram), length - gram + 1)
        start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        end = np.append(start[1:], len(least))
        names.append(least[start])
        starts.append(start + a)
        ends.append(end + a)
        hashes.append(slice_hash(totals, start, end + length - 1))
    return tuple(map(np.concatenate, (names, starts, ends, hashes)))


def repeated_suffixes(data: np.ndarray, suffixes: np.ndarray, length: int = LENGTH, shallow: int = SHALLOW) -> np.ndarray:
    """For each suffix of ``data``, whether another one given has the same first ``length`` bytes.

    Every suffix has at least that many bytes.
    """
    shallow = min(shallow, length) // 8 * 8
    words = np.lib.stride_tricks.sliding_window_view(data, 8) if len(data) >= 8 else np.zeros((0, 8), np.uint8)
    repeated = np.zeros(len(suffixes), bool)
    members, group = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64)

    def regroup(members, *keys):
        """Put suffixes with equal keys next to each other and drop those without an equal."""
        order = np.lexsort(keys[::-1])
        keys = [k[order] for k in keys]
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
        stays = ~(new[:-1] & new[1:])
        return members[order][stays], (np.cumsum(new[:-1]) - 1)[stays]

    for depth in range(0, shallow, 8):  # multikey quicksort
        if len(members):
            key = np.ascontiguousarray(words[suffixes[members] + depth]).view(">u8").ravel().astype(np.uint64)
            members, group = regroup(members, group, key)
    while len(members):  # blind tries
        first = np.append(True, group[1:] != group[:-1])
        leader = members[np.flatnonzero(first)[np.cumsum(first) - 1]]
        split, letter = np.full(len(members), length), np.zeros(len(members), np.uint8)
        left = np.flatnonzero(~first)
        for depth in range(shallow, length, 8):
            size = min(8, length - depth)
            mine, other = suffixes[members[left]] + depth, suffixes[leader[left]] + depth
            at = np.arange(size)
            differ = data[mine[:, None] + at] != data[other[:, None] + at]
            off = differ.any(axis=1)
            if off.any():
                where = differ[off].argmax(axis=1)
                split[left[off]] = depth + where
                letter[left[off]] = data[mine[off] + where]
                left = left[~off]
        repeated[members[left]] = True
        repeated[leader[left]] = True
        branch = np.ones(len(members), bool)
        branch[left] = False
        branch &= ~first
        if not branch.any():
            break
        members, group = regroup(members[branch], group[branch], split[branch], letter[branch])
    return repeated


def occurrences(data: np.ndarray, length: int, gram: int) -> np.ndarray:
    """The representatives of a text's strings, each as often as the short string with that hash stands there."""
    found, width = [], length - gram + 1
    for a in range(0, len(data) - length + 1, BLOCK):
        totals = sums(data[a : a + BLOCK + length - 1].astype(np.uint64))
        at = np.arange(len(totals) - gram)
        hashes = slice_hash(totals, at, at + gram)
        least = _sliding_min(hashes, width)
        # A short string represents some string if it equals the greatest of the least hashes around it.
        edge = np.full(width - 1, ~np.uint64(0))
        found.append(hashes[hashes == ~_sliding_min(np.concatenate([edge, ~least, edge]), width)])
    return np.concatenate(found)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _texts(table: pa.Table):
    for i in range(len(table)):
        yield np.frombuffer(table["text"][i].as_buffer() or b"", np.uint8)


def removed_spans(df: DataFrame, work, schema: str, key: str = "doc_id", text: str = "text", length: int = LENGTH, more: tuple[str, ...] = ()) -> DataFrame:
    """Rows that ``work`` makes from the key, the bytes and a mask of the removed bytes of each text.

    Matches never cross texts, and strings are judged on the input.  Repeated rows are texts of their own.  A null text
    is empty.  ``length`` is at least 16.  The columns in ``more`` are added as they are.
    """
    gram = max(8, length * GRAM // LENGTH)
    parts = Parts(df, key, text, *more)
    points = parts.count * 2

    def all_stretches(docs: pa.Table):
        """Stretches of all texts of a part, with the number of the text."""
        texts = list(_texts(docs))
        found = [(*stretches(t, length, gram), i) for i, t in enumerate(texts) if len(t) >= length]
        if not found:
            return texts, *(np.zeros(0, k) for k in (np.uint64, np.int64, np.int64, np.uint64, np.int64))
        columns = [np.concatenate([f[k] for f in found]) for k in range(4)]
        return texts, *columns, np.repeat([f[4] for f in found], [len(f[0]) for f in found])

    def name(docs: pa.Table):
        texts, names, _, _, hashes, _ = all_stretches(docs)
        order = np.lexsort((hashes, names))
        names, hashes = names[order], hashes[order]
        new = np.append(True, names[1:] != names[:-1])[: len(names)]
        differs = new | np.append(True, hashes[1:] != hashes[:-1])[: len(names)]
        which = np.cumsum(new) - 1
        rows = np.zeros(int(new.sum()), NAMED)
        rows["name"], rows["stretches"] = names[new], np.bincount(which, differs)
        if len(rows):
            found, count = np.unique(np.concatenate([occurrences(t, length, gram) for t in texts if len(t) >= length]), return_counts=True)
            rows["many"] = count[np.searchsorted(found, rows["name"])] > 1
        return by_point(rows, "name", points)

    def choose(origin: list[int], data: list[bytes]):
        rows, origins = gathered(origin, data, NAMED)
        _, which, count = np.unique(rows["name"], return_inverse=True, return_counts=True)
        many = ((count > 1) | (np.bincount(which, rows["many"]) > 0))[which]
        out = np.zeros(len(rows), CHOSEN)
        out["name"], out["crowded"] = rows["name"], (np.bincount(which, rows["stretches"]) > MOST_SORTED)[which]
        return to_parts(origins[many], out[many])

    def known(answers: list[bytes], kind: np.dtype, field: str) -> np.ndarray:
        rows = np.frombuffer(b"".join(answers), kind)
        return rows[np.argsort(rows[field], kind="stable")]

    def chosen(answers, names):
        """Whether each stretch was chosen, and whether it is crowded there."""
        rows = known(answers, CHOSEN, "name")
        if not len(rows):
            return np.zeros(len(names), bool), np.zeros(len(names), bool)
        at = np.minimum(np.searchsorted(rows["name"], names), len(rows) - 1)
        hit = rows["name"][at] == names
        return hit, hit & (rows["crowded"][at] > 0)

    def whole(text: np.ndarray, start: int, end: int) -> np.ndarray:
        """Hashes of the strings that start in a stretch."""
        at = np.arange(end - start)
        return slice_hash(sums(text[start : end + length - 1].astype(np.uint64)), at, at + length)

    def contents(docs: pa.Table, answers: list[bytes]):
        texts, names, start, end, hashes, owner = all_stretches(docs)
        hit, crowded = chosen(answers, names)
        # Equal stretches go once, with a mark if there are several.
        at = np.flatnonzero(hit & ~crowded)
        _, first, count = np.unique(hashes[at], return_index=True, return_counts=True)
        at = at[first]
        point = (names[at] >> np.uint64(20)) % np.uint64(points)
        order = np.argsort(point, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(point[order])) + 1) if len(order) else []:
            pieces = [texts[owner[i]][start[i] : end[i] + length - 1] for i in at[group]]
            head = np.array([len(group), *map(len, pieces)], "<u4").tobytes() + hashes[at[group]].tobytes() + (count[group] > 1).tobytes()
            yield int(point[group[0]]), b"S" + zstandard.compress(head + b"".join(p.tobytes() for p in pieces), 1)
        if crowded.any():
            all_hashes = np.concatenate([whole(texts[owner[i]], start[i], end[i]) for i in np.flatnonzero(crowded)])
            found, count = np.unique(all_hashes, return_counts=True)
            rows = np.zeros(len(found), np.dtype([("hash", "<u8"), ("many", "u1")]))
            rows["hash"], rows["many"] = found, count > 1
            for p, message in by_point(rows, "hash", points):
                yield p, b"H" + message

    def sort(origin: list[int], data: list[bytes]):
        holders: dict[int, list[int]] = {}
        texts: dict[int, bytes] = {}
        several = set()
        for part, message in zip(origin, data):
            if message[:1] == b"S":
                body = zstandard.decompress(message[1:])
                n = int.from_bytes(body[:4], "little")
                sizes = np.frombuffer(body, "<u4", n, 4).tolist()
                hashes = np.frombuffer(body, "<u8", n, 4 + 4 * n).tolist()
                marks, at = body[4 + 12 * n : 4 + 13 * n], 4 + 13 * n
                for size, h, mark in zip(sizes, hashes, marks):
                    if h in texts:
                        several.add(h)
                    else:
                        texts[h], holders[h] = body[at : at + size], []
                    holders[h].append(part)
                    if mark:
                        several.add(h)
                    at += size
        if texts:
            sizes = np.array([len(t) for t in texts.values()])
            ends = np.cumsum(sizes)
            starts = sizes - length + 1
            offset = np.repeat(ends - sizes - np.cumsum(starts) + starts, starts)
            flags = repeated_suffixes(np.frombuffer(b"".join(texts.values()), np.uint8), np.arange(len(offset)) + offset, length)
            parts_out, rows = [], []
            for (h, places), b, n in zip(holders.items(), np.cumsum(starts).tolist(), starts.tolist()):
                found = [(0, n)] if h in several else list(zip(*(x.tolist() for x in _runs(flags[b - n : b]))))
                for part in places:
                    parts_out += [part] * len(found)
                    rows += [(h, x, y) for x, y in found]
            for part, message in to_parts(np.array(parts_out, np.int32), np.array(rows, FOUND)):
                yield part, b"S" + message
        crowded = [(p, m[1:]) for p, m in zip(origin, data) if m[:1] == b"H"]
        if crowded:
            rows, origins = gathered(*map(list, zip(*crowded)), np.dtype([("hash", "<u8"), ("many", "u1")]))
            _, which, count = np.unique(rows["hash"], return_inverse=True, return_counts=True)
            many = ((count > 1) | (np.bincount(which, rows["many"]) > 0))[which]
            for part, message in to_parts(origins[many], rows["hash"][many]):
                yield part, b"H" + message

    def finish(docs: pa.Table, answers: list[bytes]) -> pa.Table:
        spans = known([a[1:] for a in answers if a[:1] == b"S"], FOUND, "hash")
        strings = np.sort(np.frombuffer(b"".join(a[1:] for a in answers if a[:1] == b"H"), "<u8"))
        out = []
        for owner, text in zip(docs["key"].to_pylist(), _texts(docs)):
            edges = np.zeros(len(text) + 1, np.int64)
            if len(text) >= length and len(spans) + len(strings):
                _, start, end, hashes = stretches(text, length, gram)
                low, high = np.searchsorted(spans["hash"], hashes), np.searchsorted(spans["hash"], hashes, "right")
                which = np.repeat(np.arange(len(start)), high - low)
                row = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - high, high - low)
                np.add.at(edges, start[which] + spans["from"][row], 1)
                np.subtract.at(edges, start[which] + spans["to"][row] + length - 1, 1)
                if len(strings):
                    for a in range(0, len(text) - length + 1, BLOCK):
                        found = whole(text, a, min(a + BLOCK, len(text) - length + 1))
                        hit = np.flatnonzero(strings[np.minimum(np.searchsorted(strings, found), len(strings) - 1)] == found) + a
                        np.add.at(edges, hit, 1)
                        np.subtract.at(edges, hit + length, 1)
            out.append((owner, *work(text, np.cumsum(edges[:-1]) > 0)))
        table = pa.Table.from_pylist([dict(zip(arrow.names, row)) for row in out], schema=arrow)
        for i in range(len(more)):
            table = table.append_column(f"more{i}", docs[f"more{i}"])
        return table

    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in f"key bigint, {schema}".split(", ")])
    picked = meet(parts.send(name), choose)
    found = meet(parts.send(contents, picked), sort)
    added = "".join(f", more{i} {df.schema[c].dataType.simpleString()}" for i, c in enumerate(more))
    rows = parts.finish(finish, found, f"key bigint, {schema}{added}")
    return rows.withColumnsRenamed({"key": key} | {f"more{i}": c for i, c in enumerate(more)})


def _whole_characters(data: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """A character goes if any of its bytes does."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(first):
        return removed
    return np.repeat(np.logical_or.reduceat(removed, first), np.diff(np.append(first, len(data))))


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The same rows with repeated strings taken out of their texts.

    A character goes if any of its bytes does.  A text that is repeated as a whole becomes empty, as does a null one.
    """
    more = tuple(c for c in df.columns if c not in (key, text))

    def rest(data: np.ndarray, removed: np.ndarray):
        return (data[~_whole_characters(data, removed)].tobytes().decode(),)

    return removed_spans(df, rest, "text string", key, text, length, more).withColumnRenamed("text", text).select(df.columns)


def keep_one_copy(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The same rows with repeated strings taken out of all texts but one.

    The removed passages are compared with each other by ``WINDOW`` consecutive words, and words that no earlier passage
    has in such a row return to their place.  Passages with fewer words return unless an earlier one is equal.  So the first copy of everything
    stays, and others leave a few words at most where passages overlap.  Null texts become empty.
    """
    spark = df.sparkSession
    out = fresh_root(spark, "repeated-strings")
    more = tuple(c for c in df.columns if c not in (key, text))

    def cut(data: np.ndarray, removed: np.ndarray):
        """What stays and what goes, in turns."""
        removed = _whole_characters(data, removed)
        edges = [0, *np.concatenate(list(zip(*_runs(removed)))).tolist(), len(data)] if removed.any() else [0, len(data)]
        return (json.dumps([data[a:b].tobytes().decode() for a, b in zip(edges, edges[1:])]),)

    pieces = removed_spans(df, cut, "__pieces string", key, text, length, more)
    pieces = pieces.withColumn("__row", F.monotonically_increasing_id())
    pieces.write.parquet(f"{out}/pieces")
    pieces = spark.read.parquet(f"{out}/pieces").withColumn("__pieces", F.from_json("__pieces", "array<string>"))
    passages = pieces.where(F.size("__pieces") > 1).select("__row", F.posexplode("__pieces").alias("at", "passage")).where("at % 2 = 1")
    passages.withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{out}/passages")
    passages = spark.read.parquet(f"{out}/passages")
    new = repeated_words.remove_repeats(passages, "number", "passage", WINDOW, least=1)
    equal = passages.groupBy(F.xxhash64("passage").alias("h"), "passage").agg(F.min("number").alias("number")).select("number", F.lit(True).alias("first"))
    back = F.when((F.col("n_words") < WINDOW) & F.col("first").isNull(), "").when(F.col("n_removed") == 0, F.col("passage")).otherwise(F.col("kept"))
    back = passages.join(new, "number").join(equal, "number", "left").groupBy("__row").agg(
        F.map_from_entries(F.collect_list(F.struct("at", back.alias("text")))).alias("__back"))
    put_back = F.array_join(F.transform("__pieces", lambda x, i: F.when(i % 2 == 0, x).otherwise(F.col("__back")[i])), "")
    whole = pieces.where(F.size("__pieces") == 1).withColumn(text, F.col("__pieces")[0])
    mended = pieces.where(F.size("__pieces") > 1).join(back, "__row").withColumn(text, put_back)
    return whole.select(df.columns).unionByName(mended.select(df.columns))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from each document, in how many runs, and a digest of the rest."""

    def digest(text: np.ndarray, removed: np.ndarray):
        return len(text), int(removed.sum()), len(_runs(removed)[0]), hashlib.sha256(text[~removed].tobytes()).hexdigest()

    return removed_spans(read_documents(spark, root), digest, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")

"""Fill-in-the-middle training texts, cut from texts stored in seekable compressed frames.

A text is kept as a list of frames.  Each frame is Zstandard data that can be
read without the others and holds a bounded number of code points; next to it
stands how many code points the text has up to its end.  A cut therefore needs only the frame that it falls
into: this one is read and split, all others are passed on as they are.  The
transformed text is again a list of frames, so it can be cut, searched and hashed the same
way, one frame at a time, however long it is.

Forms of a transformed text, with prefix, middle and suffix as cut:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text itself
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.corpus import STEP_BYTES, read_documents

#: Code points in a frame.
FRAME = 1 << 14
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: Percentage of texts that are transformed, and of these the percentage with the suffix first.
TRANSFORMED, SUFFIX_FIRST = 90, 20
FRAMES = "array<struct<end: bigint, data: binary>>"

#: One frame: the code points up to its end, and its compressed text.
Frame = tuple[int, bytes]

_pack = zstandard.ZstdCompressor(level=1).compress
_unpack = zstandard.ZstdDecompressor().decompress


def _read(frame: Frame) -> str:
    return _unpack(frame[1]).decode()


def frames(text: str, size: int = FRAME) -> list[Frame]:
    """Cut a text into frames; an empty one has none."""
    return [(min(i + size, len(text)), _pack(text[i : i + size].encode())) for i in range(0, len(text), size)]


def part(stored: list[Frame], start: int, end: int) -> list[Frame]:
    """The frames of the code points from ``start`` to ``end``; only those with a cut in them are read."""
    found: list[Frame] = []
    at = bisect_right(stored, start, key=lambda f: f[0])
    begin = stored[at - 1][0] if at else 0
    while begin < end:
        stop, data = stored[at]
        if begin < start or stop > end:
            data = _pack(_read(stored[at])[max(start - begin, 0) : end - begin].encode())
        found.append((min(stop, end) - start, data))
        begin, at = stop, at + 1
    return found


def joined(*parts: list[Frame]) -> list[Frame]:
    """One text from several, without reading them."""
    found: list[Frame] = []
    for some in parts:
        before = found[-1][0] if found else 0
        found += [(before + end, data) for end, data in some]
    return found


def arranged(stored: list[Frame], form: str, first: int | None, second: int | None) -> list[Frame]:
    """The transformed text; the middle lies between the two cuts."""
    if form == "plain":
        return stored
    prefix, middle = part(stored, 0, first), part(stored, first, second)
    suffix = part(stored, second, stored[-1][0])
    p, s, m = map(frames, MARKS)
    return joined(p, prefix, s, suffix, m, middle) if form == "psm" else joined(s, suffix, p, prefix, m, middle)


def restored(output: list[Frame], form: str) -> list[Frame]:
    """The text that a transformed one was made from.

    The marks are searched for frame by frame, so nothing but the output and its form has to be known.
    """
    if form == "plain":
        return output
    places, tail, begin = {}, "", 0
    for frame in output:
        text = tail + _read(frame)
        places |= {mark: begin - len(tail) + at for mark in MARKS if (at := text.find(mark)) >= 0}
        tail, begin = text[1 - len(PREFIX) :], frame[0]
    ends = sorted([*places.values(), output[-1][0]])

    def after(mark: str) -> list[Frame]:
        return part(output, places[mark] + len(mark), ends[ends.index(places[mark]) + 1])

    return joined(after(PREFIX), after(MIDDLE), after(SUFFIX))


def digest(stored: list[Frame]) -> str:
    """SHA-256 of the text in UTF-8, as hexadecimal digits."""
    found = hashlib.sha256()
    for _, data in stored:
        found.update(_unpack(data))
    return found.hexdigest()


def _map(df: DataFrame, used: list[str], dropped: list[str], added: str, work: Callable[..., tuple]) -> DataFrame:
    """Add columns that ``work`` makes from the values of ``used`` in a row; those in ``dropped`` go."""
    new = T._parse_datatype_string(added)
    kept = [f for f in df.schema.fields if f.name not in {*dropped, *new.names}]
    df = df.select(*(df[f.name] for f in kept), *(df[c].alias(f"__in{i}") for i, c in enumerate(used)))
    types = pa.schema([pa.field(f.name, _arrow(f.dataType)) for f in new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = [batch.column(len(kept) + i) for i in range(len(used))]
            start, size, rows = 0, 0, []
            for i in range(batch.num_rows):
                rows.append(work(*(_value(c[i]) for c in inputs)))
                size += sum(_bytes(x) for x in rows[-1])
                if size > STEP_BYTES or i == batch.num_rows - 1:
                    rest = [batch.column(k).slice(start, len(rows)) for k in range(len(kept))]
                    made = [pa.array(x, t.type) for x, t in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays(rest + made, names=[f.name for f in kept] + new.names)
                    start, size, rows = i + 1, 0, []

    return df.mapInArrow(run, T.StructType(kept + new.fields))


def _arrow(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(pa.struct([("end", pa.int64()), ("data", pa.binary())]))
    return pa.string()


def _value(x: pa.Scalar):
    value = x.as_py()
    return [(f["end"], f["data"]) for f in value] if isinstance(value, list) else value


def _bytes(x) -> int:
    return sum(len(data) for _, data in x) if isinstance(x, list) else 0


def store(df: DataFrame, text: str = "text", out: str = "frames", size: int = FRAME) -> DataFrame:
    """Replace a text column by its frames; a null text counts as empty."""
    return _map(df, [text], [text], f"{out} {FRAMES}", lambda t: (frames(t or "", size),))


def choose(key: str | Column, text: str | Column, salt: str = "1") -> list[Column]:
    """``n, form, first_cut, second_cut`` for a text: its code points, its form and where to cut it.

    They follow from the SHA-256 of the salt and the key, so a text keeps its cuts in every run.  All
    places are equally likely, ends included.  Texts that are empty or contain a mark stay plain.  A null key counts as empty.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    key = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit(""))
    name = F.sha2(F.concat(F.lit(f"{salt}:"), key), 256)
    h = [F.conv(F.substring(name, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    n = F.length(text).cast("long")
    plain = (n == 0) | (h[2] % 100 >= TRANSFORMED)
    for mark in MARKS:
        plain = plain | F.contains(text, F.lit(mark))
    cuts = [h[0] % (n + 1), h[1] % (n + 1)]
    return [
        n.alias("n"),
        F.when(plain, "plain").when(h[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm").alias("form"),
        F.when(~plain, F.least(*cuts)).alias("first_cut"),
        F.when(~plain, F.greatest(*cuts)).alias("second_cut"),
    ]


def arrange(df: DataFrame, stored: str = "frames", out: str = "output") -> DataFrame:
    """Replace stored texts by the transformed ones, by the columns that ``choose`` makes."""
    return _map(df, [stored, "form", "first_cut", "second_cut"], [stored], f"{out} {FRAMES}", lambda *x: (arranged(*x),))


def read(df: DataFrame, stored: str = "output", out: str = "text") -> DataFrame:
    """Replace frames by the text they hold."""
    return _map(df, [stored], [stored], f"{out} string", lambda x: ("".join(map(_read, x)),))


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", salt: str = "1") -> DataFrame:
    """Transform every text of a table; the column ``text`` is replaced by ``output``, its frames.

    Adds ``n, form, first_cut, second_cut`` (see ``choose``) and keeps all other columns, except those of these names.  Repeated
    rows get equal results.
    """
    chosen = choose(key, text, salt)
    names = {"n", "form", "first_cut", "second_cut"} - {text}
    kept = [df[c] for c in df.columns if c not in names]
    return arrange(store(df.select(*kept, *chosen), text))


def transformed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form and digests of every document's transformed text, and of the text rebuilt from it."""
    found = fill_in_middle(read_documents(spark, root).select("doc_id", "text"))
    found = _map(
        found, ["output", "form"], ["output"], "output_sha256 string, restored_sha256 string",
        lambda output, form: (digest(output), digest(restored(output, form))),
    )
    return found.select(
        "doc_id",
        "n",
        "form",
        F.col("first_cut").alias("prefix_chars"),
        (F.col("second_cut") - F.col("first_cut")).alias("middle_chars"),
        "output_sha256",
        "restored_sha256",
    )

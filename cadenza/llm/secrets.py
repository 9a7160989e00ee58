"""Finding credentials in texts, also under layers of encoding.

A text is the first layer.  Every layer is scanned for credentials and decoded into further
ones, until nothing is left to decode.  URL escapes, and character escapes and references,
are replaced with the text around them left in place, as a keyword may be plain and its value
encoded.  Stretches of base64, also wrapped over lines, become layers of their own, as does
compressed data within them.  A layer remembers which part of the original text each of its
characters came from, so a credential found at any depth is reported by its place there.
A layer that was already seen at the same place is not decoded
again, which ends data that unpacks to itself.

Compressed data is unpacked to its end, but only a block of its text is held at a time, however large it gets.
"""

from __future__ import annotations

import base64
import codecs
import itertools
import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.corpus import map_texts, read_documents

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6

#: An escaped percent sign may begin the next escape; all levels of that are undone at once.
URL = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
URL_BYTE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
ESCAPED = re.compile(r"\\(?:u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|x[0-9A-Fa-f]{2})|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
DIGITS = "[A-Za-z0-9+/_-]"
LEAST_DIGITS = 16
BASE64 = re.compile(rf"{DIGITS}{{{LEAST_DIGITS},}}")
#: Printable text within other data, with one or two bytes a character.
STRETCH = re.compile(rb"[\t\r\n\x20-\x7e]{12,}|(?:[\t\r\n\x20-\x7e]\0){12,}|(?:\0[\t\r\n\x20-\x7e]){12,}")
#: A line end, plain or written as an escape, with the indentation around it.
LINE_END = r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*"
LINES = re.compile(rf"(?<!{DIGITS}){DIGITS}++(?:{LINE_END}{DIGITS}++)+")
LINE = re.compile(rf"({DIGITS}++)(?:{LINE_END}|\Z)")
#: Characters of unpacked text that are looked at together, and how many of them the next ones begin with.
BLOCK, OVERLAP = 1 << 20, 1 << 16
#: Bytes of compressed data to unpack at a time; they can hold 30,000 times as much.
PACKED_STEP = 1 << 10

#: Where each character of a decoded text came from: starts and ends.
Places = tuple[np.ndarray, np.ndarray]
Lines = list[tuple[int, int]]


def scan(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, end and kind of credentials that stand in a text as they are; matches of a kind don't overlap."""
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= LEAST_VALUE:
                yield m.start(), m.end(), 0
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            yield m.start(), m.end(), 1
    for m in HEX.finditer(text):
        yield m.start(), m.end(), 2


def _replace(text: str, pattern: re.Pattern, decode: Callable[[str], tuple[str, list[int]]]) -> tuple[str, Places]:
    """Decode the matches of a pattern and keep what is between them; ``decode`` also tells how long each character was."""
    out, sizes, at, one = [], array("i"), 0, array("i", [1])
    for m in pattern.finditer(text):
        decoded, lengths = decode(m[0])
        out += text[at : m.start()], decoded
        sizes += one * (m.start() - at)
        sizes.extend(lengths)
        at = m.end()
    out.append(text[at:])
    sizes += one * (len(text) - at)
    ends = np.cumsum(sizes, dtype=np.int64)
    return "".join(out), (ends - np.asarray(sizes), ends)


def _from_url(run: str) -> tuple[str, list[int]]:
    found = [(int(m[1], 16), len(m[0])) for m in URL_BYTE.finditer(run)]
    text, sizes, at = bytes(byte for byte, _ in found).decode("utf-8", "surrogateescape"), [], 0
    for c in text:
        end = at + len(c.encode("utf-8", "surrogateescape"))
        sizes.append(sum(n for _, n in found[at:end]))
        at = end
    return re.sub("[\udc80-\udcff]", "�", text), sizes


def _from_escape(escape: str) -> tuple[str, list[int]]:
    digits = escape.strip("\\&#;uUxX")
    code = int(digits, 10 if escape[0] == "&" and escape[2] not in "xX" else 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�", [len(escape)]


def _unpacker(data: bytes):
    """What unpacks data that begins like this, or None if it is not gzip, zlib or Zstandard data."""
    if data[:4] == b"\x28\xb5\x2f\xfd" or data[1:4] == b"\x2a\x4d\x18" and data[0] >> 4 == 5:
        return zstandard.ZstdDecompressor().decompressobj()
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0:
        return zlib.decompressobj(47)
    return None


def _members(source: Iterable[bytes]) -> Iterator[bytes]:
    """What is in compressed data, through all of its members and frames, up to anything else."""
    unpacker, rest = None, b""
    for data in source:
        for i in range(0, len(data), PACKED_STEP):
            rest += data[i : i + PACKED_STEP]
            while rest:
                if not unpacker:
                    rest = rest.lstrip(b"\0")  # members may be padded
                    if len(rest) < 4:
                        break
                    if not (unpacker := _unpacker(rest)):
                        return
                try:
                    out = unpacker.decompress(rest)
                except (zlib.error, zstandard.ZstdError):
                    return
                if out:
                    yield out
                rest, unpacker = (unpacker.unused_data, None) if unpacker.eof else (b"", unpacker)


def _unpack(data: bytes) -> Iterator[bytes] | None:
    """Compressed data as it was, also if it was compressed several times, or None for anything else."""
    source, packed, seen = iter([data]), False, set()
    while True:
        source, tried = itertools.tee(source)
        inner = _members(tried)
        if (first := next(inner, None)) is None or first in seen:
            return source if packed else None
        seen.add(first)
        source, packed = itertools.chain([first], inner), True


def _bytes(digits: str) -> bytes:
    digits = digits.replace("-", "+").replace("_", "/")
    digits = digits[: len(digits) - (len(digits) % 4 == 1)]
    return base64.b64decode(digits + "=" * (-len(digits) % 4))


def _text(data: bytes) -> str | None:
    """Printable text, or None for anything else; its first and last character may be cut off."""
    cut = next((i for i, byte in enumerate(data[:3]) if byte & 0xC0 != 0x80), 3)
    try:
        text = codecs.getincrementaldecoder("utf-8")().decode(data[cut:])
    except UnicodeDecodeError:
        return None
    return text if re.sub("[\t\r\n]", "", text).isprintable() else None


def _go_on(text: str) -> int:
    """Where the block after this one begins, so that base64 running on beyond the end can be decoded."""
    at, back = max(len(text) - OVERLAP, 0), text[::-1]
    # Digits and line ends that reach the end of the block, found backwards; the last line end may be cut off.
    tail = len(text) - re.match(r"[A-Za-z0-9+/_\s\\-]*", back).end()
    if tail >= at:
        return at
    after = re.match(r"(?:\s|[nr]?\\)*", back).end()
    end = len(text) - after
    ways = [way for ways in _wrapped(text[tail:end]) for way in ways if tail + way[-1][1] == end]
    ways.append([(end - tail - re.match(f"{DIGITS}*", back[after:]).end(), end - tail)])
    for lines in ways:
        where = np.concatenate([np.arange(a, b) for a, b in lines]) + tail
        head = _bytes("".join(text[i] for i in where[:64]))
        if head and _unpacker(head):
            return min(at, int(where[0]))
        if head and _text(head):  # text can be decoded from any fourth digit on
            return min(at, int(where[max(len(where) - OVERLAP, 0) // 4 * 4]))
    return at


def _blocks(data: Iterable[bytes]) -> Iterator[str]:
    """The text in unpacked data, in blocks that overlap."""
    decoder, parts, size, least = codecs.getincrementaldecoder("utf-8")("replace"), [], 0, BLOCK
    for piece in data:
        for i in range(0, len(piece), BLOCK):
            parts.append(decoder.decode(piece[i : i + BLOCK]))
            size += len(parts[-1])
            if size >= least:
                text = "".join(parts)
                yield text
                parts = [text[_go_on(text) :]]
                size = len(parts[0])
                least = size + max(size, BLOCK)
    if text := "".join(parts) + decoder.decode(b"", True):
        yield text


def _from_base64(text: str, lines: Lines) -> Iterator[tuple[str, Places]] | None:
    """What the digits on these lines stand for, or None if that is no text."""
    data = _bytes("".join(text[a:b] for a, b in lines))
    if unpacked := _unpack(data):  # no character has a place of its own in compressed data
        end = lines[-1][1]
        end += len(text[end : end + 2]) - len(text[end : end + 2].lstrip("="))
        return ((block, (np.broadcast_to(lines[0][0], len(block)), np.broadcast_to(end, len(block)))) for block in _blocks(unpacked))
    if not (decoded := _text(data)):
        return None
    where = np.concatenate([np.arange(a, b) for a, b in lines])
    first = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    last = np.append(first[1:], len(data))[: len(decoded)] - 1
    first = first[: len(decoded)]
    return iter([(decoded, (where[first // 3 * 4 + first % 3], where[last // 3 * 4 + last % 3 + 1] + 1))])


def _stretches(text: str, start: int, end: int) -> Iterator[tuple[str, Places]]:
    """Printable text in what the digits from ``start`` to ``end`` stand for, whichever of the first four begins it.

    Digits of base64 also separate words, as in addresses and names, so other text may stand directly before it.
    """
    for first in range(start, start + 4):
        for m in STRETCH.finditer(_bytes(text[first:end])):
            at = np.arange(*m.span())
            found = np.frombuffer(m[0], np.uint8)
            at, found = at[found > 0], found[found > 0]
            yield found.tobytes().decode(), (first + at // 3 * 4 + at % 3, first + at // 3 * 4 + at % 3 + 2)


def _wrapped(text: str) -> Iterator[list[Lines]]:
    """Lines that may hold one stretch of base64, in several readings, the longest first.

    Such lines are equally long.  The first may begin after other text and the last may be shorter,
    but a word above or below may also look like one.
    """
    for m in LINES.finditer(text) if "\n" in text or "\\n" in text else ():
        lines = [x.span(1) for x in LINE.finditer(text, m.start(), m.end())]
        sizes, i = [b - a for a, b in lines], 0
        while i < len(lines):
            j = i + 1
            while j < len(lines) and sizes[j] == sizes[i]:
                j += 1
            if j - i > 1 or sizes[i] >= LEAST_DIGITS:
                lasts = [j + 1, j] if j < len(lines) and sizes[j] < sizes[i] else [j]
                ways = [lines[a:b] for a in ([i - 1, i] if i else [i]) for b in lasts]
                yield [way for way in ways if len(way) > 1 and sum(b - a for a, b in way) >= LEAST_DIGITS]
            i = j


def _layers(text: str) -> Iterator[tuple[str, Places]]:
    """What a text decodes to, each with the place in it that every character came from."""
    if "%" in text and URL.search(text):
        yield _replace(text, URL, _from_url)
    if ("\\" in text or "&#" in text) and ESCAPED.search(text):
        yield _replace(text, ESCAPED, _from_escape)
    joined = set()
    for ways in _wrapped(text):
        for lines in ways:
            if found := _from_base64(text, lines):
                joined.update(lines)
                yield from found
                break
    for m in BASE64.finditer(text):
        if m.span() not in joined:
            yield from _from_base64(text, [m.span()]) or _stretches(text, *m.span())


def find(text: str) -> list[tuple[int, int, int, int]]:
    """Start, kind, end and depth of all credentials; depth 0 are those that stand there as they are."""
    found = {(start, kind, end): 0 for start, end, kind in scan(text)}
    # The layers that are being decoded, each within the one before it.
    work: list[tuple[Iterator[tuple[str, Places]], Places | None]] = [(_layers(text), None)]
    seen = set()
    while work:
        layers, outer = work[-1]
        if (layer := next(layers, None)) is None:
            work.pop()
            continue
        decoded, (starts, ends) = layer
        if outer:
            starts, ends = outer[0][starts], outer[1][ends - 1]
        if (key := hash((int(starts[0]), int(ends[-1]), decoded))) in seen:
            continue
        seen.add(key)
        for a, b, kind in scan(decoded):
            place = int(starts[a]), kind, int(ends[b - 1])
            found[place] = min(found.get(place, len(work)), len(work))
        work.append((_layers(decoded), (starts, ends)))
    return sorted((*key, depth) for key, depth in found.items())


def find_secrets(df: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """Replace a text column by the list of credentials in it: ``kind, start, end, depth``.

    Positions count code points, the end is exclusive.  A null text has none.  Every row is
    judged on its own, so repeated rows and null keys stay as they are.
    """

    def work(texts: list[str]) -> list[pa.Array]:
        rows = [[{"kind": KINDS[k], "start": a, "end": b, "depth": d} for a, k, b, d in find(t)] for t in texts]
        return [pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())])))]

    return map_texts(df, text, work, f"{out} array<struct<kind: string, start: bigint, end: bigint, depth: int>>")


def mask(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in the place of every credential; overlapping ones get one mark.  Null stays null."""

    def work(texts: list[str]) -> list[pa.Array]:
        out = []
        for t in texts:
            parts, at = [], 0
            for start, _, end, _ in find(t):
                if start >= at:
                    parts += [t[at:start], mark]
                at = max(at, end)
            out.append("".join(parts) + t[at:])
        return [pa.array(out, pa.string())]

    order = df.columns
    flagged = df.withColumn("__null", F.col(text).isNull())
    masked = map_texts(flagged, text, work, f"{text} string")
    return masked.withColumn(text, F.when(~F.col("__null"), F.col(text))).select(order)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of every document: counts and a digest of the plain ones, and all spans."""
    df = find_secrets(read_documents(spark, root).select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["depth"] == 0)

    def number(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return df.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )

"""Fill-in-the-middle texts against plain slicing."""

import hashlib
import random

import pytest

from cadenza.llm import fill_in_middle as fim

# Made-up texts: empty ones, marks, broken marks, several scripts and one over many frames.
TEXTS = [None, "", "a", "a <S> b", "<P", "<<S", "<P<P<M", "ÀÉ日本語 😀" * 9, "word " * 30_000, "same", "same"]


def plain_version(doc, text):
    """n, form, prefix, middle and output by slicing the text."""
    text, name = text or "", hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(name[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_outputs_match_slicing(spark):
    rows = [(40 * k + i, t, "old") for k in range(6) for i, t in enumerate(TEXTS)] + [(None, "no id", "old"), (4, TEXTS[4], "old")]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = fim.read(fim.fill_in_middle(df)).select("doc_id", "n", "form", "first_cut", "second_cut", "text").collect()
    want = [(doc, *plain_version(doc, text)) for doc, text, _ in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_digests_of_a_table(spark, scratch):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in fim.transformed_documents(spark, scratch).collect()}
    for doc, text in rows:
        n, form, a, b, output = plain_version(doc, text)
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (output, text or "")]
        assert tuple(got[doc]) == (doc, n, form, a, None if a is None else b - a, *sha)


def test_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_small_frames(size):
    text = "ab<cd<P ef> S>ghi"
    stored = fim.frames(text, size)
    pick = random.Random(size)
    for _ in range(50):
        a, b = sorted(pick.choices(range(len(text) + 1), k=2))
        assert "".join(map(fim._read, fim.part(stored, a, b))) == text[a:b]
        for form in ("psm", "spm"):
            output = fim.arranged(stored, form, a, b)
            assert "".join(map(fim._read, fim.restored(output, form))) == text
            assert output[-1][0] == len(text) + 9


def test_only_cut_frames_are_read(monkeypatch):
    stored, read = fim.frames("x" * 100, 10), []
    whole = fim._read
    monkeypatch.setattr(fim, "_read", lambda f: read.append(f[0]) or whole(f))
    fim.arranged(stored, "psm", 15, 72)
    assert set(read) == {20, 80}

"""Operators that compare documents, against brute force over small made-up tables."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from cadenza.llm import fingerprints, near_duplicates, repeated_bytes, repeated_words, urls
from helpers import rows_of

DOCS = "doc_id long, text string"


def passages(seed, words, n=90):
    """Random texts that copy from each other, some periodic, some empty."""
    random.seed(seed)
    rows = [(0, None), (1, ""), (2, " ".join(words) * 3)]
    for i in range(3, n):
        text = "".join(random.choice(words) + " " for _ in range(random.randint(0, 60)))
        if random.random() < 0.3:
            text = text[: random.randint(1, 50)] * random.randint(1, 12)
        elif random.random() < 0.7:
            other = random.choice(rows)[1] or ""
            at = random.randint(0, len(other))
            text = text[:40] + other[at : at + random.randint(0, 400)] + text[40:]
        rows.append((i, text))
    return rows


@pytest.mark.parametrize("sorted_together", [0, 2000])
def test_repeated_bytes(spark, monkeypatch, sorted_together):
    monkeypatch.setattr(repeated_bytes, "MOST_SORTED", sorted_together)
    rows, size = passages(1, ["ab", "c d", "aaaa", "é", "\n", "the quick"]), 40
    data = [(i, (t or "").encode()) for i, t in rows]
    strings = [t[a : a + size] for _, t in data for a in range(len(t) - size + 1)]
    many = {s for s, n in Counter(strings).items() if n > 1}
    want = {}
    for i, text in data:
        gone = np.zeros(len(text), bool)
        for a in range(len(text) - size + 1):
            if text[a : a + size] in many:
                gone[a : a + size] = True
        want[i] = bytes(b for b, g in zip(text, gone) if not g)
    found = repeated_bytes.removed_spans(spark.createDataFrame(rows, DOCS), lambda t, gone: (t[~gone].tobytes(),), "kept binary", length=size)
    assert {r.doc_id: bytes(r.kept) for r in found.collect()} == want


def test_one_copy_of_each_passage_stays(spark):
    pick = np.random.default_rng(5)

    def text(n):
        return " ".join("".join(pick.choice(list("abcdefghé"), pick.integers(2, 9))) for _ in range(n))

    shared, other, unbroken = text(60), text(80).replace(" ", "\n", 9), "x1y2" * 70
    own = [text(n) for n in (30, 40, 50, 20, 35, 25, 10, 45)]
    rows = [
        (7, f"{own[0]} {shared} {own[1]}"), (3, f"{own[2]} {shared}"), (9, f"{shared} {other} {own[3]}"), (5, f"{other} {own[4]} {other}"),
        (1, f"{own[5]} {unbroken}"), (2, f"{unbroken} {own[6]}"), (4, own[7]), (None, None), (6, ""),
    ]
    df = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, pieces string")
    got = repeated_bytes.keep_one_copy(df).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in rows) and {r.pieces for r in got} == {"kept"}
    found = {r.doc_id: r.text for r in got}
    everything = "|".join(found.values())
    for passage in (shared, other, unbroken):
        # Where copies begin and end may shift by a word or two.
        middle = passage[20:-20]
        assert everything.count(middle) == 1
    assert all(t[10:-10] in everything for t in own) and found[4] == own[7]
    assert len(everything) < sum(map(len, [shared, other, unbroken, *own])) + 200


def test_repeated_words(spark):
    rows = passages(2, ["a", "b", "a", "the", "quick fox", "\n"])
    rows.append((5, rows[7][1]))  # a second row with the same key
    first, want = {}, []
    split = [(i, (t or "").split()) for i, t in rows]
    for i, words in split:
        for a in range(len(words) - 12):
            key = tuple(words[a : a + 13])
            first[key] = min(first.get(key, i), i)
    for i, words in split:
        gone = {k for a in range(len(words) - 12) if first[tuple(words[a : a + 13])] < i for k in range(a, a + 13)}
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted(rows_of(repeated_words.remove_repeats(spark.createDataFrame(rows, DOCS)))) == sorted(want)


@pytest.mark.parametrize("distance, group", [(1, 32), (2, 32), (2, 1), (4, 3)])
def test_links_join_what_brute_force_joins(spark, monkeypatch, distance, group):
    monkeypatch.setattr(near_duplicates, "GROUP", group)
    random.seed(distance)
    middle, values = random.getrandbits(64), set()
    for _ in range(250):  # a dense group, so that some groups are divided
        value = middle
        for _ in range(random.randint(0, 4)):
            value ^= 1 << random.randrange(64)
        values.add(value - (1 << 64) if value >> 63 else value)
    found = near_duplicates.connected_components(near_duplicates.links(spark.createDataFrame([(v,) for v in values], "f long"), distance))
    component = {v: v for v in values} | dict(rows_of(found))
    names = {v: v for v in values}
    for a, b in combinations(values, 2):
        if bin((a ^ b) & (1 << 64) - 1).count("1") <= distance and names[a] != names[b]:
            old, new = max(names[a], names[b]), min(names[a], names[b])
            names = {k: new if v == old else v for k, v in names.items()}
    assert component == names


def test_near_duplicates_of_odd_rows(spark):
    rows = [(4, "One two three four"), (3, "one TWO  three four"), (3, "one TWO  three four"), (2, None), (1, " "), (None, "else where")]
    got = rows_of(near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).select("doc_id", "component_id"))
    assert sorted(got, key=str) == sorted([(4, 3), (3, 3), (3, 3), (2, 1), (1, 1), (None, None)], key=str)


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "one two three four"), (3, "One two three four"), (5, "one two three  four"), (None, "one two three four")]
    rows += [(None, "some where else"), (None, "some where else"), (3, "on its own here")]
    got = rows_of(corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCS).coalesce(1), ""))
    assert sorted(got, key=str) == sorted([rows[0], rows[4], rows[6]], key=str)


def test_search_within_a_radius(spark):
    random.seed(4)
    values = [random.getrandbits(63) for _ in range(40)]
    values += [v ^ 1 << random.randrange(63) ^ 1 << random.randrange(63) for v in values]
    df = spark.createDataFrame([(v,) for v in values], "f long")
    want = {(a, b) for a in values for b in values if (a ^ b).bit_count() <= 3}
    assert {(r.query, r.value) for r in fingerprints.within(df, df, 3).collect()} == want


def test_url_rules_and_models(spark):
    # Made-up addresses; the models have to learn from the ones with rules.
    pages = [(f"http://a{i}.example.net/en/{i}",) for i in range(40)] + [(f"http://casino{i}.net/win",) for i in range(40)]
    pages += [("HTTP://X.Example.COM/de/1?q",), ("http://casino9.info/win",), ("http://a9.example.info/en/9",), (None,), ("no address",)]
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(pages, "url string")).collect()}
    assert got["HTTP://X.Example.COM/de/1?q"] == ("x.example.com", "/de/1", "example.com/de/", "block")
    assert got["http://a1.example.net/en/1"][2:] == ("example.net/en/", "allow")
    assert (got["http://casino9.info/win"][3], got["http://a9.example.info/en/9"][3]) == ("block", "allow")
    assert got[None] == got["no address"] == ("", "", None, "allow")


def test_empty_tables_pass_every_stage(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS + ", lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == 0

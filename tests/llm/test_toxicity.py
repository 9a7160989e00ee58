"""Toxicity scores on held-out texts.

All words, insults included, are made up for the test from random syllables.
"""

import numpy as np
import pytest

from cadenza.llm import toxicity as X

SYLLABLES = ["ba", "ce", "di", "fo", "gu", "la", "me", "ni", "po", "ru", "sa", "te"]
INSULTS = ["krawzok", "vyxhutt", "qwerjat"]


def made_up_texts(n, seed, change=lambda w: w):
    """Texts of random words; every third one has two insults somewhere in it."""
    pick = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        text = ["".join(pick.choice(SYLLABLES, pick.integers(1, 5))) for _ in range(pick.integers(20, 90))]
        toxic = i % 3 == 0
        if toxic:
            for word in pick.choice(INSULTS, 2):
                text.insert(pick.integers(len(text)), change(str(word)))
        rows.append((seed * 100_000 + i, " ".join(w + "." * (k % 9 == 8) for k, w in enumerate(text)), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def trained(spark):
    rows = made_up_texts(1500, 1)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, "x"), (7, None)], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, y) for i, _, y in rows] + [(rows[0][0], 0), (rows[1][0], None), (None, 1), (7, 0), (8, 1)], "doc_id long, toxic int"
    )
    return X.train(docs, labels)


@pytest.mark.parametrize("change", [
    str.upper,
    lambda w: w[:3] + "*" + w[3:],
    lambda w: w[:4] + "e" + w[4:],
    lambda w: " ".join(w),
    lambda w: w.replace("a", "á").replace("u", "ü") + "!!",
])
def test_finds_insults_also_when_disguised(trained, change):
    rows = made_up_texts(150, 2, change)
    predicted = trained.scores([t for _, t, _ in rows]) >= X.THRESHOLD
    toxic = np.array([y for *_, y in rows], bool)
    assert predicted[toxic].mean() > 0.95 and predicted[~toxic].mean() < 0.03


def test_the_table_equals_the_sum_of_kernels():
    some = ["krawzok", "kra", "", "krawwwzok"]
    row = X.letters(some)
    vectors = np.zeros((len(some), X.LETTERS**4))
    for found, word, weight in X.subsequences(row):
        inside = word < len(some)
        np.add.at(vectors, (word[inside], found[inside]), weight)
    model = X.Model(weights=vectors[0].astype(np.float32), bias=0.0)
    want = [sum(a * b for a, b in zip(v, vectors[0]) if a and b) for v in vectors] / X.lengths(row)
    assert np.allclose(model.judge(some), want, rtol=1e-5) and want[3] > 0.3 * want[0]


def test_odd_rows(spark, trained):
    df = spark.createDataFrame(
        [(1, None, "old"), (2, "", "old"), (3, " \n", "old"), (None, "ba", "old"), (4, "krawzok vyxhutt", "old"), (4, "krawzok vyxhutt", "old"),
         (5, "ba " * 50_000 + "krawzok " * 2, "old"), (6, "x" * 200_000, "old")],
        "doc_id long, text string, score string",
    )
    got = X.score(df, trained).collect()
    found = {r.doc_id: r.score for r in got}
    assert len(got) == 8 and found[1] == found[2] == found[3] == min(found.values()) >= 0
    assert found[4] > 0.9 and found[5] > 0.9 and found[6] < X.THRESHOLD


def test_empty_tables(spark):
    docs, labels = "doc_id long, text string", "doc_id long, toxic int"
    model = X.train(spark.createDataFrame([], docs), spark.createDataFrame([], labels))
    assert X.score(spark.createDataFrame([], docs), model).collect() == []
    assert X.score(spark.createDataFrame([(1, "a b")], docs), model).first().score < 0.01


def test_held_out_texts_teach_nothing(spark, scratch):
    rows = made_up_texts(1500, 3)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    got = {r.doc_id: r for r in X.scored_documents(spark, scratch).collect()}
    assert 0.15 < np.mean([r.held_out for r in got.values()]) < 0.35
    right = [got[i].predicted == y for i, _, y in rows if got[i].held_out]
    assert np.mean(right) > 0.95
    # Turning the labels of held-out texts round changes no score.
    turned = labels.withColumn("toxic", X.F.when(X.held_out("doc_id"), 1 - X.F.col("toxic")).otherwise(X.F.col("toxic")))
    turned.write.parquet(f"{scratch}/turned/labels.parquet")
    docs.write.parquet(f"{scratch}/turned/documents.parquet")
    assert {r.doc_id: r for r in X.scored_documents(spark, f"{scratch}/turned").collect()} == got

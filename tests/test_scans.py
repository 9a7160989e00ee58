import random

import pytest

from cadenza.operators import scans
from cadenza.operators.ordering import dense_positions
from helpers import rows_of


def made_up_rows(n=400, seed=3):
    # Random rows for the test: a hot key "a", some other keys, a NULL key.
    rnd = random.Random(seed)
    keys = ["a"] * 6 + ["b", "c", None]
    return [(rnd.choice(keys), t, rnd.choice([None, rnd.randint(-5, 9)])) for t in range(n)]


def brute(rows, kind):
    out = {}
    for k, t, v in rows:
        same = [(t2, v2) for k2, t2, v2 in rows if k2 == k]
        if kind == "sum":
            out[t] = sum(v2 or 0 for t2, v2 in same if t2 <= t and v2 is not None) if any(
                v2 is not None for t2, v2 in same if t2 <= t) else None
        elif kind == "last":
            prior = [v2 for t2, v2 in sorted(same) if t2 < t and v2 is not None]
            out[t] = prior[-1] if prior else None
        else:
            later = [v2 for t2, v2 in same if t2 > t and v2 is not None]
            out[t] = min(later) if later else None
    return out


@pytest.mark.parametrize("span", [1, 7, 1 << 16])
@pytest.mark.parametrize("kind", ["sum", "last", "next"])
def test_scans_match_brute_force(spark, span, kind):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "k string, t long, v long")
    if kind == "sum":
        got = scans.running_sum(df.fillna(0, ["v"]), ["k"], ["t"], "v", "out", span)
        want = {t: s for t, s in brute([(k, t, v if v is not None else 0) for k, t, v in rows], "sum").items()}
    elif kind == "last":
        got = scans.last_before(df, ["k"], ["t"], "v", "out", span)
        want = brute(rows, "last")
    else:
        got = scans.next_after(df, ["k"], ["t"], "v", "out", span)
        want = brute(rows, "next")
    result = {r[1]: r[3] for r in rows_of(got)}
    assert len(result) == len(rows)
    assert result == want


def test_next_after_reads_no_frame_again_for_every_row(spark):
    df = scans.next_after(spark.createDataFrame(made_up_rows(), "k string, t long, v long"), ["k"], ["t"], "v", "out")
    assert "unboundedfollowing" not in df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_short_tables_are_numbered_in_few_partitions(spark):
    numbered = dense_positions(spark.range(100).withColumnRenamed("id", "t"), ["t"], out="n")
    assert sorted(rows_of(numbered)) == [(t, t + 1) for t in range(100)]
    assert numbered.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))

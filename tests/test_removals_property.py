"""Random removal logs over a small made-up catalogue, checked against a
row-at-a-time model of the cascades."""

import copy

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import catalogue_model as M
from cadenza import schema as S
from cadenza.plans import maintenance as P
from helpers import rows_of, same_bag

IDS = st.integers(min_value=1, max_value=5)
CATALOGUE = {
    "genres": [(1, "g1"), (2, "g2"), (3, "g3")],
    "artists": [(1, "a1"), (2, "a2"), (3, "a3")],
    "artist_genre": [(1, 1), (1, 2), (2, 2), (9, 1), (3, 5)],
    "albums": [(1, "al1", 2020), (2, "al2", 2021), (2, "al2 (Reissue)", 2022), (3, "al3", 2019)],
    "artist_album": [(1, 1), (2, 1), (2, 2), (3, 3), (3, 7)],
    "tracks": [(1, "t1", 200, 1), (2, "t2", None, 1), (3, "t3", 100, 2), (3, "t3", 100, 2), (4, "t4", 50, 9),
               (5, "t5", 60, None)],
    "compilations": [(1, "c1", 2020), (2, "c2", 2021)],
    "compilation_track": [(1, 1), (1, 3), (2, 3), (2, 4), (1, 5), (2, 8), (3, 1)],
}
KINDS = st.sampled_from(["album", "track", "artist", "compilation", "genre"])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(KINDS, IDS), min_size=1, max_size=12), st.randoms(use_true_random=False))
def test_random_removals_match_model(spark, picks, rnd):
    seqs = rnd.sample(range(1, 1000), len(picks))
    removals = []
    for seq, (kind, ident) in zip(seqs, picks):
        row = {"seq": seq, "kind": kind, "artist_id": None, "genre_id": None, "album_id": None,
               "track_id": None, "compilation_id": None}
        row[M.KIND[kind][1]] = ident
        removals.append(row)
    db = copy.deepcopy(CATALOGUE)
    want = M.apply_removals(db, removals)
    frames = {t.name: spark.createDataFrame(CATALOGUE[t.name], t.struct) for t in S.CATALOGUE}
    log = spark.createDataFrame(
        [tuple(r[c] for c in S.REMOVALS.column_names[:-1]) for r in removals],
        "seq long, kind string, artist_id long, genre_id long, album_id long, track_id long, compilation_id long")
    remaining, outcomes = P.apply_removals(frames, log)
    assert {r[0]: r for r in rows_of(outcomes)} == want
    for t in S.CATALOGUE:
        assert same_bag(rows_of(remaining[t.name]), db[t.name]), t.name

import pytest

from cadenza.operators import integrity as I
from cadenza.plans import integrity as P
from cadenza.sources.tables import Tables
from data import data_dir
from helpers import duck, rows_of, same_bag

CASES = [
    ("check_not_null", I.check_not_null, P.CHECK_NOT_NULL_SQL),
    ("check_length", I.check_length, P.CHECK_LENGTH_SQL),
    ("check_primary_key", I.check_primary_key, P.CHECK_PRIMARY_KEY_SQL),
    ("check_unique", I.check_unique, P.CHECK_UNIQUE_SQL),
    ("check_foreign_key", I.check_foreign_key, P.CHECK_FOREIGN_KEY_SQL),
    ("integrity_audit", I.integrity_audit, P.INTEGRITY_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, fn, sql):
    root = data_dir(scale)
    got = rows_of(fn(Tables(spark, root)))
    want = duck(root, sql)
    assert same_bag(got, want)


def test_planted_violations(spark):
    # Small made-up catalogue with one violation of each kind.
    db = {
        "genres": spark.createDataFrame([(1, "Rock"), (2, "Rock"), (3, "rock")], "genre_id long, name string"),
        "artists": spark.createDataFrame([(1, "A"), (1, "A"), (2, None), (3, "x" * 101 + "   ")],
                                         "artist_id long, name string"),
        "artist_genre": spark.createDataFrame([(1, 1), (9, 1), (1, 7)], "artist_id long, genre_id long"),
    }
    names = ["genres", "artists", "artist_genre"]
    assert rows_of(I.check_not_null(db, names)) == [("artists", "name", 2)]
    assert rows_of(I.check_length(db, names)) == [("artists", "name", 3, 101)]
    assert rows_of(I.check_primary_key(db, names)) == [("artists", 1, None, 2, 1)]
    assert rows_of(I.check_unique(db, names)) == [("genres", "Rock", 2)]
    assert same_bag(rows_of(I.check_foreign_key(db, names)),
                    [("artist_genre", "artist_id", 9, 1), ("artist_genre", "genre_id", 7, 1)])
    audit = {(r[0], r[1], r[2]): r[3] for r in rows_of(I.integrity_audit(db, names))}
    assert audit[("artists", "primary_key", "artist_id")] == 2
    assert audit[("genres", "unique", "name")] == 2
    assert audit[("artist_genre", "not_null", "genre_id")] == 0

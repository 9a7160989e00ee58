import os

import pyarrow as pa
import pyarrow.parquet as pq

from cadenza import schema as S
from cadenza.sources import tables as T
from data import data_dir
from helpers import rows_of, same_bag


def test_conform_fills_missing_and_drops_extra(spark, scratch):
    # A made-up tracks export with a missing column and an extra one.
    pq.write_table(pa.table({"track_id": [1, 2], "title": ["a", "b"], "extra": [0, 0],
                             "album_id": pa.array([7, None], pa.int32())}),
                   os.path.join(scratch, "tracks.parquet"))
    df = T.read_table(spark, scratch, "tracks")
    assert df.columns == ["track_id", "title", "duration_seconds", "album_id"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "string", "int", "bigint"]
    assert sorted(rows_of(df), key=lambda r: r[0]) == [(1, "a", None, 7), (2, "b", None, None)]


def test_files_of_a_folder_may_differ_in_columns(spark, scratch):
    # Made-up exports: the older file lacks a column that the newer one has.
    folder = os.path.join(scratch, "tracks.parquet")
    os.makedirs(folder)
    old, new = {"track_id": [1], "title": ["a"]}, {"track_id": [2], "duration_seconds": pa.array([200], pa.int32())}
    for names in (("a", "b"), ("d", "c")):
        for name, rows in zip(names, (old, new)):
            pq.write_table(pa.table(rows), os.path.join(folder, f"{name}.parquet"))
    got = rows_of(T.read_table(spark, scratch, "tracks"))
    assert same_bag(got, 2 * [(1, "a", None, None), (2, None, 200, None)])


def test_scan_keeps_every_row_unchanged(spark):
    root = data_dir("odd")
    got = rows_of(T.scan_tracks_at(spark, root))
    want = [tuple(r.values()) for r in pq.read_table(f"{root}/tracks.parquet").to_pylist()]
    assert same_bag(got, want)


def test_create_tables_leaves_existing_alone(spark, scratch):
    pq.write_table(pa.table({"genre_id": [1], "name": ["Rock"]}), os.path.join(scratch, "genres.parquet"))
    db = T.create_tables(spark, scratch)
    assert rows_of(db["genres"]) == [(1, "Rock")]
    assert db["tracks"].count() == 0
    assert db["phones"].columns == S.PHONES.column_names


def test_write_tables_round_trip(spark):
    root = data_dir("odd")
    report = dict(rows_of(T.write_tables_at(spark, root)))
    assert set(report) == {t.name for t in S.ALL_TABLES}
    for t in S.ALL_TABLES:
        assert report[t.name] == pq.read_metadata(f"{root}/{t.name}.parquet").num_rows

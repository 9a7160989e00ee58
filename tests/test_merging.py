"""Merged artists and clients, and album documents, against plain loops."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cadenza.plans import merging as M
from cadenza.sources.tables import Tables
from data import data_dir
from helpers import WHITE_SPACE, key_of, lower, rows_of, same_bag


def rows(root, name):
    return [tuple(r.values()) for r in pq.read_table(f"{root}/{name}.parquet").to_pylist()]


def survivor_of(keyed):
    groups = defaultdict(list)
    for i, key in keyed:
        if key:
            groups[key].append(i)
    return {i: min(ids) for ids in groups.values() if len(ids) > 1 for i in ids}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_artists(spark, scratch, scale):
    root = data_dir(scale)
    artists = rows(root, "artists")
    to = survivor_of((i, name and key_of(name)) for i, name in artists)
    links = {t: {(to.get(a, a), b) for a, b in rows(root, t)} for t in ("artist_genre", "artist_album")}
    held = {t: Counter(a for a, _ in pairs) for t, pairs in links.items()}
    got = rows_of(M.artist_merge_plan(spark, root, f"{scratch}/merged"))
    assert same_bag(got, [(i, s, held["artist_genre"][s], held["artist_album"][s]) for i, s in to.items()])
    new = Tables(spark, f"{scratch}/merged")
    assert same_bag(rows_of(new["artists"]), [a for a in artists if to.get(a[0], a[0]) == a[0]])
    for name, pairs in links.items():
        assert same_bag(rows_of(new[name]), pairs)
    assert M.survivors(new["artists"], "artist_id", M.lower_chars(M.collapse_white_space("name"))).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_clients(spark, scratch, scale):
    root = data_dir(scale)
    contacts, phones = rows(root, "contacts"), rows(root, "phones")
    to = survivor_of((c[0], c[3] and lower(c[3].strip(WHITE_SPACE))) for c in contacts)
    had, has = Counter(p[1] for p in phones), Counter(to.get(p[1], p[1]) for p in phones)
    got = rows_of(M.client_merge_plan(spark, root, f"{scratch}/merged"))
    assert same_bag(got, [(i, s, 0 if i == s else had[i], has[s]) for i, s in to.items()])
    new = Tables(spark, f"{scratch}/merged")
    assert same_bag(rows_of(new["contacts"]), [c for c in contacts if to.get(c[0], c[0]) == c[0]])
    assert same_bag(rows_of(new["phones"]), [(p, to.get(c, c), n) for p, c, n in phones])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_album_documents(spark, scale):
    root = data_dir(scale)
    names, compilations = dict(rows(root, "artists")), {c[0] for c in rows(root, "compilations")}
    on = Counter(t for c, t in set(rows(root, "compilation_track")) if c in compilations)
    artists, tracks = defaultdict(set), defaultdict(set)
    for artist, album in rows(root, "artist_album"):
        if artist in names:
            artists[album].add(artist)
    for track, title, seconds, album in rows(root, "tracks"):
        tracks[album].add((track, title, seconds, on[track]))
    want = [
        (*a, tuple((i, names[i]) for i in sorted(artists[a[0]])), tuple(sorted(tracks[a[0]], key=lambda t: t[0])))
        for a in set(rows(root, "albums"))
    ]
    assert any(not w[3] for w in want) and any(not w[4] for w in want)
    assert same_bag(rows_of(M.album_documents_at(spark, root)), want)


def fates(delivered, tracks, albums):
    held, taken, new, found = {}, {t[0] for t in tracks}, {}, []
    for i, title, _, album in tracks:
        if title is not None and key_of(title):
            held[album, key_of(title)] = min(i, held.get((album, key_of(title)), i))
    for i, title, _, album in sorted({t[0]: t for t in delivered}.values(), key=lambda t: t[0]):
        key = (album, key_of(title or ""))
        if title is None or album is None:
            found.append((i, "not_null", None))
        elif len(title.rstrip(" ")) > 255:
            found.append((i, "too_long", None))
        elif album not in albums:
            found.append((i, "foreign_key", None))
        elif key[1] and key in held:
            found.append((i, "known", held[key]))
        elif i in taken:
            found.append((i, "primary_key", None))
        elif key[1] and key in new:
            found.append((i, "repeated", new[key]))
        else:
            new[key] = i
            found.append((i, "added", i))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_track_delivery(spark, scratch, scale):
    root = data_dir(scale)
    tracks, albums = rows(root, "tracks"), {a[0] for a in rows(root, "albums")}
    want = fates(rows(root, "archive_tracks"), tracks, albums)
    assert same_bag(rows_of(M.merge_track_delivery(spark, root, out=f"{scratch}/new")), want)
    added = {i for i, status, _ in want if status == "added"}
    new = Tables(spark, f"{scratch}/new")["tracks"]
    assert new.count() == len(tracks) + len(added) and added
    again = M.delivery_fates(spark.read.parquet(f"{root}/archive_tracks.parquet"), new, Tables(spark, root)["albums"])
    assert again.where("status in ('added', 'repeated')").isEmpty()

"""Row-at-a-time models of catalogue maintenance, for checking the Spark jobs
on small tables."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from cadenza import schema as S

KIND = {"album": ("albums", "album_id"), "track": ("tracks", "track_id"), "artist": ("artists", "artist_id"),
        "compilation": ("compilations", "compilation_id"), "genre": ("genres", "genre_id")}


def load(root, names):
    return {n: [tuple(r.values()) for r in pq.read_table(f"{root}/{n}.parquet").to_pylist()] for n in names}


def col(table, name):
    return S.table(table).column_names.index(name)


def remove(db, kind, ident):
    """Delete one entity with cascades from dict-of-lists tables; return rows deleted and ok."""
    table, id_col = KIND[kind]
    i = col(table, id_col)
    hit = [r for r in db[table] if r[i] == ident]
    if not hit:
        return False, 0
    deleted = 0

    def drop(t, pred):
        nonlocal deleted
        before = len(db[t])
        db[t] = [r for r in db[t] if not pred(r)]
        deleted += before - len(db[t])

    if kind == "album":
        gone_tracks = {r[0] for r in db["tracks"] if r[3] == ident}
        drop("albums", lambda r: r[0] == ident)
        drop("tracks", lambda r: r[3] == ident)
        drop("artist_album", lambda r: r[1] == ident)
        drop("compilation_track", lambda r: r[1] in gone_tracks)
    elif kind == "track":
        drop("tracks", lambda r: r[0] == ident)
        drop("compilation_track", lambda r: r[1] == ident)
    elif kind == "artist":
        drop("artists", lambda r: r[0] == ident)
        drop("artist_genre", lambda r: r[0] == ident)
        drop("artist_album", lambda r: r[0] == ident)
    elif kind == "compilation":
        drop("compilations", lambda r: r[0] == ident)
        drop("compilation_track", lambda r: r[0] == ident)
    elif kind == "genre":
        drop("genres", lambda r: r[0] == ident)
        drop("artist_genre", lambda r: r[1] == ident)
    return True, deleted


def apply_removals(db, removals):
    out = {}
    for r in sorted(removals, key=lambda r: r["seq"]):
        ident = r[KIND[r["kind"]][1]]
        ok, n = remove(db, r["kind"], ident) if ident is not None else (False, 0)
        out[r["seq"]] = (r["seq"], r["kind"], "ok" if ok else "not_found", n)
    return out


def orphan_sweep(db):
    removed = Counter()
    while True:
        changed = False
        for t in S.ALL_TABLES:
            for ref in t.refs:
                keys = {r[col(ref.parent, ref.parent_column)] for r in db[ref.parent]}
                i = col(t.name, ref.column)
                keep = [r for r in db[t.name] if r[i] is None or r[i] in keys]
                if len(keep) != len(db[t.name]):
                    removed[t.name] += len(db[t.name]) - len(keep)
                    db[t.name] = keep
                    changed = True
        if not changed:
            return removed


def rlen(v):
    return len(v.rstrip(" "))


def bulk_insert(db):
    loaded, report = {}, []
    for t in S.CATALOGUE:
        rows = db[t.name]
        kidx = [col(t.name, k) for k in t.key]
        kc = Counter(tuple(r[i] for i in kidx) for r in rows)
        uc = {c: Counter(r[col(t.name, c)] for r in rows if r[col(t.name, c)] is not None) for c in t.unique}
        parent_keys = {ref.column: {p[col(ref.parent, ref.parent_column)] for p in loaded.get(ref.parent, [])}
                       for ref in t.refs}
        bad = 0
        for r in rows:
            v = dict(zip(t.column_names, r))
            b = any(v[c] is None for c in t.required)
            b |= any(v[c] is not None and rlen(v[c]) > n for c, n in t.limits)
            b |= kc[tuple(r[i] for i in kidx)] > 1
            b |= any(v[c] is not None and uc[c][v[c]] > 1 for c in t.unique)
            for ref in t.refs:
                b |= v[ref.column] is not None and v[ref.column] not in parent_keys[ref.column]
            bad += b
        loaded[t.name] = rows if bad == 0 else []
        report.append((t.name, len(rows), bad, bad == 0))
    return report


def load_tables(db, tables):
    accepted, report = {}, []
    for t in tables:
        rows = Counter(db[t.name])
        kidx = [col(t.name, k) for k in t.key]
        variants = Counter(tuple(r[i] for i in kidx) for r in rows)
        lowest = {}
        for c in t.unique:
            for r in db[t.name]:
                v = r[col(t.name, c)]
                if v is not None:
                    lowest[(c, v)] = min(lowest.get((c, v), r[0]), r[0])
        parent_keys = {ref.column: {p[col(ref.parent, ref.parent_column)] for p in accepted[ref.parent]}
                       for ref in t.refs}
        acc, dup, rej = [], 0, 0
        for r, n in rows.items():
            v = dict(zip(t.column_names, r))
            rule = None
            if any(v[c] is None for c in t.required):
                rule = "not_null"
            elif any(v[c] is not None and rlen(v[c]) > lim for c, lim in t.limits):
                rule = "too_long"
            elif variants[tuple(r[i] for i in kidx)] > 1:
                rule = "primary_key"
            elif any(v[c] is not None and lowest[(c, v[c])] < r[0] for c in t.unique):
                rule = "unique"
            else:
                for ref in t.refs:
                    if v[ref.column] is not None and v[ref.column] not in parent_keys[ref.column]:
                        rule = "foreign_key"
            if rule is None:
                acc.append(r)
                dup += n - 1
            else:
                rej += n
        accepted[t.name] = acc
        report.append((t.name, sum(rows.values()), len(acc), dup, rej))
    return report

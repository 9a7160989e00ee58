"""The catalogue questions answered by plain loops over rows, for small tables."""

from collections import Counter, defaultdict


class Answers:
    """``tables`` maps each table's name to a list of dicts."""

    def __init__(self, tables):
        self.t = tables
        self.albums_of_track = defaultdict(list)
        for album in self.t["albums"]:
            self.albums_of_track[album["album_id"]].append(album)
        self.tracks_of_album = defaultdict(list)
        for track in self.t["tracks"]:
            self.tracks_of_album[track["album_id"]].append(track)

    def longest_track(self):
        best = min(self.t["tracks"], key=lambda r: (r["duration_seconds"] is not None, -(r["duration_seconds"] or 0), r["track_id"]))
        return [(best["title"], best["duration_seconds"])]

    def tracks_at_least(self, seconds=210):
        return [(r["title"],) for r in self.t["tracks"] if (r["duration_seconds"] or 0) >= seconds]

    def compilations_between(self, years=(2018, 2019, 2020)):
        return [(r["title"],) for r in self.t["compilations"] if r["release_year"] in years]

    def one_word_artists(self):
        return [(r["name"],) for r in self.t["artists"] if r["name"] is not None and " " not in r["name"].strip(" ")]

    def tracks_matching(self):
        titles = [r["title"] for r in self.t["tracks"] if r["title"] is not None]
        return [(x,) for x in titles if x[:3].lower() == "мой" or "my" in x.lower()]

    def artists_per_genre(self):
        links = Counter(r["genre_id"] for r in self.t["artist_genre"])
        return sorted(((r["name"], links[r["genre_id"]]) for r in self.t["genres"]), key=lambda x: (-x[1], x[0]))

    def track_count_in_years(self, years=(2019, 2020)):
        return [(sum(a["release_year"] in years for r in self.t["tracks"] for a in self.albums_of_track.get(r["album_id"], ())),)]

    def avg_duration_per_album(self):
        out = []
        for album, title in {(r["album_id"], r["title"]) for r in self.t["albums"]}:
            known = [r["duration_seconds"] for r in self.tracks_of_album.get(album, ()) if r["duration_seconds"] is not None]
            if album in self.tracks_of_album:
                out.append((title, round(sum(known) / len(known), 6) if known else None))
        return out

    def artists_without_album_by_id(self, year=2020):
        ids = {r["album_id"] for r in self.t["albums"] if r["release_year"] == year}
        return [(r["name"],) for r in self.t["artists"] if r["artist_id"] not in ids]

    def artists_without_album(self, year=2020):
        ids = {r["album_id"] for r in self.t["albums"] if r["release_year"] == year}
        credited = {r["artist_id"] for r in self.t["artist_album"] if r["album_id"] in ids}
        return [(r["name"],) for r in self.t["artists"] if r["artist_id"] not in credited]

    def compilations_with_artist(self, name="ostrozvon"):
        artists = {r["artist_id"] for r in self.t["artists"] if r["name"] is not None and r["name"].lower() == name}
        albums = {r["album_id"] for r in self.t["artist_album"] if r["artist_id"] in artists}
        tracks = {r["track_id"] for r in self.t["tracks"] if r["album_id"] in albums}
        found = {r["compilation_id"] for r in self.t["compilation_track"] if r["track_id"] in tracks}
        return [(x,) for x in {r["title"] for r in self.t["compilations"] if r["compilation_id"] in found}]

    def multi_genre_albums(self):
        genres = Counter(r["artist_id"] for r in self.t["artist_genre"])
        albums = {r["album_id"] for r in self.t["artist_album"] if genres[r["artist_id"]] > 1}
        return [(x,) for x in {r["title"] for r in self.t["albums"] if r["album_id"] in albums}]

    def uncompiled_tracks(self):
        compiled = {r["track_id"] for r in self.t["compilation_track"]}
        return [(r["title"],) for r in self.t["tracks"] if r["track_id"] not in compiled]

    def shortest_track_artists(self):
        least = min(r["duration_seconds"] for r in self.t["tracks"] if r["duration_seconds"] is not None)
        names, credits, out = defaultdict(set), defaultdict(set), set()
        for r in self.t["artists"]:
            names[r["artist_id"]].add(r["name"])
        for r in self.t["artist_album"]:
            credits[r["album_id"]] |= names.get(r["artist_id"], set())
        for r in self.t["tracks"]:
            if r["duration_seconds"] == least and r["album_id"] in self.albums_of_track:
                out |= {(name, r["title"], least) for name in credits[r["album_id"]]}
        return list(out)

    def smallest_albums(self):
        least = min(len(rows) for rows in self.tracks_of_album.values())
        copies = Counter((r["album_id"], r["title"]) for r in self.t["albums"])
        sizes = [(title, n * len(self.tracks_of_album.get(album, ()))) for (album, title), n in copies.items()]
        return [x for x in sizes if x[1] == least]

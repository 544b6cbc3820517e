"""Catalogue analyses: unsold tracks, catalogue size, playlists, composers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.graph import co_occurrence
from encore.sources.tables import Store

# Characters that separate names in a composer list.
COMPOSER_SEPARATORS = "[,&/]"


def unsold_tracks(track: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Tracks on no invoice line (an anti join against the sold track ids)."""
    sold = invoice_line.where(F.col("TrackId").isNotNull()).select("TrackId").distinct()
    return track.select("TrackId", "Name").join(sold, "TrackId", "left_anti")


def catalog_by_artist(artist: DataFrame, album: DataFrame, track: DataFrame) -> DataFrame:
    """Albums, tracks and playing time per artist row, zeros included."""
    per_album = track.groupBy("AlbumId").agg(
        F.count(F.lit(1)).alias("_tracks"), F.sum("Milliseconds").alias("_ms")
    )
    per_artist = (
        album.select("AlbumId", "ArtistId")
        .join(per_album, "AlbumId", "left")
        .groupBy("ArtistId")
        .agg(
            F.count(F.lit(1)).alias("_albums"),
            F.sum("_tracks").alias("_tracks"),
            F.sum("_ms").alias("_ms"),
        )
    )
    return artist.select("ArtistId", "Name").join(per_artist, "ArtistId", "left").select(
        "ArtistId",
        "Name",
        F.coalesce("_albums", F.lit(0)).alias("Albums"),
        F.coalesce("_tracks", F.lit(0)).cast("bigint").alias("Tracks"),
        F.coalesce("_ms", F.lit(0)).cast("bigint").alias("TotalMilliseconds"),
    )


def track_length_by_genre(track: DataFrame, genre: DataFrame) -> DataFrame:
    return (
        track.select("GenreId", "Milliseconds")
        .join(genre.select("GenreId", F.col("Name").alias("Genre")), "GenreId")
        .groupBy("Genre")
        .agg(
            F.count(F.lit(1)).alias("Tracks"),
            F.min("Milliseconds").alias("MinMilliseconds"),
            F.max("Milliseconds").alias("MaxMilliseconds"),
            F.avg("Milliseconds").alias("AvgMilliseconds"),
        )
    )


def playlist_summary(playlist: DataFrame, playlist_track: DataFrame, track: DataFrame) -> DataFrame:
    """Distinct catalogue tracks and their playing time per playlist row."""
    members = playlist_track.select("PlaylistId", "TrackId").distinct()
    per_playlist = (
        members.join(track.select("TrackId", "Milliseconds"), "TrackId")
        .groupBy("PlaylistId")
        .agg(F.count(F.lit(1)).alias("_tracks"), F.sum("Milliseconds").alias("_ms"))
    )
    return playlist.select("PlaylistId", "Name").join(per_playlist, "PlaylistId", "left").select(
        "PlaylistId",
        "Name",
        F.coalesce("_tracks", F.lit(0)).alias("Tracks"),
        F.coalesce("_ms", F.lit(0)).cast("bigint").alias("TotalMilliseconds"),
    )


def composer_credits(track: DataFrame) -> DataFrame:
    """Tracks credited to each individual composer of the composer lists."""
    pieces = track.where(F.col("Composer").isNotNull()).select(
        "TrackId", F.explode(F.split("Composer", COMPOSER_SEPARATORS)).alias("_piece")
    )
    names = pieces.select("TrackId", F.regexp_replace("_piece", r"^\s+|\s+$", "").alias("Composer"))
    return (
        names.where(F.col("Composer") != "")
        .distinct()
        .groupBy("Composer")
        .agg(F.count(F.lit(1)).alias("Tracks"))
    )


def media_type_storage(track: DataFrame, media_type: DataFrame) -> DataFrame:
    per_type = track.groupBy("MediaTypeId").agg(
        F.count(F.lit(1)).alias("_tracks"), F.sum("Bytes").alias("_bytes"), F.sum("Milliseconds").alias("_ms")
    )
    return media_type.select("MediaTypeId", "Name").join(per_type, "MediaTypeId", "left").select(
        "MediaTypeId",
        "Name",
        F.coalesce("_tracks", F.lit(0)).alias("Tracks"),
        F.coalesce("_bytes", F.lit(0)).cast("bigint").alias("TotalBytes"),
        F.coalesce("_ms", F.lit(0)).cast("bigint").alias("TotalMilliseconds"),
    )


def playlist_overlap(playlist_track: DataFrame) -> DataFrame:
    """Pairs of playlists sharing tracks, with the shared count and Jaccard similarity.

    Each track is a basket of the playlists holding it, so the pairs come
    from the co-occurrence operator (large baskets spread over tasks); the
    sizes of the two playlists are joined on by id.
    """
    members = playlist_track.where(F.col("PlaylistId").isNotNull() & F.col("TrackId").isNotNull())
    shared = co_occurrence(members, "TrackId", "PlaylistId")
    sizes = members.select("PlaylistId", "TrackId").distinct().groupBy("PlaylistId").agg(
        F.count(F.lit(1)).alias("_size")
    )
    a = sizes.select(F.col("PlaylistId").alias("A"), F.col("_size").alias("_a"))
    b = sizes.select(F.col("PlaylistId").alias("B"), F.col("_size").alias("_b"))
    return shared.join(a, "A").join(b, "B").select(
        F.col("A").alias("PlaylistA"),
        F.col("B").alias("PlaylistB"),
        F.col("Baskets").alias("SharedTracks"),
        (F.col("Baskets") / (F.col("_a") + F.col("_b") - F.col("Baskets"))).alias("Jaccard"),
    )


UNSOLD_TRACKS_SQL = """
SELECT TrackId, Name FROM track t
WHERE NOT EXISTS (SELECT 1 FROM invoice_line l WHERE l.TrackId = t.TrackId)
"""

CATALOG_BY_ARTIST_SQL = """
SELECT ar.ArtistId, ar.Name,
       (SELECT COUNT(*) FROM album al WHERE al.ArtistId = ar.ArtistId) AS Albums,
       (SELECT COUNT(*) FROM track t JOIN album al ON t.AlbumId = al.AlbumId WHERE al.ArtistId = ar.ArtistId) AS Tracks,
       (SELECT CAST(COALESCE(SUM(t.Milliseconds), 0) AS BIGINT) FROM track t JOIN album al ON t.AlbumId = al.AlbumId
        WHERE al.ArtistId = ar.ArtistId) AS TotalMilliseconds
FROM artist ar
"""

TRACK_LENGTH_BY_GENRE_SQL = """
SELECT g.Name AS Genre, COUNT(*) AS Tracks, MIN(t.Milliseconds) AS MinMilliseconds,
       MAX(t.Milliseconds) AS MaxMilliseconds, AVG(t.Milliseconds) AS AvgMilliseconds
FROM track t JOIN genre g ON t.GenreId = g.GenreId GROUP BY g.Name
"""

PLAYLIST_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT pt.PlaylistId, t.TrackId, t.Milliseconds
           FROM playlist_track pt JOIN track t ON pt.TrackId = t.TrackId)
SELECT p.PlaylistId, p.Name, COUNT(m.TrackId) AS Tracks, CAST(COALESCE(SUM(m.Milliseconds), 0) AS BIGINT) AS TotalMilliseconds
FROM playlist p LEFT JOIN m ON p.PlaylistId = m.PlaylistId GROUP BY p.PlaylistId, p.Name
"""

COMPOSER_CREDITS_SQL = """
WITH p AS (
  SELECT DISTINCT TrackId, regexp_replace(piece, '^\\s+|\\s+$', '', 'g') AS Composer
  FROM (SELECT TrackId, unnest(regexp_split_to_array(Composer, '[,&/]')) AS piece FROM track WHERE Composer IS NOT NULL)
)
SELECT Composer, COUNT(*) AS Tracks FROM p WHERE Composer <> '' GROUP BY Composer
"""

MEDIA_TYPE_STORAGE_SQL = """
SELECT m.MediaTypeId, m.Name, COUNT(t.TrackId) AS Tracks,
       CAST(COALESCE(SUM(t.Bytes), 0) AS BIGINT) AS TotalBytes,
       CAST(COALESCE(SUM(t.Milliseconds), 0) AS BIGINT) AS TotalMilliseconds
FROM media_type m LEFT JOIN track t ON t.MediaTypeId = m.MediaTypeId GROUP BY m.MediaTypeId, m.Name
"""


PLAYLIST_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT PlaylistId, TrackId FROM playlist_track WHERE PlaylistId IS NOT NULL AND TrackId IS NOT NULL),
s AS (SELECT PlaylistId, COUNT(*) AS n FROM m GROUP BY PlaylistId),
p AS (
  SELECT a.PlaylistId AS PlaylistA, b.PlaylistId AS PlaylistB, COUNT(*) AS SharedTracks
  FROM m a JOIN m b ON a.TrackId = b.TrackId AND a.PlaylistId < b.PlaylistId GROUP BY 1, 2
)
SELECT p.PlaylistA, p.PlaylistB, p.SharedTracks, p.SharedTracks / (sa.n + sb.n - p.SharedTracks) AS Jaccard
FROM p JOIN s sa ON sa.PlaylistId = p.PlaylistA JOIN s sb ON sb.PlaylistId = p.PlaylistB
"""


def run_playlist_overlap(spark: SparkSession, root: str) -> DataFrame:
    return playlist_overlap(Store(spark, root).playlist_track)


def run_unsold_tracks(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return unsold_tracks(s.track, s.invoice_line)


def run_catalog_by_artist(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return catalog_by_artist(s.artist, s.album, s.track)


def run_track_length_by_genre(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return track_length_by_genre(s.track, s.genre)


def run_playlist_summary(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return playlist_summary(s.playlist, s.playlist_track, s.track)


def run_composer_credits(spark: SparkSession, root: str) -> DataFrame:
    return composer_credits(Store(spark, root).track)


def run_media_type_storage(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return media_type_storage(s.track, s.media_type)

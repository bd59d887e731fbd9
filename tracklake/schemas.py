"""Declared schemas of the landed tables and column lists of the layers.

Landed documents are always read with these schemas, never inferred. The
column lists fix the shape and order of bronze, silver, the fact table and
the export.
"""

from __future__ import annotations

from pyspark.sql import types as T

ARTIST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("album", T.StructType([T.StructField("id", T.StringType())])),
    T.StructField("artists", T.ArrayType(ARTIST)),
])

ITEM = T.StructType([
    T.StructField("added_at", T.TimestampType()),
    T.StructField("track", TRACK),
])

PLAYLIST_SNAPSHOTS = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("payload", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("tracks", T.StructType([
            T.StructField("total", T.LongType()),
            T.StructField("items", T.ArrayType(ITEM)),
        ])),
    ])),
])

# The ingest's view of a playlist document: no explicit flag, no announced total.
PLAYLIST_DOCUMENTS = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("payload", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("tracks", T.StructType([
            T.StructField("items", T.ArrayType(T.StructType([
                T.StructField("added_at", T.TimestampType()),
                T.StructField("track", T.StructType([
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("popularity", T.LongType()),
                    T.StructField("album", T.StructType([T.StructField("id", T.StringType())])),
                    T.StructField("artists", T.ArrayType(ARTIST)),
                ])),
            ]))),
        ])),
    ])),
])

# Fields of one audio-features response element, in response order.
FEATURE_FIELDS = [
    ("danceability", T.DoubleType()), ("energy", T.DoubleType()), ("key", T.LongType()),
    ("loudness", T.DoubleType()), ("mode", T.LongType()), ("speechiness", T.DoubleType()),
    ("acousticness", T.DoubleType()), ("instrumentalness", T.DoubleType()),
    ("liveness", T.DoubleType()), ("valence", T.DoubleType()), ("tempo", T.DoubleType()),
    ("type", T.StringType()), ("id", T.StringType()), ("time_signature", T.LongType()),
    ("duration_ms", T.LongType()),
]
FEATURE_ELEMENT = T.StructType([T.StructField(n, t) for n, t in FEATURE_FIELDS])

AUDIO_FEATURES = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.ArrayType(FEATURE_ELEMENT)),
])

# Fields of the `track` section of an audio-analysis response, in response order.
ANALYSIS_FIELDS = [
    ("duration", T.DoubleType()), ("end_of_fade_in", T.DoubleType()),
    ("start_of_fade_out", T.DoubleType()), ("tempo_confidence", T.DoubleType()),
    ("time_signature_confidence", T.DoubleType()), ("key_confidence", T.DoubleType()),
    ("mode_confidence", T.DoubleType()), ("sample_md5", T.StringType()),
    ("offset_seconds", T.LongType()), ("window_seconds", T.LongType()),
    ("analysis_sample_rate", T.LongType()), ("analysis_channels", T.LongType()),
    ("codestring", T.StringType()), ("code_version", T.DoubleType()),
    ("echoprintstring", T.StringType()), ("echoprint_version", T.DoubleType()),
    ("synchstring", T.StringType()), ("synch_version", T.DoubleType()),
    ("rhythmstring", T.StringType()), ("rhythm_version", T.DoubleType()),
    ("key", T.LongType()), ("tempo", T.DoubleType()), ("loudness", T.DoubleType()),
    ("mode", T.LongType()), ("time_signature", T.LongType()),
]
ANALYSIS_TRACK = T.StructType([T.StructField(n, t) for n, t in ANALYSIS_FIELDS])

AUDIO_ANALYSIS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StructType([T.StructField("track", ANALYSIS_TRACK)])),
])

# Lookups with just the leaf that tells whether a response is there, and for which track.
FEATURE_IDS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
])
ANALYSIS_PRESENCE = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StructType([
        T.StructField("track", T.StructType([T.StructField("duration", T.DoubleType())])),
    ])),
])

ALBUMS = T.StructType([
    T.StructField("album_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Fields of a raw album document that the album table keeps.
ALBUM_DOCUMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("album_type", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("release_date_precision", T.StringType()),
    T.StructField("total_tracks", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("popularity", T.LongType()),
])

WATCHED_PLAYLISTS = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("added_by", T.StringType()),
])

RUN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("playlist_name", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SIGNUPS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("signed_up_at", T.TimestampType()),
])

LOGIN_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("attempted_at", T.TimestampType()),
])

REGISTRY = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("playlist_name", T.StringType()),
])

# A published run request file row.
RUN_REQUEST_FILE = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("playlist_id", T.StringType()),
    T.StructField("playlist_name", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

LANDED = {
    "playlist_snapshots": PLAYLIST_SNAPSHOTS,
    "audio_features": AUDIO_FEATURES,
    "audio_analysis": AUDIO_ANALYSIS,
    "albums": ALBUMS,
    "watched_playlists": WATCHED_PLAYLISTS,
    "run_requests": RUN_REQUESTS,
    "signups": SIGNUPS,
    "login_attempts": LOGIN_ATTEMPTS,
}

# Columns of a flattened playlist item after the playlist and snapshot keys.
TRACK_COLUMNS = ["track_id", "artist_name", "track_name", "popularity", "artist_id", "album_id"]

FEATURE_COLUMNS = [n for n, _ in FEATURE_FIELDS]

# Analysis fields that the features also carry; the feature values win.
AUDIO_OVERLAP = ["key", "tempo", "loudness", "mode", "time_signature"]
ANALYSIS_COLUMNS = [n for n, _ in ANALYSIS_FIELDS if n not in AUDIO_OVERLAP]

AUDIO_COLUMNS = FEATURE_COLUMNS + ANALYSIS_COLUMNS

BRONZE_COLUMNS = ["playlist_id"] + TRACK_COLUMNS + AUDIO_COLUMNS

# Technical columns that silver drops from bronze.
SILVER_DROPPED = [
    "codestring", "rhythm_version", "synchstring", "synch_version", "analysis_channels",
    "echoprint_version", "sample_md5", "rhythmstring", "window_seconds", "code_version",
    "analysis_sample_rate", "type", "echoprintstring", "offset_seconds", "id",
]

# Analysis lookups as far as silver keeps them, without the long texts.
SHORT_ANALYSIS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StructType([
        T.StructField("track", T.StructType([T.StructField(n, t) for n, t in ANALYSIS_FIELDS if n not in SILVER_DROPPED])),
    ])),
])

# The track fact table, in its fixed column order after playlist_id.
FACT_COLUMNS = [
    "track_id", "popularity", "danceability", "energy", "key", "loudness", "mode",
    "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "duration", "end_of_fade_in", "start_of_fade_out", "tempo_confidence",
    "time_signature_confidence", "key_confidence", "mode_confidence", "artist_id", "album_id",
]

TRACK_SCHEMA = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("artist_name", T.ArrayType(T.StringType())),
    T.StructField("track_name", T.StringType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("artist_id", T.ArrayType(T.StringType())),
    T.StructField("album_id", T.StringType()),
])

# Stored bronze rows; ``bucket`` is the storage partition column.
BRONZE_SCHEMA = T.StructType(
    [T.StructField("playlist_id", T.StringType())]
    + list(TRACK_SCHEMA.fields)
    + [T.StructField(n, t) for n, t in FEATURE_FIELDS]
    + [T.StructField(n, t) for n, t in ANALYSIS_FIELDS if n not in AUDIO_OVERLAP]
    + [T.StructField("bucket", T.IntegerType())]
)
SILVER_SCHEMA = T.StructType([f for f in BRONZE_SCHEMA if f.name not in SILVER_DROPPED])
FACT_SCHEMA = T.StructType([BRONZE_SCHEMA[c] for c in ["playlist_id", *FACT_COLUMNS, "bucket"]])
DIM_ARTISTS_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("playlist_id", "id", "artist_name")]
    + [T.StructField("bucket", T.IntegerType())]
)

# Narrow views of the playlist documents. A job reads only the leaves it
# names; the payload still reads as null exactly where it was null.
SNAPSHOT_HEADERS = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("payload", T.StructType([T.StructField("name", T.StringType())])),
])

SNAPSHOT_TRACK_IDS = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("payload", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("tracks", T.StructType([
            T.StructField("total", T.LongType()),
            T.StructField("items", T.ArrayType(T.StructType([
                T.StructField("track", T.StructType([
                    T.StructField("id", T.StringType()),
                    T.StructField("explicit", T.BooleanType()),
                ])),
            ]))),
        ])),
    ])),
])

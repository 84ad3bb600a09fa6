"""Declared schemas of the tables the jobs read and write.

Tables are always read with these schemas, never inferred, so a drifting file
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

# The seven audio features, in the order every profile reports them.
AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "valence",
)


def _fields(spec):
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


_S, _L, _I, _D, _TS, _DT = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
)

_AUDIO_SPEC = [(f, _D) for f in AUDIO_FEATURES]

# Raw chart feed as delivered: `date` is still text.
RAW_CREDIT_SCHEMA = _fields(
    [("market", _S), ("src_pos", _L), ("rank", _I), ("title", _S), ("artists", _S), ("date", _S)]
    + _AUDIO_SPEC
    + [
        ("artist_slot", _S),
        ("artist", _S),
        ("nationality_slot", _S),
        ("nationality", _S),
        ("continent", _S),
        ("points_total", _I),
        ("points_ind", _D),
        ("id", _S),
        ("song_url", _S),
        ("ingested_at", _TS),
    ]
)

# Clean credit table: identical to the feed except `date` became `chart_date`.
CREDIT_SCHEMA = T.StructType(
    [
        T.StructField("chart_date", _DT, True) if f.name == "date" else f
        for f in RAW_CREDIT_SCHEMA.fields
    ]
)

CREDIT_COLUMNS = [f.name for f in CREDIT_SCHEMA.fields]
RAW_COLUMNS = [f.name for f in RAW_CREDIT_SCHEMA.fields]

RELEASE_CRAWL_SCHEMA = _fields(
    [
        ("track_id", _S),
        ("release_date", _S),
        ("release_date_precision", _S),
        ("album_type", _S),
        ("crawled_at", _TS),
    ]
)

RELEASE_SCHEMA = _fields(
    [
        ("track_id", _S),
        ("release_date", _DT),
        ("release_date_precision", _S),
        ("album_type", _S),
        ("crawled_at", _TS),
    ]
)

HOLDOUT_SCHEMA = _fields(
    [
        ("score_id", _L),
        ("scheme", _S),
        ("model", _S),
        ("fold", _I),
        ("entry_date", _DT),
        ("label", _I),
        ("prediction", _I),
        ("score", _D),
    ]
)

# The continents a chart artist is attributed to; one indicator column each.
CONTINENTS = (
    "Africa",
    "Asia",
    "Europe",
    "Latin America",
    "Middle East",
    "North America",
    "Oceania",
)

PREPARED_SCHEMA = _fields(
    [
        ("market", _S),
        ("title", _S),
        ("id", _S),
        ("chart_date", _DT),
        ("rank", _I),
        ("continent", _S),
        ("points_total", _I),
        ("danceability", _D),
        ("energy", _D),
        ("speechiness", _D),
        ("acousticness", _D),
        ("valence", _D),
        ("superstar", T.BooleanType()),
        ("top50_counts", _L),
        ("artist_points", _D),
        ("month_label", _S),
        ("popularity", _I),
        ("popularity_lag_1", _I),
        ("popularity_lag_2", _I),
        ("popularity_lag_3", _I),
        ("target", _I),
        ("loudness_normalized", _D),
        ("instrumentalness_binary", _I),
    ]
    + [("continent_" + c.lower().replace(" ", "_"), T.BooleanType()) for c in CONTINENTS]
    + [("epoch", _L), ("release_epoch", _L)]
)

METRICS_SCHEMA = _fields(
    [
        ("scheme", _S),
        ("model", _S),
        ("fold", _I),
        ("train_start", _DT),
        ("train_end", _DT),
        ("test_start", _DT),
        ("test_end", _DT),
        ("label", _S),
        ("metric", _S),
        ("value", _D),
        ("error", _S),
    ]
)

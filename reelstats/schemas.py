"""Declared schemas of every table the jobs read or write.

Keys are noted per table. Ids are ``bigint``; scores and years are ``int``;
times are UTC timestamps.
"""

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_GENRES = T.ArrayType(T.StringType(), True)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Relational source database.
SRC_MOVIES = _struct(("id", _L), ("title", _S), ("year", _I))            # key id
SRC_GENRES = _struct(("id", _L), ("title", _S))                          # key id
SRC_MOVIE_GENRE = _struct(("movie_id", _L), ("genre_id", _L))            # no key
SRC_SCALE = _struct(("id", _I), ("feeling", _S))                         # key id (the score)
SRC_MOVIE_RATINGS = _struct(                                             # key id
    ("id", _L), ("movie_id", _L), ("rating_id", _I), ("timestamp", _L)
)

# One text line of the export file or of a relayed message.
LINES = _struct(("value", _S))
MESSAGES = _struct(("value", _S), ("arrived_at", T.TimestampType()))

# Denormalized rating row, as written to and read from the export file.
EXPORT = _struct(
    ("movie_id", _L), ("title", _S), ("year", _I), ("genres", _GENRES),
    ("rating_id", _L), ("rating_value", _I), ("feeling", _S),
    ("rated_at", T.TimestampType()),
)

# Change log row (key id).
CHANGES = _struct(
    ("id", _L), ("target", _S), ("operation", _S), ("key_value", _L), ("payload", _S)
)

# Stored keyed tables.
MOVIES = _struct(("movie_id", _L), ("title", _S), ("year", _I), ("genres", _GENRES))
RATINGS = _struct(
    ("rating_id", _L), ("movie_id", _L), ("rating_value", _I), ("feeling", _S),
    ("rated_at", T.TimestampType()),
)

MOVIE_COLUMNS = [f.name for f in MOVIES.fields]
RATING_COLUMNS = [f.name for f in RATINGS.fields]
EXPORT_COLUMNS = [f.name for f in EXPORT.fields]
CHANGE_COLUMNS = [f.name for f in CHANGES.fields]

# Change-log targets with an effect, in the order a batch applies them.
TARGET_MOVIES = "MOVIES"
TARGET_GENRE = "MOVIE_GENRE"
TARGET_RATINGS = "MOVIE_RATINGS"

"""Fixed-schema readers for tables and raw ``::`` text feeds."""
from reelstat.sources.rating_feed import (
    ingest_rating_lines,
    parse_rating_lines,
    rejected_rating_lines,
)
from reelstat.sources.tables import (
    JOINED_COLUMNS,
    LINES_SCHEMA,
    MOVIES_SCHEMA,
    RATING_COLUMNS,
    RATINGS_SCHEMA,
    load_movie_lines,
    load_movies,
    load_rating_lines,
    load_ratings,
    table_path,
)
from reelstat.sources.text import read_movies, read_ratings

__all__ = [
    "JOINED_COLUMNS",
    "LINES_SCHEMA",
    "MOVIES_SCHEMA",
    "RATING_COLUMNS",
    "RATINGS_SCHEMA",
    "load_movie_lines",
    "load_movies",
    "load_rating_lines",
    "load_ratings",
    "parse_rating_lines",
    "read_movies",
    "read_ratings",
    "table_path",
]

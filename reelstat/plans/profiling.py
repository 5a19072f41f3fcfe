"""Profiles and rankings of the development and training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import profile as P
from reelstat.operators import ranking as R
from reelstat.operators.effects import DEFAULT_KEYS
from reelstat.plans.datasets import RatingData
from reelstat.operators.prepare import enrich_ratings
from reelstat.sources.tables import JOINED_COLUMNS

DEFAULT_SEED = 1
SAMPLE_SIZE = 100
TOP_K = 10
SHRINK_LAMBDA = 3.0


def _rd(spark: SparkSession, data_dir: str) -> RatingData:
    return RatingData(spark, data_dir)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the development and validation sets."""
    sizes = _rd(spark, data_dir).split_sizes()
    rows = [(name, n, len(JOINED_COLUMNS)) for name, n in sizes.items()]
    return spark.createDataFrame(rows, "set_name string, n_rows bigint, n_cols int")


def distinct_users_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and movies of the development set."""
    return P.distinct_users_movies(_rd(spark, data_dir).dev())


def distinct_genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whole genre strings of the development set."""
    return P.distinct_genre_combinations(_rd(spark, data_dir).dev())


def single_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual genres of the development set with their movie counts."""
    return P.single_genres(_rd(spark, data_dir).dev())


def matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings against the users x movies matrix of the development set."""
    return P.matrix_density(_rd(spark, data_dir).dev())


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings per movie."""
    return P.ratings_per_key(_rd(spark, data_dir).dev(), "movie_id")


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings per user."""
    return P.ratings_per_key(_rd(spark, data_dir).dev(), "user_id")


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct movie id and title pairs of the development set."""
    rd = _rd(spark, data_dir)
    return P.movie_titles(enrich_ratings(rd.dev().select("movie_id").distinct(), rd.movies()))


def preview(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first development rows by user, movie, time and rating."""
    return P.preview(_rd(spark, data_dir).dev(), n)


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean rating and half-star share per UTC rating year (development)."""
    return P.ratings_by_year(_rd(spark, data_dir).dev())


def ratings_by_genre_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, movies and mean rating per whole genre string (development)."""
    return P.ratings_by_genre_combination(_rd(spark, data_dir).dev())


def hist_ratings_per_movie(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Histogram of log10 ratings per movie in the development set."""
    counts = P.ratings_per_key(_rd(spark, data_dir).dev(), "movie_id")
    return P.histogram(counts, "n", bins, log10=True)


def hist_ratings_per_user(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Histogram of log10 ratings per user in the development set."""
    counts = P.ratings_per_key(_rd(spark, data_dir).dev(), "user_id")
    return P.histogram(counts, "n", bins, log10=True)


def hist_movie_effect(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Histogram of the unregularized training movie effects."""
    model = _rd(spark, data_dir).train_model(0.0, DEFAULT_KEYS[:1])
    return P.histogram(model.tables["movie_id"], "effect", bins)


def hist_user_mean(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Histogram of raw training user means (with the user-count filter as executed)."""
    means = P.user_mean_rating(_rd(spark, data_dir).train())
    return P.histogram(means, "mean", bins)


def sample_users(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible sample of development users."""
    return P.sample_keys(_rd(spark, data_dir).dev(), "user_id", n, seed)


def sample_movies(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible sample of the movies rated by the sampled users."""
    rd = _rd(spark, data_dir)
    users = P.sample_keys(rd.dev(), "user_id", n, seed)
    rated = rd.dev().join(users, "user_id", "left_semi")
    return P.sample_keys(rated, "movie_id", n, seed)


def presence_matrix(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Which sampled users rated which sampled movies."""
    rd = _rd(spark, data_dir)
    users = sample_users(spark, data_dir, n, seed)
    movies = sample_movies(spark, data_dir, n, seed)
    return P.presence_matrix(rd.dev(), users, movies)


# Rankings ------------------------------------------------------------------


def _details(spark: SparkSession, data_dir: str, lam: float) -> DataFrame:
    rd = _rd(spark, data_dir)
    effect = rd.train_model(lam, DEFAULT_KEYS[:1]).tables["movie_id"]
    return R.movie_effect_details(effect, rd.movies())


def movie_effect_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularized training movie effects with counts and titles."""
    return _details(spark, data_dir, 0.0)


def best_movies(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The movies with the highest unregularized effects."""
    return R.rank_effects(_details(spark, data_dir, 0.0), k, ascending=False)


def worst_movies(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The movies with the lowest unregularized effects."""
    return R.rank_effects(_details(spark, data_dir, 0.0), k, ascending=True)


_WITH_N = ("movie_id", "title", "effect", "n")


def best_movies_with_counts(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Best unregularized effects with their training counts."""
    return R.rank_effects(_details(spark, data_dir, 0.0), k, False, _WITH_N)


def worst_movies_with_counts(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Worst unregularized effects with their training counts."""
    return R.rank_effects(_details(spark, data_dir, 0.0), k, True, _WITH_N)


def best_movies_regularized(spark: SparkSession, data_dir: str, k: int = TOP_K, lam: float = SHRINK_LAMBDA) -> DataFrame:
    """Highest shrunken movie effects with titles and counts."""
    return R.rank_effects(_details(spark, data_dir, lam), k, False, _WITH_N)


def worst_movies_regularized(spark: SparkSession, data_dir: str, k: int = TOP_K, lam: float = SHRINK_LAMBDA) -> DataFrame:
    """Lowest shrunken movie effects with titles and counts."""
    return R.rank_effects(_details(spark, data_dir, lam), k, True, _WITH_N)


def shrinkage_table(spark: SparkSession, data_dir: str, lam: float = SHRINK_LAMBDA) -> DataFrame:
    """Each training movie's effect before and after shrinkage."""
    rd = _rd(spark, data_dir)
    mu, _ = rd.train_mean()
    return R.shrinkage_table(rd.train(), mu, lam)

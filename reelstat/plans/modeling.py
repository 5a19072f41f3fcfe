"""Model fitting, scoring and tuning jobs over a data folder.

Training and test sets come from ``RatingData.train_test_split``; the final
model is refitted on the whole development set and scored once on the
validation set. Every job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.effects import attach_effects as effect_columns
from reelstat.operators.effects import (
    DEFAULT_KEYS,
    EffectsModel,
    effect_column,
    model_rows,
    predict,
)
from reelstat.operators.evaluate import rmse as rmse_of
from reelstat.operators.prepare import with_year
from reelstat.operators.profile import active_user_mean_rating as active_means
from reelstat.operators.profile import user_mean_rating as user_means
from reelstat.operators.tuning import (
    DEFAULT_LAMBDAS,
    best_lambda as best_of_curves,
    score_effect_grid,
)
from reelstat.plans.datasets import FINAL_LAMBDA, RatingData

# Result labels of the candidate models, in the order of the results table.
METHOD_MEAN = "Just the average"
METHOD_MOVIE = "Movie Effect Model"
METHOD_MOVIE_USER = "Movie + User Effects Model"
METHOD_MOVIE_REG = "Regularized Movie Effect Model"
METHOD_MOVIE_USER_REG = "Regularized Movie + User Effect Model"
METHOD_MOVIE_USER_GENRE = "Movie + User + Genre Effects Model"
METHOD_MOVIE_USER_GENRE_REG = "Regularized Movie + User + Genre Effect Model"
METHOD_FOUR = "Movie + User + Genre + Year Effects Model"
METHOD_FOUR_REG = "Regularized Movie + User + Genre + Year Effect Model"
METHOD_FINAL = "Final Validation (lam 5)"

MOVIE_LAMBDA = 3.0


def data(spark: SparkSession, data_dir: str) -> RatingData:
    return RatingData(spark, data_dir)


def _effect(spark: SparkSession, data_dir: str, lam: float, depth: int) -> DataFrame:
    model = data(spark, data_dir).train_model(lam, DEFAULT_KEYS[:depth])
    key = DEFAULT_KEYS[depth - 1]
    return model.tables[key].select(key, "effect", "n")


# Effects on training -------------------------------------------------------


def movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean deviation of each movie's training ratings from the training mean."""
    return _effect(spark, data_dir, 0.0, 1)


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual of each user after the movie effect."""
    return _effect(spark, data_dir, 0.0, 2)


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual of each whole genre combination after movie and user effects."""
    return _effect(spark, data_dir, 0.0, 3)


def year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual of each UTC rating year after movie, user and genre effects."""
    return _effect(spark, data_dir, 0.0, 4)


def movie_effect_regularized(spark: SparkSession, data_dir: str, lam: float = MOVIE_LAMBDA) -> DataFrame:
    """Shrunken movie effects, ``sum(r - mu) / (n + lam)``."""
    return _effect(spark, data_dir, lam, 1)


def user_effect_regularized(spark: SparkSession, data_dir: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Shrunken user effects after shrunken movie effects at the same penalty."""
    return _effect(spark, data_dir, lam, 2)


def genre_effect_regularized(spark: SparkSession, data_dir: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Shrunken genre-combination effects after shrunken movie and user effects."""
    return _effect(spark, data_dir, lam, 3)


def year_effect_regularized(spark: SparkSession, data_dir: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Shrunken rating-year effects after the three other shrunken effects."""
    return _effect(spark, data_dir, lam, 4)


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mu, n``: the mean training rating, the simplest predictor."""
    mu, n = data(spark, data_dir).train_mean()
    return spark.createDataFrame([(mu, n)], "mu double, n bigint")


def user_mean_rating(spark: SparkSession, data_dir: str, min_users: int = 100) -> DataFrame:
    """Raw mean rating per training user, with the user-count filter as executed."""
    rd = data(spark, data_dir)
    return user_means(rd.train(), min_users, materialize=rd.ws.materializer("profiles/train"))


def active_user_mean_rating(spark: SparkSession, data_dir: str, min_ratings: int = 100) -> DataFrame:
    """Mean rating and count of training users with at least ``min_ratings`` ratings."""
    return active_means(data(spark, data_dir).train(), min_ratings)


# Test error of the candidate models ----------------------------------------


def _test_rmse(spark: SparkSession, data_dir: str, method: str, lam: float, depth: int) -> DataFrame:
    rd = data(spark, data_dir)
    if depth == 0:
        mu, n = rd.train_mean()
        scored = rd.test().withColumn("prediction", F.lit(mu).cast("double"))
    else:
        model = rd.train_model(lam, DEFAULT_KEYS[:depth])
        test = with_year(rd.test()) if depth == 4 else rd.test()
        scored = predict(model, test)
    return rmse_of(scored).select(F.lit(method).alias("method"), "rmse")


def rmse_mean_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of predicting the training mean for every row."""
    return _test_rmse(spark, data_dir, METHOD_MEAN, 0.0, 0)


def rmse_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of mean plus the movie effect."""
    return _test_rmse(spark, data_dir, METHOD_MOVIE, 0.0, 1)


def rmse_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of mean plus movie and user effects."""
    return _test_rmse(spark, data_dir, METHOD_MOVIE_USER, 0.0, 2)


def rmse_movie_regularized(spark: SparkSession, data_dir: str, lam: float = MOVIE_LAMBDA) -> DataFrame:
    """Test error of mean plus the shrunken movie effect."""
    return _test_rmse(spark, data_dir, METHOD_MOVIE_REG, lam, 1)


def rmse_movie_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of mean plus movie, user and genre-combination effects."""
    return _test_rmse(spark, data_dir, METHOD_MOVIE_USER_GENRE, 0.0, 3)


def rmse_movie_user_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of mean plus all four unregularized effects."""
    return _test_rmse(spark, data_dir, METHOD_FOUR, 0.0, 4)


def attach_effects(spark: SparkSession, data_dir: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Every test row with its four shrunken training effects side by side."""
    rd = data(spark, data_dir)
    model = rd.train_model(lam, DEFAULT_KEYS)
    test = with_year(rd.test()).select("user_id", "movie_id", "genres", "year")
    cols = [effect_column(k) for k in DEFAULT_KEYS]
    return effect_columns(test, model).select("user_id", "movie_id", "genres", "year", *cols)


# Tuning --------------------------------------------------------------------


def tuning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """``depth, lam, n, n_missing, rmse`` for depths 0-4 from one fit and one pass.

    The curves are written once to the workspace; every sweep, the best
    penalties and the results table read them.
    """
    rd = data(spark, data_dir)
    persisted: list[DataFrame] = []

    def release() -> None:
        for rows in persisted:
            rows.unpersist()

    def build() -> DataFrame:
        mu, tables = rd.train_grid(DEFAULT_KEYS, persisted=persisted)
        test = with_year(rd.test())
        return score_effect_grid(test, mu, tables, DEFAULT_KEYS, DEFAULT_LAMBDAS, [0, 1, 2, 3, 4])

    return rd.ws.table("results/tuning_curves", build, on_written=release)


def _sweep(spark: SparkSession, data_dir: str, depth: int) -> DataFrame:
    curves = tuning_curves(spark, data_dir)
    return curves.where(F.col("depth") == depth).select("lam", "rmse")


def sweep_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of shrunken movie and user effects for each penalty of the grid."""
    return _sweep(spark, data_dir, 2)


def sweep_movie_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of shrunken movie, user and genre effects for each penalty."""
    return _sweep(spark, data_dir, 3)


def sweep_movie_user_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of all four shrunken effects for each penalty."""
    return _sweep(spark, data_dir, 4)


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best penalty of the two-, three- and four-effect curves."""
    curves = tuning_curves(spark, data_dir).where(F.col("depth") >= 2)
    return best_of_curves(curves).select(
        F.col("depth").cast("int").alias("depth"), "lam", "rmse"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results table: test error of the nine candidate models, in order.

    All nine come from one whole-grid fit and one scoring pass: the
    unregularized models are the penalty-0 points, the shrunken movie model is
    the penalty-3 point of depth 1, and the tuned models are curve minima.
    The table is written to the workspace.
    """
    rd = data(spark, data_dir)

    def build() -> DataFrame:
        curves = tuning_curves(spark, data_dir)
        best = best_of_curves(curves.where(F.col("depth") >= 2))
        point = curves.select("depth", "lam", "rmse")
        picks = [
            (1, METHOD_MEAN, 0, 0.0),
            (2, METHOD_MOVIE, 1, 0.0),
            (3, METHOD_MOVIE_USER, 2, 0.0),
            (4, METHOD_MOVIE_REG, 1, MOVIE_LAMBDA),
            (6, METHOD_MOVIE_USER_GENRE, 3, 0.0),
            (8, METHOD_FOUR, 4, 0.0),
        ]
        spec = spark.createDataFrame(picks, "step int, method string, depth int, lam double")
        fixed = spec.join(point, ["depth", "lam"], "left").select("step", "method", "rmse")
        tuned = spark.createDataFrame(
            [(5, METHOD_MOVIE_USER_REG, 2), (7, METHOD_MOVIE_USER_GENRE_REG, 3), (9, METHOD_FOUR_REG, 4)],
            "step int, method string, depth int",
        )
        tuned = tuned.join(best, "depth", "left").select("step", "method", "rmse")
        return fixed.unionByName(tuned)

    return rd.ws.table("results/model_comparison", build).select("step", "method", "rmse")


# Final model ---------------------------------------------------------------


def final_model(spark: SparkSession, data_dir: str, lam: float = FINAL_LAMBDA) -> EffectsModel:
    return data(spark, data_dir).final_model(lam)


def fit_final_model(spark: SparkSession, data_dir: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """The final model as ``kind, key, effect, n`` rows (mean first).

    Fitting writes the development and validation sets, the mean and each
    effect table to the workspace; the penalty is part of the model's name.
    """
    return model_rows(final_model(spark, data_dir, lam))


def predict_ratings(spark: SparkSession, data_dir: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Validation rows scored by the final model (NULL where an effect is missing)."""
    rd = data(spark, data_dir)
    model = rd.final_model(lam)
    rows = with_year(rd.validation()).select("user_id", "movie_id", "rating", "ts", "genres", "year")
    return predict(model, rows).select(
        "user_id", "movie_id", "rating", "ts", "genres", "year", "prediction"
    )


def rmse(spark: SparkSession, data_dir: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """``n, n_missing, rmse`` of the final model on the validation set."""
    return rmse_of(predict_ratings(spark, data_dir, lam))


def final_validation_rmse(spark: SparkSession, data_dir: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """The headline result: validation error of the four-effect model at penalty 5.

    Builds the development and validation sets, fits on development only, and
    scores the validation set once.
    """
    return rmse(spark, data_dir, lam).select("rmse")

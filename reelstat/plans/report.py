"""The whole batch job: from ratings and catalogue to the results table.

Stages, each a written table of the workspace (so a stopped run resumes from
the last table it wrote, and later jobs reuse them):

1. read ``ratings`` and ``movies`` with fixed schemas, validate the rating log
   (counts written as a table; limits exceeded are logged, or fail the run
   with ``fail_on_quality=True``) and join them;
2. ``validation_split`` (dev and validation tables) and
   ``train_test_split`` (train and test tables);
3. profile tables of the development set;
4. whole-grid effect tables on training and the results table
   (``model_comparison``);
5. the final model refitted on development, scored once on validation.

The output is the nine rows of the results table followed by step 10, the
final validation error. The validation set influences only step 10.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import profile as P
from reelstat.operators.quality import check_quality, ratings_quality_report
from reelstat.plans import modeling
from reelstat.plans.datasets import FINAL_LAMBDA, RatingData

PROFILE_TABLES = {
    "ratings_per_movie": lambda dev: P.ratings_per_key(dev, "movie_id"),
    "ratings_per_user": lambda dev: P.ratings_per_key(dev, "user_id"),
    "ratings_by_year": P.ratings_by_year,
    "ratings_by_genre_combination": P.ratings_by_genre_combination,
    "distinct_users_movies": P.distinct_users_movies,
    "matrix_density": P.matrix_density,
}


def rating_model_report(
    spark: SparkSession, data_dir: str, lam: float = FINAL_LAMBDA, fail_on_quality: bool = False
) -> DataFrame:
    """Results table of the nine candidate models plus the final validation error."""
    rd = RatingData(spark, data_dir)
    quality = rd.ws.table(
        "profiles/ratings_quality", lambda: ratings_quality_report(rd.ratings(), rd.movies())
    )
    check_quality(quality, fail=fail_on_quality)
    rd.validation_split()
    rd.train_test_split()
    dev = rd.dev()
    for name, build in PROFILE_TABLES.items():
        rd.ws.table(f"profiles/{name}", lambda build=build: build(dev))
    results = modeling.model_comparison(spark, data_dir)
    final = rd.ws.table(
        f"results/final_validation_lam{lam:g}",
        lambda: modeling.final_validation_rmse(spark, data_dir, lam),
    )
    step10 = final.select(
        F.lit(10).alias("step"), F.lit(modeling.METHOD_FINAL).alias("method"), "rmse"
    )
    return results.unionByName(step10)

"""The shared datasets of the rating analysis, as written tables.

``RatingData`` is the entry point of every job over a data folder holding
``ratings.parquet`` and ``movies.parquet``. It builds, writes once and then
reuses:

* the joined ratings (ratings with title and genres; computed, not stored);
* ``validation_split``: 90/10, cold validation rows returned to development,
  written partitioned by ``split`` (a ``dev`` and a ``validation`` table).
  Genres are stored with each rating; titles are wide and looked up by the
  jobs that read them;
* ``train_test_split``: development split 80/20, cold test rows dropped,
  written partitioned by ``split`` (a ``train`` and a ``test`` table);
* the fitted models: the final model on development, models on training at
  fixed penalties, and the whole-grid effect tables used for tuning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.effects import (
    DEFAULT_KEYS,
    EffectsModel,
    fit_effects,
    global_mean,
)
from reelstat.operators.prepare import enrich_ratings, with_year
from reelstat.operators.split import label_split, mark_holdout
from reelstat.operators.tuning import DEFAULT_LAMBDAS, fit_effect_grid
from reelstat.plans.workspace import Workspace
from reelstat.sources.tables import (
    JOINED_COLUMNS,
    RATING_COLUMNS,
    load_movies,
    load_ratings,
    table_path,
)

VALIDATION_SALT = "1:validation"
VALIDATION_PERCENT = 10
TEST_SALT = "1:test"
TEST_PERCENT = 20
FINAL_LAMBDA = 5.0


class RatingData:
    """Splits and models of one ratings/movies pair, backed by a workspace."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        workspace: Workspace | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.ws = workspace or Workspace.for_inputs(
            spark,
            {
                "ratings": table_path(data_dir, "ratings"),
                "movies": table_path(data_dir, "movies"),
            },
            {"validation": [VALIDATION_SALT, VALIDATION_PERCENT], "test": [TEST_SALT, TEST_PERCENT]},
        )

    # Inputs -------------------------------------------------------------

    def ratings(self) -> DataFrame:
        return load_ratings(self.spark, self.data_dir)

    def movies(self) -> DataFrame:
        return load_movies(self.spark, self.data_dir)

    def joined(self) -> DataFrame:
        return enrich_ratings(self.ratings(), self.movies())

    # Splits --------------------------------------------------------------

    def _from_marked(
        self,
        name: str,
        source: Callable[[], DataFrame],
        salt: str,
        percent: int,
        label: Callable[[DataFrame], DataFrame] = lambda marked: marked,
        partition_by: str | None = None,
    ) -> DataFrame:
        """``label`` of ratings with their ``stratum`` and ``is_holdout``, written once.

        The rows with their buckets are read for the bucket counts and for the marks, so they
        are persisted (memory, then local disk) for the one write. Spark
        recomputes lost blocks from lineage if an executor goes away.
        """
        kept: list[DataFrame] = []

        def keep(frame: DataFrame, _: str) -> DataFrame:
            kept.append(frame.persist(StorageLevel.MEMORY_AND_DISK))
            return kept[-1]

        def release() -> None:
            for frame in kept:
                frame.unpersist()

        def build() -> DataFrame:
            return label(mark_holdout(source(), salt, percent, materialize=keep))

        return self.ws.table(name, build, partition_by, on_written=release)

    def _with_titles(self, split: DataFrame) -> DataFrame:
        """A stored split with the titles of its movies.

        Grouping by ``movie_id`` tells Spark that ids are unique, so it leaves
        the join out of every plan that doesn't read ``title``.
        """
        titles = self.movies().groupBy("movie_id").agg(F.max("title").alias("title"))
        return split.join(titles, "movie_id", "left").select(*JOINED_COLUMNS, "split")

    def marked_ratings(self) -> DataFrame:
        """The rating log with ``stratum`` and ``is_holdout``: a tenth of each stratum is held out."""
        return self._from_marked("marked_ratings", self.ratings, VALIDATION_SALT, VALIDATION_PERCENT)

    def validation_split(self) -> DataFrame:
        """The 90/10 split; the row counts of both sets are stored with it."""

        def build() -> DataFrame:
            labelled = label_split(self.marked_ratings(), cold="return", keep_label="dev", holdout_label="validation")
            return enrich_ratings(labelled, self.movies()).drop("title")

        split = self._with_titles(self.ws.table("validation_split", build, partition_by="split"))
        self.ws.table("validation_split_counts", lambda: split.groupBy("split").count())
        return split

    def split_sizes(self) -> dict[str, int]:
        """The stored numbers of rows of the development and the validation set."""
        self.validation_split()
        counts = self.ws.table("validation_split_counts", self.validation_split)
        return {"dev": 0, "validation": 0} | {r["split"]: r["count"] for r in counts.collect()}

    def dev(self) -> DataFrame:
        return self.validation_split().where(F.col("split") == "dev").select(*JOINED_COLUMNS)

    def validation(self) -> DataFrame:
        return (
            self.validation_split()
            .where(F.col("split") == "validation")
            .select(*JOINED_COLUMNS)
        )

    def train_test_split(self) -> DataFrame:
        """The 80/20 split of the development set."""

        def label(marked: DataFrame) -> DataFrame:
            return label_split(marked, cold="drop", keep_label="train", holdout_label="test")

        dev = lambda: self.dev().drop("title")
        return self._with_titles(self._from_marked("train_test_split", dev, TEST_SALT, TEST_PERCENT, label, "split"))

    def train(self) -> DataFrame:
        return self.train_test_split().where(F.col("split") == "train").select(*JOINED_COLUMNS)

    def test(self) -> DataFrame:
        return self.train_test_split().where(F.col("split") == "test").select(*JOINED_COLUMNS)

    # Means ----------------------------------------------------------------

    def _mean(self, name: str, df: DataFrame) -> tuple[float | None, int]:
        def build() -> dict:
            mu, n = global_mean(df)
            return {"mu": mu, "n": n}

        s = self.ws.scalars(name, build)
        return s["mu"], int(s["n"])

    def train_mean(self) -> tuple[float | None, int]:
        return self._mean("train_mean", self.train())

    def dev_mean(self) -> tuple[float | None, int]:
        return self._mean("dev_mean", self.dev())

    # Models ---------------------------------------------------------------

    def _model(
        self, name: str, df: DataFrame, mean: tuple[float | None, int], lam: float, keys: Sequence[str]
    ) -> EffectsModel:
        mu, n = mean
        if mu is None:
            raise ValueError(f"{name}: no rows to fit on")
        source = with_year(df) if "year" in keys else df
        model = fit_effects(
            source, keys, lam, mu=mu, n=n, materialize=self.ws.materializer(name)
        )
        # The model's scalars and penalty are stored beside its effect tables.
        self.ws.scalars(
            f"{name}/model",
            lambda: {"mu": model.mu, "n": model.n, "lam": model.lam, "keys": list(model.keys)},
        )
        return model

    def train_model(self, lam: float, keys: Sequence[str] = DEFAULT_KEYS) -> EffectsModel:
        """Effects fitted on training at one penalty (tables shared by prefixes)."""
        return self._model(f"train_model_lam{lam:g}", self.train(), self.train_mean(), lam, keys)

    def final_model(self, lam: float = FINAL_LAMBDA) -> EffectsModel:
        """The four-effect model refitted on the whole development set."""
        return self._model(f"final_model_lam{lam:g}", self.dev(), self.dev_mean(), lam, DEFAULT_KEYS)

    def train_grid(
        self,
        keys: Sequence[str] = DEFAULT_KEYS,
        lams: Sequence[float] = DEFAULT_LAMBDAS,
        persisted: list[DataFrame] | None = None,
    ) -> tuple[float, dict[str, DataFrame]]:
        """Whole-grid effect tables on training (``effects`` arrays per key); for ``persisted`` see ``fit_effect_grid``."""
        mu, _ = self.train_mean()
        if mu is None:
            raise ValueError("train_grid: no rows to fit on")
        tag = "grid_" + "_".join(f"{l:g}" for l in lams) if tuple(lams) != DEFAULT_LAMBDAS else "grid"
        source = with_year(self.train()) if "year" in keys else self.train()
        return fit_effect_grid(source, keys, lams, mu=mu, materialize=self.ws.materializer(tag), persisted=persisted)


"""The ordered additive rating model.

``prediction = mu + b_movie + b_user + b_genres + b_year``, where each effect is
fitted once, in that order, on the residual of the mean and of the effects
before it::

    b[key] = sum(rating - mu - earlier effects) / (n[key] + lam)

``lam = 0`` gives plain group means. ``mu`` is never shrunk, and no effect is
refitted, so this is neither joint ridge regression nor ALS.

Every fit is a ``groupBy`` with map-side partial aggregation, so a movie that
holds a third of all ratings costs no more than any other key. Effect tables
are looked up with left joins; when a table is materialized as Parquet its
file size lets Spark broadcast it only when it is small and use a shuffled
join (with adaptive skew splitting) when it is not.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_KEYS = ("movie_id", "user_id", "genres", "year")

EFFECT_COLUMNS = {"movie_id": "b_i", "user_id": "b_u", "genres": "b_g", "year": "b_y"}

KIND_OF_KEY = {"movie_id": "movie", "user_id": "user", "genres": "genres", "year": "year"}

# Keys that are never NULL can use a plain equi-join; the others are matched
# NULL-safely so that a NULL key is a key of its own.
NON_NULL_KEYS = frozenset({"movie_id", "user_id"})

Materialize = Callable[[DataFrame, str], DataFrame]


def effect_column(key: str) -> str:
    return EFFECT_COLUMNS.get(key, f"b_{key}")


@dataclass
class EffectsModel:
    """The global mean and one effect table ``(key, effect, n)`` per key."""

    mu: float
    n: int
    lam: float
    keys: tuple[str, ...]
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def prefix(self, depth: int) -> EffectsModel:
        """The model made of the first ``depth`` effects (a valid smaller model)."""
        keys = self.keys[:depth]
        return EffectsModel(self.mu, self.n, self.lam, keys, {k: self.tables[k] for k in keys})


def global_mean(df: DataFrame, col: str = "rating") -> tuple[float | None, int]:
    """Mean and row count of ``col``: two scalars for the driver."""
    row = df.agg(F.avg(col).alias("mu"), F.count(F.lit(1)).alias("n")).first()
    return row["mu"], int(row["n"])


def lookup(df: DataFrame, table: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Left-join one column of a keyed table onto ``df`` (NULL-safe where needed)."""
    k = f"_lookup_{key}"
    t = table.select(F.col(key).alias(k), F.col(value).alias(alias))
    if key in NON_NULL_KEYS:
        cond = F.col(key) == F.col(k)
    else:
        cond = F.col(key).eqNullSafe(F.col(k))
    return df.join(t, cond, "left").drop(k)


def fit_effect(
    scored: DataFrame, key: str, residual: Column, lam: float, first: bool, mu: float
) -> DataFrame:
    """One shrunken group effect ``(key, effect, n)`` of a residual."""
    lam_lit = F.lit(float(lam))
    if first:
        # Half-star sums are exact, so subtract n * mu once instead of per row.
        agg = scored.groupBy(key).agg(
            F.sum("rating").alias("_s"), F.count(F.lit(1)).alias("n")
        )
        effect = (F.col("_s") - F.col("n") * F.lit(mu)) / (F.col("n") + lam_lit)
    else:
        agg = scored.groupBy(key).agg(
            F.sum(residual).alias("_s"), F.count(F.lit(1)).alias("n")
        )
        effect = F.col("_s") / (F.col("n") + lam_lit)
    return agg.select(key, effect.alias("effect"), F.col("n").cast("long").alias("n"))


def fit_effects(
    train: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    lam: float = 5.0,
    mu: float | None = None,
    n: int | None = None,
    materialize: Materialize | None = None,
) -> EffectsModel:
    """Fit ``mu`` and the effects of ``keys`` in order, all with penalty ``lam``."""
    if mu is None or n is None:
        mu, n = global_mean(train)
    if mu is None:
        raise ValueError("cannot fit a rating model on an empty training set")
    tables: dict[str, DataFrame] = {}
    for i, key in enumerate(keys):
        scored = train
        residual = F.col("rating") - F.lit(mu)
        for prev in keys[:i]:
            alias = f"_prev_{effect_column(prev)}"
            scored = lookup(scored, tables[prev], prev, "effect", alias)
            residual = residual - F.col(alias)
        table = fit_effect(scored, key, residual, lam, first=(i == 0), mu=mu)
        if materialize is not None:
            table = materialize(table, f"effect_{KIND_OF_KEY.get(key, key)}")
        tables[key] = table
    return EffectsModel(float(mu), int(n), float(lam), tuple(keys), tables)


def attach_effects(df: DataFrame, model: EffectsModel) -> DataFrame:
    """Add one column per effect (``b_i, b_u, b_g, b_y``); NULL where a key has none."""
    out = df
    for key in model.keys:
        out = lookup(out, model.tables[key], key, "effect", effect_column(key))
    return out


def predict(
    model: EffectsModel,
    df: DataFrame,
    unseen: str = "null",
    keep_effects: bool = False,
) -> DataFrame:
    """Add ``prediction = mu + effects`` (unclipped) and ``hit_count``.

    ``unseen='null'`` (the default) gives a NULL prediction when any effect is
    missing, so an error measure cannot silently skip the row;
    ``unseen='zero'`` treats a missing effect as 0, for serving.
    """
    if unseen not in ("null", "zero"):
        raise ValueError("unseen must be 'null' or 'zero'")
    out = attach_effects(df, model)
    cols = [effect_column(k) for k in model.keys]
    total: Column = F.lit(model.mu)
    hits: Column = F.lit(0)
    for c in cols:
        term = F.col(c) if unseen == "null" else F.coalesce(F.col(c), F.lit(0.0))
        total = total + term
        hits = hits + F.col(c).isNotNull().cast("int")
    out = out.withColumn("prediction", total).withColumn("hit_count", hits.cast("int"))
    if not keep_effects:
        out = out.drop(*cols)
    return out


def model_rows(model: EffectsModel) -> DataFrame:
    """The model as ``(kind, key, effect, n)`` rows, keys as text.

    The first row is ``('mu', NULL, mu, n)``; ids and years are written in
    decimal and genres unchanged.
    """
    spark = next(iter(model.tables.values())).sparkSession if model.tables else None
    if spark is None:
        raise ValueError("a model without effect tables has no rows to show")
    mu_row = spark.createDataFrame(
        [("mu", None, float(model.mu), int(model.n))],
        "kind string, key string, effect double, n bigint",
    )
    parts = [mu_row]
    for key in model.keys:
        parts.append(
            model.tables[key].select(
                F.lit(KIND_OF_KEY.get(key, key)).alias("kind"),
                F.col(key).cast("string").alias("key"),
                F.col("effect").cast("double").alias("effect"),
                F.col("n").cast("long").alias("n"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

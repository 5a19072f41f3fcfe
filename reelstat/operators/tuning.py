"""Penalty tuning over a whole grid in one fit and one scoring pass.

Refitting the model once per penalty would cost one grouped aggregation per
effect and per grid value. Three facts remove that:

1. An effect table can hold an array with one effect per penalty: a single
   ``groupBy`` computes one ``sum`` per grid value.
2. No effect depends on a later one, so each smaller model is a prefix of the
   four-effect model: one fit yields every depth.
3. Genres and years have few values. The residual sums by each of them and the
   number of ratings by combination give both effects, so the ratings are read
   once for the two.

Effects of users for a whole grid take far more room than the ratings they come
from. They are never written or shuffled: each task sums them up where a shuffle
of the narrow ratings has brought a user together, and uses them there. Ratings
that ``gather`` keeps by user serve all such steps with one shuffle.

Scoring explodes each test row into one row per model depth and penalty (inside
the stage, before the partial aggregation). A loop over one short expression is
compiled to machine code; the same terms written out for all penalties make a
method that the JVM only interprets, many times slower.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.effects import (
    DEFAULT_KEYS,
    KIND_OF_KEY,
    effect_column,
    global_mean,
    lookup,
)

# The penalty grid 0, 0.25, ..., 10 (41 values, exact in binary).
DEFAULT_LAMBDAS = tuple(i / 4 for i in range(41))

Materialize = Callable[[DataFrame, str], DataFrame]


def _hot_keys(keyed: DataFrame, key: str, parts: int) -> list:
    """The keys of more than one in ``parts`` rows, without a shuffle of all keys.

    ``freqItems`` misses none of them but may name others, so those it names are counted.
    """
    named = keyed.stat.freqItems([key], max(1 / parts, 1e-4)).first()[0]
    if not named:
        return []
    counts = keyed.where(F.col(key).isin(named)).groupBy(key).count()
    return [r[key] for r in counts.where(F.col("count") > keyed.count() / parts).collect()]


def _sums_by_key(rows: DataFrame, keyed: DataFrame, key: str, sums: Sequence[Column]) -> DataFrame:
    """``sums`` of each group, where there are many groups and the sums are wide.

    The narrow rows are shuffled instead of partial sums, except those of keys
    that hold more rows than an average partition: there are at most as many such
    keys as partitions, and their sums are taken in all tasks first.
    ``keyed`` has the keys of the same rows and costs less to read.
    """
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = _hot_keys(keyed.select(key), key, parts)
    hot = F.broadcast(rows.sparkSession.createDataFrame([(k,) for k in found], rows.select(key).schema))
    own_partition = rows.join(hot, key, "left_anti").repartition(parts, key).groupBy(key).agg(*sums)
    if not found:
        return own_partition
    return own_partition.unionByName(rows.join(hot, key, "left_semi").groupBy(key).agg(*sums))


def gather(rows: DataFrame, key: str) -> tuple[DataFrame, bool]:
    """``rows`` persisted with all rows of a key in one partition, so that grouping and joining by it shuffle nothing.

    False comes with them if some key holds more rows than an average
    partition; they are then persisted as they lie. The caller unpersists them.
    """
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    gathered = not _hot_keys(rows.select(key), key, parts)
    return (rows.repartition(parts, key) if gathered else rows).persist(StorageLevel.MEMORY_AND_DISK), gathered


def fit_effect_grid(
    train: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    lams: Sequence[float] = DEFAULT_LAMBDAS,
    mu: float | None = None,
    materialize: Materialize | None = None,
    persisted: list[DataFrame] | None = None,
) -> tuple[float, dict[str, DataFrame]]:
    """Fit every effect for every penalty: tables ``(key, effects array, n)``.

    ``effects[j]`` is the effect at ``lams[j]``, fitted on residuals of the
    earlier effects at the same ``lams[j]``. The first two keys may have any
    number of values; the second one's table is computed where it is used. All
    later keys should have few values, as their tables are sent to every task.
    The first table also has ``total``, from which ``first_effect`` gives its effects.
    With a list ``persisted``, the ratings are persisted for all uses of the second
    table and added to it; unpersist them after the last use.
    """
    if mu is None:
        mu, _ = global_mean(train)
    if mu is None:
        raise ValueError("cannot tune a rating model on an empty training set")
    first, *others = keys
    n = F.count(F.lit(1)).alias("n")
    totals = train.groupBy(first).agg((F.sum("rating") - n * F.lit(mu)).alias("total"), n)
    totals = _kept(totals, f"grid_totals_{KIND_OF_KEY.get(first, first)}", materialize)
    table = _shrunk(totals.select("*", *[F.col("total").alias(f"_s{j}") for j in range(len(lams))]), first, lams, "total")
    tables = {first: _kept(table, f"grid_{KIND_OF_KEY.get(first, first)}", materialize)}
    if not others:
        return float(mu), tables
    rows, gathered = with_first_total(train, totals, first).select(*others, "rating", "_first"), False
    if persisted is not None:
        rows, gathered = gather(rows, others[0])
        persisted.append(rows)
    keyed = train if persisted is None else rows
    return float(mu), tables | fit_later_effects(rows, others, lams, mu, materialize, None if gathered else keyed)


def _kept(table: DataFrame, name: str, materialize: Materialize | None) -> DataFrame:
    return table if materialize is None else materialize(table, name)


def _shrunk(sums: DataFrame, key: str, lams: Sequence[float], *more: str) -> DataFrame:
    """The effects from the residual sums ``_s0, _s1, ...`` of each group."""
    effects = F.array(*[F.col(f"_s{j}") / (F.col("n") + F.lit(float(lam))) for j, lam in enumerate(lams)])
    return sums.select(key, effects.alias("effects"), F.col("n").cast("long").alias("n"), *more)


def fit_later_effects(
    rows: DataFrame,
    keys: Sequence[str],
    lams: Sequence[float],
    mu: float,
    materialize: Materialize | None = None,
    keyed: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The tables of ``fit_effect_grid`` for all keys but the first, whose effects come from ``_first`` of each row.

    ``keyed`` has the keys of the same rows and costs less to read. Without it,
    all rows of each value of the first of ``keys`` must lie in one partition.
    """
    second, *rest = keys
    steps = range(len(lams))
    n = F.count(F.lit(1)).alias("n")
    rows = rows.select(*keys, (F.col("rating") - F.lit(mu)).alias("_residual"), "_first")
    left = [F.col("_residual") - first_effect(lam) for lam in lams]
    sums = [*[F.sum(left[j]).alias(f"_s{j}") for j in steps], n]
    narrow = rows.select(second, "_residual", "_first")
    by_second = narrow.groupBy(second).agg(*sums) if keyed is None else _sums_by_key(narrow, keyed, second, sums)
    tables = {second: _shrunk(by_second, second, lams)}
    if not rest:
        return tables

    cells = _kept(rows.groupBy(*rest).agg(n), "grid_counts_" + "_".join(rest), materialize)
    rows = lookup(rows, tables[second], second, "effects", "_second")
    sums = [F.sum(left[j] - F.get("_second", F.lit(j))).alias(f"_s{j}") for j in steps]
    by_value = rows.groupingSets([[key] for key in rest], *rest).agg(F.grouping_id().alias("_set"), *sums, n)
    by_value = _kept(by_value, "grid_sums_" + "_".join(rest), materialize)
    explained = [F.lit(0.0)] * len(lams)
    for i, key in enumerate(rest):
        # In the number of a grouping set, the bits of its own keys are 0 and the first key's bit is the highest.
        own = by_value.where(F.col("_set") == (1 << len(rest)) - 1 - (1 << (len(rest) - 1 - i)))
        if i:
            # What the effects before this one explain is taken off.
            off = cells.groupBy(key).agg(*[F.sum(F.col("n") * explained[j]).alias(f"_e{j}") for j in steps])
            off = off.select(F.col(key).alias("_key"), *[f"_e{j}" for j in steps])
            own = own.join(off, F.col(key).eqNullSafe(F.col("_key")))
            own = own.select(key, "n", *[(F.col(f"_s{j}") - F.col(f"_e{j}")).alias(f"_s{j}") for j in steps])
        tables[key] = _kept(_shrunk(own, key, lams), f"grid_{KIND_OF_KEY.get(key, key)}", materialize)
        cells = lookup(cells, F.broadcast(tables[key]), key, "effects", f"_by_{key}")
        explained = [explained[j] + F.get(f"_by_{key}", F.lit(j)) for j in steps]
    return tables


def with_first_total(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Adds ``_first``, from which ``first_effect`` gives the first effect; null for an unknown key."""
    return lookup(rows, table.withColumn("_first", F.struct("total", "n")), key, "_first", "_first")


def first_effect(lam: float | Column) -> Column:
    """The first effect at one penalty: rows carry its sum and count instead of an effect for each penalty."""
    return F.col("_first.total") / (F.col("_first.n") + (lam if isinstance(lam, Column) else F.lit(float(lam))))


def with_each_penalty(rows: DataFrame, lams: Sequence[float]) -> DataFrame:
    """Each row once for every penalty, ``_lam``, and its place in the grid, ``_step``."""
    return rows.select("*", F.posexplode(F.array(*[F.lit(float(lam)) for lam in lams])).alias("_step", "_lam"))


def with_grid_effects(rows: DataFrame, tables: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Adds ``_first`` and the arrays ``_grid_<effect>`` of the later ``keys``; null for unknown keys.

    The arrays come last, so that no shuffle carries them.
    """
    if not keys:
        return rows
    return with_later_effects(with_first_total(rows, tables[keys[0]], keys[0]), tables, keys[1:])


def with_later_effects(rows: DataFrame, tables: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Adds the arrays ``_grid_<effect>`` of ``keys``, of which all but the first have few values."""
    for place, key in enumerate(keys):
        table = F.broadcast(tables[key]) if place else tables[key]
        rows = lookup(rows, table, key, "effects", f"_grid_{effect_column(key)}")
    return rows


def score_effect_grid(
    test: DataFrame,
    mu: float,
    tables: dict[str, DataFrame],
    keys: Sequence[str],
    lams: Sequence[float],
    depths: Sequence[int],
) -> DataFrame:
    """Test error of every (depth, penalty): ``depth, lam, n, n_missing, rmse``.

    Depth ``d`` predicts ``mu`` plus the first ``d`` effects; depth 0 is the
    mean alone. A prediction is NULL when one of its effects is missing, and
    such a row makes the whole point's ``rmse`` NULL.
    """
    L = len(lams)
    max_depth = max(depths)
    used = list(keys[:max_depth])
    scored = with_grid_effects(test.select("rating", *used), tables, used)
    cols = ["_first", *[f"_grid_{effect_column(key)}" for key in used[1:]]][:max_depth]
    depth = F.col("_depth")
    missing: Column = F.lit(False)
    prediction: Column = F.lit(mu)
    for k, c in enumerate(cols):
        missing = missing | ((depth > k) & F.col(c).isNull())
        effect = F.get(F.col(c), F.col("_step")) if k else first_effect(F.col("_lam"))
        prediction = prediction + F.when(depth > k, effect).otherwise(F.lit(0.0))
    error = F.col("rating") - prediction
    points = scored.select("rating", *cols, F.explode(F.array(*[F.lit(int(d)) for d in depths])).alias("_depth"))
    points = with_each_penalty(points, lams).select(
        (depth * L + F.col("_step")).alias("depth_and_step"), missing.cast("long").alias("missing"), (error * error).alias("se")
    )
    sums = points.groupBy("depth_and_step").agg(
        F.count(F.lit(1)).alias("n"), F.sum("missing").alias("n_missing"), F.sum("se").alias("sse")
    )
    step = F.col("depth_and_step") % L
    curves = sums.select("*", ((F.col("depth_and_step") - step) / L).cast("int").alias("depth"), step.alias("j"))
    lam_of = F.element_at(F.array(*[F.lit(float(l)) for l in lams]), F.col("j") + 1)
    rmse = F.when(
        (F.col("n") > 0) & (F.col("n_missing") == 0), F.sqrt(F.col("sse") / F.col("n"))
    )
    out = curves.select(
        F.col("depth").cast("int").alias("depth"),
        lam_of.alias("lam"),
        F.col("n").cast("long").alias("n"),
        F.col("n_missing").cast("long").alias("n_missing"),
        rmse.alias("rmse"),
    )
    return _complete_depths(out, depths, lams)


def _complete_depths(curves: DataFrame, depths: Sequence[int], lams: Sequence[float]) -> DataFrame:
    """Keep one row per (depth, lam) even when the test set is empty."""
    spark = curves.sparkSession
    grid = spark.createDataFrame(
        [(int(d), float(l)) for d in depths for l in lams], "depth int, lam double"
    )
    return grid.join(curves, ["depth", "lam"], "left").select(
        "depth",
        "lam",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("n_missing"), F.lit(0)).cast("long").alias("n_missing"),
        "rmse",
    )


def best_lambda(curves: DataFrame, group_cols: Sequence[str] = ("depth",)) -> DataFrame:
    """The lowest non-NULL ``rmse`` of each curve; the smallest ``lam`` wins a tie.

    A curve whose every point is NULL gives NULL ``lam`` and ``rmse``.
    """
    best = (
        curves.where(F.col("rmse").isNotNull())
        .groupBy(*group_cols)
        .agg(F.min(F.struct("rmse", "lam")).alias("b"))
    )
    groups = curves.select(*group_cols).distinct()
    return groups.join(best, list(group_cols), "left").select(
        *group_cols, F.col("b.lam").alias("lam"), F.col("b.rmse").alias("rmse")
    )

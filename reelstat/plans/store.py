"""Current ratings in hash buckets, of which a merge rewrites only those it changes.

A version is a small table that names each bucket's folder. A merge writes the
changed buckets to new folders first and the next version's table last, so all
changes appear at once, and a merge that stops half way leaves the old version
as it is.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.merge import latest_ratings
from reelstat.plans.workspace import Workspace, checkpointed
from reelstat.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA


@dataclass
class Version:
    """One state of the store: each bucket's folder, and the name of the feed merged last."""

    number: int
    folders: dict[int, str]
    feed: str


def _age(rating: Column, ts: Column) -> Column:
    """Orders ratings of one user and movie; the current one is the highest."""
    return F.struct(ts.isNotNull(), F.coalesce(ts, F.lit(0)), rating)


class RatingStore:
    """The current rating of every user and movie, in ``buckets`` parts below ``name`` of a workspace."""

    def __init__(self, ws: Workspace, name: str, buckets: int = 64) -> None:
        self.ws, self.name, self.buckets = ws, name, buckets

    def version(self) -> Version | None:
        """The latest published version."""
        published = self.ws.numbered(f"{self.name}/version")
        if not published:
            return None
        number = max(published)
        rows = self.ws.spark.read.parquet(published[number]).collect()
        return Version(number, {r["bucket"]: r["folder"] for r in rows if r["folder"]}, rows[0]["feed"])

    def _publish(self, number: int, folders: dict[int, str], feed: str) -> None:
        rows = [(feed, bucket, folders.get(bucket)) for bucket in range(self.buckets)]
        self.ws.table(f"{self.name}/version-{number:012d}", lambda: self.ws.spark.createDataFrame(rows, "feed string, bucket int, folder string").coalesce(1))

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(self.buckets)).cast("int"))

    def _write(self, rows: DataFrame) -> dict[int, str]:
        """Writes ``rows`` by bucket and returns the new folders."""
        folder = f"{self.ws.root}/{self.name}/parts/{uuid.uuid4().hex}"
        self._with_bucket(rows).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        written = self.ws.spark.read.schema("user_id long, bucket int").parquet(folder).select("bucket").distinct()
        return {r["bucket"]: f"{folder}/bucket={r['bucket']}" for r in written.collect()}

    def create(self, ratings: DataFrame) -> None:
        """Stores the current rows of a rating log as the first version, unless there is one."""
        if self.version() is None:
            self._publish(0, self._write(latest_ratings(ratings)), "")

    def read(self, only: set[int] | None = None) -> DataFrame:
        """The current ratings, or those in the buckets ``only``."""
        version = self.version()
        folders = [f for b, f in (version.folders if version else {}).items() if only is None or b in only]
        if not folders:
            return self.ws.spark.createDataFrame([], RATINGS_SCHEMA)
        return self.ws.spark.read.schema(RATINGS_SCHEMA).parquet(*folders)

    def merge(self, feed: str, ratings: DataFrame) -> DataFrame:
        """Merges new ratings and returns what they changed.

        Gives ``user_id, movie_id, change`` (``added`` or ``replaced``),
        ``rating, ts, old_rating, old_ts``. A feed that changes nothing writes no
        bucket and no version.
        """
        version = self.version()
        if version is None:
            raise ValueError("create the store before merging into it")
        number = version.number + 1

        def find_changes() -> DataFrame:
            arrived = checkpointed(self._with_bucket(latest_ratings(ratings)))
            touched = {r["bucket"] for r in arrived.select("bucket").distinct().collect()}
            stored = self.read(touched).select("user_id", "movie_id", F.col("rating").alias("old_rating"), F.col("ts").alias("old_ts"), F.lit(True).alias("known"))
            newer = _age(F.col("rating"), F.col("ts")) > _age(F.col("old_rating"), F.col("old_ts"))
            change = F.when(F.col("known").isNull(), "added").when(newer, "replaced")
            return arrived.join(stored, ["user_id", "movie_id"], "left").withColumn("change", change).where("change is not null").drop("known")

        changes = self.ws.table(f"{self.name}/changes-{number:012d}-{feed}", find_changes)
        changed = {r["bucket"] for r in changes.select("bucket").distinct().collect()}
        if changed:
            rows = latest_ratings(self.read(changed), changes.select(*RATING_COLUMNS))
            self._publish(number, version.folders | self._write(rows), feed)
        return changes.select("user_id", "movie_id", "change", "rating", "ts", "old_rating", "old_ts")

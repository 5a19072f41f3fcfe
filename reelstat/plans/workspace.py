"""Written tables that cut lineage, are shared between jobs and survive restarts.

A ``Workspace`` is a folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), named by a fingerprint of the inputs and
parameters. ``ws.table(name, build)`` returns the committed table ``name`` if
an earlier run wrote it, and otherwise builds it, writes it as Parquet and
reads it back. So:

* every stage reads its inputs from Parquet, which keeps plans short and
  gives Spark real file sizes for its broadcast decisions;
* a job stopped half way resumes from the last table it wrote;
* a lost executor costs only the tasks of the stage being written.

Each write goes to a fresh attempt folder and counts only once Spark's
``_SUCCESS`` marker exists, so a crashed write is never read. Nothing is ever
deleted.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Part of every workspace's name. Raise it when the definition of a stored table
# changes, so that tables stored by the older definition aren't read any more.
STORED_VERSION = 7
CHECKPOINT_CONF = "spark.checkpoint.dir"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Spark sorts a task's rows only if they go to more files than this.
MAX_OPEN_FILES = 4


class SharedFolderMissing(RuntimeError):
    """Raised when the session names no shared folder for written tables."""


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext (set by ``spark.checkpoint.dir`` or
    ``setCheckpointDir``) or from the configuration. Only a local-mode
    session without one gets a new temporary folder; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF)
    if not folder and sc.master.startswith("local"):
        # One machine runs every task, so a folder of its own is shared by all.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelstat-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise SharedFolderMissing(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "reelstat writes its intermediate tables there"
        )
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that it is never computed again."""
    shared_folder(df.sparkSession)  # a local session without a folder gets one
    return df.checkpoint()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def input_fingerprint(spark: SparkSession, paths: Mapping[str, str]) -> list:
    """A digest of the files below each input, at any depth: their paths, sizes and modification times.

    Spark lists the files and sums up the digest, so long lists never pass
    through Python; the files themselves aren't read.
    """
    out = []
    for name in sorted(paths):
        path = paths[name]
        if not path_exists(spark, path):
            out.append([name, path, None])
            continue
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        file = F.xxhash64("path", "length", "modificationTime")
        row = files.agg(F.count(F.lit(1)), F.bit_xor(file), F.sum("length")).first()
        out.append([name, path, *row])
    return out


class Workspace:
    """A folder of committed Parquet tables, keyed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    _open: dict[str, Workspace] = {}

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Workspace:
        """The workspace rooted at ``root``, shared within this process."""
        ws = cls._open.get(root)
        if ws is None or ws.spark is not spark:
            ws = cls(spark, root)
            cls._open[root] = ws
        return ws

    @classmethod
    def for_inputs(
        cls,
        spark: SparkSession,
        inputs: Mapping[str, str],
        params: Mapping[str, object] | None = None,
        namespace: str = "reelstat",
        growing: Mapping[str, str] | None = None,
    ) -> Workspace:
        """The workspace of a set of input paths and parameters.

        ``inputs`` are identified by their files, so a rewritten table gets a
        new workspace. ``growing`` inputs (feed folders that streams keep
        reading) are identified by path only, so new files arriving there
        resume the same checkpoints.
        """
        key = json.dumps(
            {
                "inputs": input_fingerprint(spark, inputs),
                "growing": dict(sorted((growing or {}).items())),
                "params": dict(params or {}),
                "version": STORED_VERSION,
            },
            sort_keys=True,
            default=str,
        )
        digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:20]
        return cls.at(spark, f"{shared_folder(spark)}/{namespace}/{digest}")

    def committed_path(self, name: str) -> str | None:
        """The folder of the committed write of ``name``, if any."""
        fs, jpath = _hadoop_fs(self.spark, f"{self.root}/{name}/*/_SUCCESS")
        found = fs.globStatus(jpath)
        if not found:
            return None
        parents = sorted(str(st.getPath().getParent().toString()) for st in found)
        return parents[0]

    def numbered(self, prefix: str) -> dict[int, str]:
        """Folders of the committed tables ``<prefix>-<number>``, by number."""
        fs, jpath = _hadoop_fs(self.spark, f"{self.root}/{prefix}-*/*/_SUCCESS")
        attempts = sorted(str(found.getPath().getParent()) for found in fs.globStatus(jpath) or [])
        # Of several attempts the first counts, as for any table.
        return {int(path.rsplit("/", 2)[1].rsplit("-", 1)[1]): path for path in reversed(attempts)}

    def has(self, name: str) -> bool:
        return name in self._cache or self.committed_path(name) is not None

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: str | None = None,
        on_written: Callable[[], None] | None = None,
    ) -> DataFrame:
        """The committed table ``name``, writing it with ``build()`` if absent.

        ``partition_by`` writes one sub-folder per value of a low-cardinality
        column (such as a split label), so readers of one part prune the rest.
        ``on_written`` runs after the write (for example to release data the
        build kept in memory).
        """
        if name in self._cache:
            return self._cache[name]
        path = self.committed_path(name)
        if path is None:
            path = f"{self.root}/{name}/{uuid.uuid4().hex}"
            writer = build().write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(partition_by)
            # One open file per value saves sorting all rows by it.
            files = self.spark.conf.get(OPEN_FILES_CONF)
            try:
                if partition_by:
                    self.spark.conf.set(OPEN_FILES_CONF, str(MAX_OPEN_FILES))
                writer.parquet(path)
            finally:
                self.spark.conf.set(OPEN_FILES_CONF, files)
                if on_written is not None:
                    on_written()
        df = self.spark.read.parquet(path)
        self._cache[name] = df
        return df

    def materializer(self, prefix: str) -> Callable[[DataFrame, str], DataFrame]:
        """A ``materialize(df, name)`` hook that writes under ``prefix``."""

        def materialize(df: DataFrame, name: str) -> DataFrame:
            return self.table(f"{prefix}/{name}", lambda: df)

        return materialize

    def scalars(self, name: str, build: Callable[[], dict]) -> dict:
        """A small dict of scalars stored as a one-row table (e.g. a model's mean)."""
        df = self.table(
            name,
            lambda: self.spark.createDataFrame(
                [(json.dumps(build(), sort_keys=True),)], "payload string"
            ),
        )
        return json.loads(df.first()["payload"])

"""Where the warehouse keeps its tables, and how it writes and materialises them.

All storage goes through paths handed in by the caller or through the shared
checkpoint folder that the cluster names in ``spark.checkpoint.dir``; nothing
is written to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS: tuple[str, ...] = ("bronze", "silver", "gold")
#: Codec of warehouse tables: their versions stay on disk, and it makes them smaller than Parquet's default.
COMPRESSION = "zstd"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the SparkContext, else from the ``spark.checkpoint.dir``
    setting (which is then applied to the context).  Raises if neither is set:
    jobs that cut lineage need a folder every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder and read it back.

    Used where a plan contains a sampled range partitioning whose result must
    not change if a lost partition is recomputed: later stages read the
    stored files, never the lineage.  Unlike an RDD checkpoint, the stored
    table carries file-size statistics, so the planner can broadcast it when
    it is small and must shuffle it when it is not.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_root(spark: SparkSession, prefix: str = "gearhouse") -> str:
    """A fresh folder name under the shared checkpoint folder, for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{prefix}-{uuid.uuid4().hex}"


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path`` and its path type."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), to_path


def append_once(batch: DataFrame, staged: str, table: str) -> None:
    """Add the rows of ``batch`` to the Parquet table at ``table``, once however often this is called.

    The rows are written to the folder ``staged`` first, which must be the
    same for each repetition and for nothing else; then its files move into
    the table one by one.  A repetition after a stop goes on where the last
    call ended.
    """
    files, to_path = _files(batch.sparkSession, staged)
    if not files.exists(to_path(staged, "_SUCCESS")):
        batch.write.mode("overwrite").parquet(staged)
    files.mkdirs(to_path(table))
    for file in files.listStatus(to_path(staged)):
        name = file.getPath().getName()
        if name.startswith("part-") and not files.rename(file.getPath(), to_path(table, name)):
            raise OSError(f"could not move {file.getPath()} into {table}")


def stamp_load(df: DataFrame, loaded_at: dt.datetime | Column, column: str = "dwh_create_date") -> DataFrame:
    """Append the load stamp as ``timestamp_ntz``.

    A ``datetime`` gives one value for every row of a run; a Column (such as
    ``localtimestamp()``, which a streaming query evaluates once per
    micro-batch) is used as given.
    """
    if isinstance(loaded_at, Column):
        return df.withColumn(column, loaded_at.cast("timestamp_ntz"))
    # Through text, so the wall-clock value does not pass through any time zone.
    text = loaded_at.replace(tzinfo=None).isoformat(sep=" ")
    return df.withColumn(column, F.lit(text).cast("timestamp_ntz"))


def load_time() -> dt.datetime:
    """Wall-clock time of a load, second precision, without a zone."""
    return dt.datetime.now().replace(microsecond=0)


class Warehouse:
    """Versioned tables below one root folder, changed all at once or not at all.

    A table consists of Parquet folders that never change once written.  Which
    folders make up each table stands in a version file under ``_versions``;
    the one with the highest number holds.  A change writes its folders first
    and then moves its version file into place, so readers see all of
    it or nothing, and a stopped change leaves only folders that nobody reads.
    Folders of earlier versions stay, for :meth:`undo`, until they are aged
    out.  One change may run at a time; a second one fails when it ends.

    A folder ``<root>/<layer>/<table>`` that no version names, such as one
    filled by a stream, is read as it is.
    """

    def __init__(self, root: str) -> None:
        self.root = root.rstrip("/")
        self._open: dict | None = None
        self._names: list[tuple[str, str, tuple[str, ...]]] = []

    # --- versions ---

    def _version_path(self, number: int, ending: str = "json") -> str:
        return f"{self.root}/_versions/{number:08d}.{ending}"

    def _number(self, spark: SparkSession) -> int:
        """The highest version, 0 before the first."""
        files, to_path = _files(spark, self.root)
        folder = to_path(f"{self.root}/_versions")
        if not files.exists(folder):
            return 0
        names = [f.getPath().getName() for f in files.listStatus(folder)]
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0] != "."), default=0)

    def _version(self, spark: SparkSession, number: int) -> dict:
        if number == 0:
            return {"tables": {}, "extracts": [], "before": None}
        files, to_path = _files(spark, self.root)
        stream = files.open(to_path(self._version_path(number)))
        try:
            return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _state(self, spark: SparkSession) -> dict:
        return self._open or self._version(spark, self._number(spark))

    def _put(self, spark: SparkSession, path: str, text: str) -> None:
        """Create a small file with all of its text at once; fails if it exists."""
        files, to_path = _files(spark, path)
        draft = to_path(f"{self.root}/_versions/.{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if files.exists(to_path(path)) or not files.rename(draft, to_path(path)):
            raise OSError(f"{path} exists: another change of this warehouse ended first")

    @contextmanager
    def change(self, spark: SparkSession, load: bool = False) -> Iterator[None]:
        """Everything written inside becomes visible together at the end; after an error nothing does.

        Reads through this object see what is written so far.  ``load`` marks
        a load that :meth:`undo` can take back.  A change within another is part of it.
        """
        if self._open is not None:
            yield
            return
        number = self._number(spark)
        state = self._version(spark, number)
        if load:
            files, to_path = _files(spark, self.root)
            if not files.exists(to_path(self._version_path(number + 1, "started"))):
                self._put(spark, self._version_path(number + 1, "started"), "")
            state["before"] = number
        self._open = state
        try:
            yield
            self._put(spark, self._version_path(number + 1), json.dumps(state))
        except BaseException:
            self._names = []
            raise
        finally:
            self._open = None
        names, self._names = self._names, []
        for name in names:
            self.register(spark, *name)

    def undo(self, spark: SparkSession) -> None:
        """Give every table the folders it had before the latest load, finished or not.

        Raises, and changes nothing, if no complete load came before it.
        """
        number = self._number(spark)
        state = self._version(spark, number)
        files, to_path = _files(spark, self.root)
        if number and files.exists(to_path(self._version_path(number + 1, "started"))):
            # That load never ended: its tables were never seen.
            earlier = state
        elif state["before"]:
            earlier = self._version(spark, state["before"])
        else:
            raise ValueError(f"{self.root} has no earlier complete load")
        self._put(spark, self._version_path(number + 1), json.dumps(earlier))

    # --- tables ---

    def write(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace one table in full; ``df`` may read the old one."""
        with self.change(df.sparkSession):
            self._open["tables"][f"{layer}/{table}"] = [self._store(df, layer, table)]

    def add(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Add rows to a table without touching those it has; returns the added rows as stored."""
        spark = df.sparkSession
        with self.change(spark):
            added = self._store(df, layer, table)
            files, to_path = _files(spark, self.root)
            stored = [f for f in self._folders(spark, layer, table) if files.exists(to_path(f"{self.root}/{f}"))]
            self._open["tables"][f"{layer}/{table}"] = [*stored, added]
        return spark.read.parquet(f"{self.root}/{added}")

    def _store(self, df: DataFrame, layer: str, table: str) -> str:
        folder = f"{layer}/{table}.{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}", compression=COMPRESSION)
        return folder

    def _folders(self, spark: SparkSession, layer: str, table: str) -> list[str]:
        return self._state(spark)["tables"].get(f"{layer}/{table}", [f"{layer}/{table}"])

    def paths(self, spark: SparkSession, layer: str, table: str) -> list[str]:
        """The folders that make up a table, the latest last."""
        return [f"{self.root}/{folder}" for folder in self._folders(spark, layer, table)]

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.read.parquet(*self.paths(spark, layer, table))

    def extracts(self, spark: SparkSession) -> list[str]:
        """Ids of the extracts added since the last full load; inside a change the list can be added to."""
        return self._state(spark)["extracts"]

    def register(self, spark: SparkSession, namespace: str, layer: str, tables: tuple[str, ...]) -> None:
        """Make stored tables queryable as ``<namespace>.<table>`` in Spark SQL; within a change, when it ends."""
        if self._open is not None:
            self._names.append((namespace, layer, tables))
            return
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.root}/_catalog/{namespace}.db'")
        for table in tables:
            name = f"`{namespace}`.`{table}`"
            if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
                spark.sql(f"DROP TABLE {name}")
            parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in self.paths(spark, layer, table))
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {parts}")

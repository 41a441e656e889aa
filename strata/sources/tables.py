"""Reading source tables and keeping written tables in one folder.

Source tables are Parquet files or folders named ``<name>.parquet`` inside a
source folder. Written tables live in a :class:`Warehouse`: a folder of
Parquet tables, one sub-folder per table, replaced or appended to with
Spark's own writers. Readers of a written table always go back to the files,
which also cuts the lineage of the plan that produced them.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.operators.keys import Numbered, range_offsets, with_keys
from strata.session import measured_broadcasts, run_concurrently, shared_dir


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``source_dir``."""
    return spark.read.parquet(source_path(source_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """A short fingerprint of the files behind ``paths``: names, sizes and
    modification times. It changes whenever the input changes."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


class Warehouse:
    """A folder of Parquet tables written by the jobs.

    Every write of a table goes to a new version folder
    (``<table>/version-<time>-<id>``) and readers take the newest committed
    version, so re-running a job replaces what readers see without deleting
    anything an earlier run wrote; old versions are left to the owner's
    retention policy.

    A table whose rows are numbered is written once, with positions instead of
    keys, to ``<table>-rows``. The version folder then gets the number of rows
    before each range, which commits the table; :meth:`read` puts both together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, area: str = "warehouse") -> "Warehouse":
        """The warehouse of jobs fed from ``source_dir``, under the shared folder."""
        tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{shared_dir(spark)}/{area}/{tag}")

    def path(self, name: str) -> str:
        """The folder that holds every version of table ``name``."""
        return f"{self.root}/{name}"

    def fresh_path(self, name: str) -> str:
        """A new, unused version folder for table ``name``."""
        stamp = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        return f"{self.path(name)}/version-{stamp}"

    def latest(self, name: str) -> str | None:
        """The newest committed version folder of ``name``, if any."""
        versions = [v for v in list_children(self.spark, self.path(name))
                    if v.startswith("version-")]
        for v in sorted(versions, reverse=True):
            if path_exists(self.spark, f"{self.path(name)}/{v}/_SUCCESS"):
                return f"{self.path(name)}/{v}"
        return None

    def _rows_path(self, version_path: str) -> str:
        """Where the rows of a numbered table's version are."""
        name, version = version_path[len(self.root) + 1:].rsplit("/", 1)
        return f"{self.root}/{name}-rows/{version}"

    def _open(self, version_path: str) -> DataFrame:
        """The rows of a stored version, with keys if it is numbered."""
        stored = self.spark.read.parquet(version_path)
        if not path_exists(self.spark, self._rows_path(version_path)):
            return stored
        rows = self.spark.read.parquet(self._rows_path(version_path))
        return with_keys(rows, stored, rows.columns[0])

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def write(self, df: DataFrame | Numbered, name: str, partition_by: list[str] | None = None,
              options: dict[str, str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and return it read back.

        ``options`` are those of Spark's Parquet writer.
        """
        path = self.fresh_path(name)
        with measured_broadcasts(self.spark):
            if isinstance(df, Numbered):
                df.positioned().write.mode("errorifexists").parquet(self._rows_path(path))
                df = range_offsets(self.spark.read.parquet(self._rows_path(path)), df.key)
            writer = df.write.mode("errorifexists").options(**options or {})
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        return self._open(path)

    def read(self, name: str) -> DataFrame:
        latest = self.latest(name)
        if latest is None:
            raise FileNotFoundError(f"no committed version of table {name} in {self.root}")
        return self._open(latest)

    def write_all(self, tables: dict[str, DataFrame | Numbered]) -> dict[str, DataFrame]:
        """Write independent tables concurrently; return each read back."""
        return run_concurrently({name: (lambda df=df, name=name: self.write(df, name))
                                 for name, df in tables.items()})

"""Result tables in versioned folders, published by a pointer that moves last."""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens.session import checkpoint_dir


class TableStore:
    """Parquet tables under one root.

    Every write goes to a folder of its own.  Once all tables of a write are
    complete, a new numbered file in ``_catalog`` names the current folder of
    each table; readers use the newest.  A write that stops half-way leaves
    the earlier tables in place, and tables written together change together.
    Earlier versions stay on disk until the store's owner deletes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, location: str):
        path = self._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self._conf), path

    def modified(self, location: str) -> int | None:
        """When a file or folder changed last; ``None`` if there is none."""
        files, path = self._at(location)
        return files.getFileStatus(path).getModificationTime() if files.exists(path) else None

    def _catalog(self) -> tuple[int, dict[str, str]]:
        files, folder = self._at(f"{self.root}/_catalog")
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        newest = max((int(n) for n in names if n.isdigit()), default=0)
        for name in sorted((n for n in names if n.isdigit()), reverse=True):
            stream = files.open(self._at(f"{self.root}/_catalog/{name}")[1])
            try:
                return newest, json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            except ValueError:  # a writer stopped before the end of the file
                continue
            finally:
                stream.close()
        return newest, {}

    def write(self, tables: dict[str, DataFrame]) -> None:
        """Write tables in the given order and publish them together, each replacing its earlier version whole."""
        written = {}
        for name, df in tables.items():
            written[name] = f"{name}/{uuid.uuid4().hex[:12]}"
            df.write.parquet(f"{self.root}/{written[name]}")
        self.publish(written)

    def publish(self, folders: dict[str, str]) -> None:
        """Make finished folders, given relative to the root, the current version of their tables."""
        number, current = self._catalog()
        files, path = self._at(f"{self.root}/_catalog/{number + 1:08d}")
        stream = files.create(path, False)  # fails if another writer published meanwhile
        stream.write(bytearray(json.dumps(current | folders).encode()))
        stream.close()

    def path(self, name: str) -> str | None:
        """The folder of a table's current version."""
        found = self._catalog()[1].get(name)
        return found and f"{self.root}/{found}"

    def written_at(self, name: str) -> int | None:
        path = self.path(name)
        return path and self.modified(f"{path}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        path = self.path(name)
        if path is None:
            raise LookupError(f"no table {name} in {self.root}")
        return self.spark.read.parquet(path)


def results_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where the results of one scrape folder are kept, under the shared checkpoint folder."""
    own = checkpoint_dir(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or own
    if not base:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    return f"{base.rstrip('/')}/staylens-results/{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"


def results(spark: SparkSession, tables_dir: str) -> TableStore:
    """The results of one scrape folder."""
    return TableStore(spark, results_folder(spark, tables_dir))


def save_results(spark: SparkSession, tables_dir: str, tables: dict[str, DataFrame]) -> None:
    """Write result tables together, each replacing that of an earlier run whole."""
    results(spark, tables_dir).write(tables)


def stored(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Keep ``df`` as a result table and read this version back, which cuts its lineage."""
    store = results(spark, tables_dir)
    store.write({name: df})
    return store.read(name)


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV (quoted fields, escaped quotes)
    for readers that cannot take Parquet."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .csv(path))

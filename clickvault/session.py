"""Session helpers: where jobs keep their tables, and file-system access.

Jobs that write (bronze, silver, gold, backups, snapshots) put their output
under one shared root.  On a cluster that root is the folder named by
``spark.checkpoint.dir``; it is read from the session and only set here when
the session has none (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint directory.  When
    neither is set, a local session gets a fresh local folder, registered as
    its checkpoint directory; a cluster session raises, since a folder on the
    driver's disk is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickvault-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/clickvault/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in a new folder of ``job``, for results that several steps read."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


class FileSystem:
    """Small wrapper over the Hadoop file system of a path.

    Used for existence checks, listing and the directory swap of a restore;
    works for any Hadoop-supported scheme (local, HDFS, object stores).
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_table(self, path: str) -> bool:
        """True when ``path`` holds readable data (a file or a non-empty folder)."""
        if not self.exists(path):
            return False
        fs = self._fs(path)
        status = fs.getFileStatus(self._path(path))
        if not status.isDirectory():
            return True
        return any(_is_data_name(s.getPath().getName()) for s in fs.listStatus(self._path(path)))

    def is_dir(self, path: str) -> bool:
        return bool(self._fs(path).getFileStatus(self._path(path)).isDirectory())

    def rename(self, src: str, dst: str) -> None:
        """Move ``src`` to ``dst``; raises when the file system refuses."""
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def swap(self, staging: str, target: str, replaced: str) -> None:
        """Put the table ``staging`` in the place of ``target``, which is kept as ``replaced``.

        If the second step fails the old table moves back, so readers always find one.
        """
        had_table = self.exists(target)
        if had_table:
            self.rename(target, replaced)
        try:
            self.rename(staging, target)
        except Exception:
            if had_table:
                self.rename(replaced, target)
            raise

    def replace_file(self, new: str, old: str) -> None:
        """Put the file ``new`` in the place of ``old`` in one step; readers find one or the other."""
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._path(old).toUri(), self._conf)
        option = self._jvm.org.apache.hadoop.fs.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(option, 1)
        options[0] = option.OVERWRITE
        context.rename(self._path(new), self._path(old), options)

    def modified_at(self, path: str) -> int:
        """Modification time of a file in milliseconds since 1970."""
        return self._fs(path).getFileStatus(self._path(path)).getModificationTime()

    def list_files(self, path: str) -> list[str]:
        """Paths of the data files directly in a folder."""
        found = (s.getPath() for s in self._fs(path).listStatus(self._path(path)) if s.isFile())
        return [str(p.toString()) for p in found if _is_data_name(p.getName())]

    def mkdirs(self, path: str) -> bool:
        return bool(self._fs(path).mkdirs(self._path(path)))

    def write_text(self, path: str, text: str) -> None:
        out = self._fs(path).create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [
            s.getPath().getName()
            for s in self._fs(path).listStatus(self._path(path))
            if s.isDirectory()
        ]


def _is_data_name(name: str) -> bool:
    """Whether Spark reads a file or folder of this name (partition folders contain '=')."""
    if name.startswith("."):
        return False
    return not name.startswith("_") or "=" in name

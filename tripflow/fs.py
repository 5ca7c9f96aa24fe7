"""Small file-system helpers over the Hadoop FileSystem of the session.

Jobs here commit a version of a table by writing it to a hidden staging folder
and renaming that folder into place, which is atomic on HDFS and local disks.
These helpers reach the Hadoop FileSystem that Spark itself uses for the path.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _hadoop(context: SparkContext):
    """The path class and settings of Hadoop; looking them up takes longer than most calls made with them."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as an object of it."""
    path_class, conf = _hadoop(spark.sparkContext)
    jpath = path_class(path)
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = file_system(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst``; False when ``dst`` already exists."""
    fs, s = file_system(spark, src)
    _, d = file_system(spark, dst)
    if fs.exists(d):
        return False
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def _write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text``, atomically; False if it already exists."""
    fs, p = file_system(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(str(p.getParent()) + "/." + p.getName() + ".tmp-"
                                        + jvm.java.util.UUID.randomUUID().toString())
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return bool(fs.rename(tmp, p))


def _read(spark: SparkSession, path: str) -> str:
    fs, p = file_system(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _pointer_seqs(spark: SparkSession, folder: str, name: str) -> list[int]:
    prefix = f"_{name}-"
    return sorted(int(n[len(prefix):]) for n in list_names(spark, folder)
                  if n.startswith(prefix) and n[len(prefix):].isdigit())


def set_pointer(spark: SparkSession, folder: str, name: str, value: str) -> None:
    """Record ``value`` as the newest setting of pointer ``name`` in ``folder``.

    Each setting is a new file ``_<name>-<seq>``, created atomically; nothing
    is overwritten or deleted, and readers take the highest sequence number.
    """
    mkdirs(spark, folder)
    seqs = _pointer_seqs(spark, folder, name)
    seq = (seqs[-1] + 1) if seqs else 0
    while not _write_new(spark, f"{folder.rstrip('/')}/_{name}-{seq:012d}", value):
        seq += 1


def get_pointer(spark: SparkSession, folder: str, name: str) -> str | None:
    """The newest setting of pointer ``name`` in ``folder``, or None."""
    seqs = _pointer_seqs(spark, folder, name)
    if not seqs:
        return None
    return _read(spark, f"{folder.rstrip('/')}/_{name}-{seqs[-1]:012d}").strip()


def pointer_history(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Every setting of pointer ``name`` in ``folder`` so far, oldest first."""
    return [_read(spark, f"{folder.rstrip('/')}/_{name}-{seq:012d}").strip() for seq in _pointer_seqs(spark, folder, name)]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob ``pattern``."""
    fs, p = file_system(spark, pattern)
    return [str(found.getPath()) for found in fs.globStatus(p) or []]


def count_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> int:
    """Data files below ``path``, recursively, ignoring hidden entries."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return 0
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        st = it.next()
        parts = str(st.getPath()).split("/")
        if any(x.startswith(("_", ".")) for x in parts[len(str(p).split("/")):]):
            continue
        if st.getPath().getName().endswith(suffix):
            n += 1
    return n

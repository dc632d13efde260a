"""Publishing a set of tables so that readers see one whole run or none of it.

A run writes each table to its own new folder
``<root>/runs/<run_id>/<table>/<attempt>``. Nothing is visible until the run
commits: it writes a small manifest naming each table's folder to a hidden
name under ``<root>/_commits`` and renames it into place, which is atomic on
HDFS and local disks (and a single put on object stores). Readers take the
newest manifest, so they never see a mix of two runs, and a run that stops
part-way is never committed. Restarting with the same ``run_id`` reuses every
table folder a stopped attempt finished (Spark's ``_SUCCESS`` marker) and
writes only the rest. Nothing is deleted or overwritten: older runs stay
until an operator removes them.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def _list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def _stamp() -> str:
    t = time.time()
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(t)) + f"{int(t * 1e6) % 1000000:06d}"


def new_run_id() -> str:
    return _stamp() + "-" + uuid.uuid4().hex[:8]


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


class Run:
    """One run's set of tables under a publishing root."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()
        self.tables: dict[str, str] = {}
        self.notes: dict[str, dict] = {}

    def finished(self, table: str) -> str | None:
        """Folder of a finished attempt at a table of this run, if any."""
        base = f"{self.root}/runs/{self.run_id}/{table}"
        for attempt in _list_names(self.spark, base):
            folder = f"{base}/{attempt}"
            if path_exists(self.spark, folder + "/_SUCCESS"):
                return folder
        return None

    def write(self, table: str, df: DataFrame,
              writer: Callable[[DataFrame, str], None] = write_parquet) -> str:
        """Write a table of this run unless an earlier attempt finished it."""
        folder = self.finished(table)
        if folder is None:
            folder = f"{self.root}/runs/{self.run_id}/{table}/{_stamp()}-{uuid.uuid4().hex[:6]}"
            writer(df, folder)
        self.tables[table] = folder
        return folder

    def note(self, name: str, facts: dict) -> None:
        """Small facts about the run (such as row counts) kept in its manifest,
        and in a file beside its tables so a restarted run can find them."""
        self.notes[name] = facts
        hidden, fs = _fs(self.spark, f"{self.root}/runs/{self.run_id}/_notes/.{uuid.uuid4().hex}")
        out = fs.create(hidden, False)
        out.write(bytearray(json.dumps(facts, sort_keys=True).encode("utf-8")))
        out.close()
        final, _ = _fs(self.spark, f"{self.root}/runs/{self.run_id}/_notes/{name}.json")
        if not fs.exists(final):
            fs.rename(hidden, final)

    def noted(self, name: str) -> dict | None:
        """Facts noted by this run, or by an earlier attempt at it."""
        if name in self.notes:
            return self.notes[name]
        text = _read_text(self.spark, f"{self.root}/runs/{self.run_id}/_notes/{name}.json")
        if text is not None:
            self.notes[name] = json.loads(text)
        return self.notes.get(name)

    def commit(self) -> None:
        """Make every table written so far visible at once."""
        body = json.dumps({"run_id": self.run_id, "tables": self.tables, "notes": self.notes}, sort_keys=True)
        hidden, fs = _fs(self.spark, f"{self.root}/_commits/.{uuid.uuid4().hex}")
        out = fs.create(hidden, False)
        out.write(bytearray(body.encode("utf-8")))
        out.close()
        # Numbered one up from the last commit, so the order does not depend on any clock.
        names = _manifests(self.spark, self.root)
        number = int(names[-1].split("-")[0]) + 1 if names else 0
        final, _ = _fs(self.spark, f"{self.root}/_commits/{number:012d}-{self.run_id}.json")
        if not fs.rename(hidden, final):
            raise OSError(f"could not commit run {self.run_id} under {self.root}")


def next_run(spark: SparkSession, root: str, source: str) -> Run:
    """The run that publishes outputs made from the files at ``source`` next.

    Until it commits, every call on the same files gets the same run, so a job that was stopped is
    finished by starting it again. After a commit, or when the files have changed, a new run begins.
    """
    path, fs = _fs(spark, source)
    summary, status = fs.getContentSummary(path), fs.getFileStatus(path)
    facts = f"{source}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}"
    number = len(_manifests(spark, root))
    return Run(spark, root, f"{number:012d}-{hashlib.sha256(facts.encode()).hexdigest()[:16]}")


def batch_run_id(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Run id of a micro-batch: the same for a replay, another one under a new checkpoint."""
    query = json.loads(_read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]
    return f"batch-{query}-{batch_id:012d}"


def _manifests(spark: SparkSession, root: str) -> list[str]:
    """Names of the committed manifests, the newest last."""
    return [n for n in _list_names(spark, f"{root.rstrip('/')}/_commits") if n.endswith(".json") and n[0] != "."]


def _read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return "\n".join(lines)


def latest_manifest(spark: SparkSession, root: str) -> dict | None:
    """The newest committed manifest under a root, or None."""
    names = _manifests(spark, root)
    if not names:
        return None
    return json.loads(_read_text(spark, f"{root.rstrip('/')}/_commits/{names[-1]}"))


def published_path(spark: SparkSession, root: str, table: str) -> str:
    """Folder of a table in the newest committed run."""
    manifest = latest_manifest(spark, root)
    if manifest is None or table not in manifest["tables"]:
        raise FileNotFoundError(f"no committed table {table!r} under {root}")
    return manifest["tables"][table]

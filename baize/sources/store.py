"""A folder of tables published together.

Parquet files cannot be updated in place, and overwriting a path that the same plan reads
destroys it.  So every run writes its tables into a fresh snapshot folder and then *publishes*
the snapshot by creating the next numbered commit record::

    root/snapshots/<seq>-<run>/<table>/      Parquet, declared schema
    root/_commits/<seq>.json                 {"snapshot": ..., "meta": {...}, "files": {...}}

A commit names the files of every table that its own snapshot does not hold whole: those of a table
that did not change, the folders of a table that only grows, or a table's files together with the
rows that changed since they were written.  What a run writes then follows what it changes.  A series of
commits can share one set of changed rows, each of which says for which steps of the series it counts.

Readers take the highest-numbered commit.  A commit record is written under a name that readers
ignore and then renamed, never over another one.  So a run that stops at any point leaves the
previous snapshot current, and where the filesystem renames atomically (HDFS and local disks do,
plain object stores do not), two writers cannot both publish one sequence number.  All file access goes through Hadoop's FileSystem API, so
the root can be any filesystem the cluster mounts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baize.functions.text import join_keys_null_safe
from baize.operators.merge import ACTION, apply_actions
from baize.sources.schemas import conform

# A table is written whole again once its changed rows take up this many bytes and this share of it.
REWRITE_BYTES = 64 << 20
REWRITE_SHARE = 0.1

# The first step for which a changed row counts, and the first for which it no longer does.
SINCE, UNTIL = "since", "until"


@dataclass(frozen=True)
class Snapshot:
    """An unpublished (or published) snapshot folder."""

    seq: int
    path: str

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def after(self, commits: int) -> Snapshot:
        """The same folder, to be published after so many other commits."""
        return Snapshot(self.seq + commits, self.path)


class SnapshotStore:
    """Tables under ``root`` that are published together, with metadata per commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._io = jvm.org.apache.commons.io.IOUtils

    # -- commits ---------------------------------------------------------------------------
    def _commits(self) -> list[int]:
        path = self._Path(f"{self.root}/_commits")
        if not self._fs.exists(path):
            return []
        seqs = []
        for status in self._fs.listStatus(path):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                seqs.append(int(name[:-5]))
        return sorted(seqs)

    def current(self) -> dict | None:
        """The latest commit record, or None when nothing was published."""
        seqs = self._commits()
        if not seqs:
            return None
        stream = self._fs.open(self._Path(f"{self.root}/_commits/{seqs[-1]:010d}.json"))
        try:
            data = bytes(self._io.toByteArray(stream))
        finally:
            stream.close()
        record = json.loads(data.decode("utf-8"))
        record["seq"] = seqs[-1]
        return record

    def begin(self) -> Snapshot:
        """A fresh snapshot folder for this run (not yet visible to readers)."""
        seqs = self._commits()
        seq = (seqs[-1] if seqs else 0) + 1
        return Snapshot(seq, f"{self.root}/snapshots/{seq:010d}-{uuid.uuid4().hex[:12]}")

    def write(self, snap: Snapshot, name: str, df: DataFrame, schema) -> DataFrame:
        """Write one table of ``snap`` under its declared schema and return it read back."""
        conform(df, schema).write.mode("errorifexists").parquet(snap.table(name))
        return self.spark.read.schema(schema).parquet(snap.table(name))

    def append(self, snap: Snapshot, name: str, df: DataFrame, schema, record: dict | None) -> dict:
        """Write rows to add to a table that only grows; returns its files for :meth:`publish`."""
        conform(df, schema).write.mode("errorifexists").parquet(snap.table(name))
        earlier = self.files_of(name, record)["table"] if record else []
        return {"table": [*earlier, self._relative(snap.table(name))]}

    def change(self, snap: Snapshot, name: str, actions: DataFrame, schema, key: Sequence[str], record: dict) -> dict:
        """Change rows of the table that ``record`` publishes; returns its files for :meth:`publish`.

        ``actions`` has the changed rows (see :func:`baize.operators.merge.apply_actions`).  They are
        written together with those of earlier commits, so that a reader meets one set of them; the
        table itself is left as it is until the changed rows have grown to a share of it.
        """
        files = self.files_of(name, record)
        if "changes" in files:
            if self._outgrown(files):
                self.write(snap, name, apply_actions(self.read(name, schema, record), actions, key), schema)
                return {"table": [self._relative(snap.table(name))]}
            earlier = self._actions(files, schema)
            actions = actions.unionByName(join_keys_null_safe(earlier, actions.select(*key), list(key), "left_anti"))
        where = f"{snap.path}/changes/{name}"
        actions.write.parquet(where)
        return {"table": files["table"], "changes": self._relative(where), "key": list(key)}

    def change_over_time(
        self, snap: Snapshot, name: str, actions: DataFrame, schema, key: Sequence[str], record: dict, start: int
    ) -> dict:
        """Like :meth:`change` for a series of commits, the first being that of step ``start``.

        Each row of ``actions`` has the steps for which it counts.  To publish one of the commits, add its
        ``step`` to the files returned.
        """
        files = self.files_of(name, record)
        table = files["table"]
        if "changes" in files and self._outgrown(files):
            self.write(snap, name, self.read(name, schema, record), schema)
            table = [self._relative(snap.table(name))]
        elif "changes" in files:
            # An earlier change counts until its row changes again.
            again = actions.groupBy(*key).agg(F.min(SINCE).alias(UNTIL))
            earlier = join_keys_null_safe(self._actions(files, schema), again, list(key), "left")
            last = F.coalesce(UNTIL, F.lit(2**31 - 1))
            actions = actions.unionByName(earlier.withColumns({SINCE: F.lit(start), UNTIL: last}))
        where = f"{snap.path}/changes/{name}"
        actions.write.parquet(where)
        return {"table": table, "changes": self._relative(where), "key": list(key)}

    def publish(self, snap: Snapshot, meta: dict | None = None, files: dict[str, dict] | None = None) -> dict:
        """Make ``snap`` current.  Fails if another writer published the same sequence number.

        ``files`` names the files of the tables that the snapshot does not hold whole, as
        :meth:`files_of`, :meth:`append` and :meth:`change` give them.
        """
        record = {"snapshot": self._relative(snap.path), "meta": meta or {}, "files": files or {}}
        path = self._Path(f"{self.root}/_commits/{snap.seq:010d}.json")
        draft = self._Path(f"{self.root}/_commits/.{snap.seq:010d}-{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(record, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        sc = self.spark.sparkContext
        files = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), sc._jsc.hadoopConfiguration())
        rename = sc._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename")
        files.rename(draft, path, sc._jvm.java.lang.reflect.Array.newInstance(rename, 0))
        record["seq"] = snap.seq
        return record

    def discard(self, snap: Snapshot) -> None:
        """Remove an unpublished snapshot folder this run created."""
        current = self.current()
        if current is not None and f"{self.root}/{current['snapshot']}" == snap.path:
            raise ValueError("refusing to remove the published snapshot")
        for seq in self._commits():
            if seq == snap.seq:
                raise ValueError("refusing to remove a published snapshot")
        path = self._Path(snap.path)
        if self._fs.exists(path):
            self._fs.delete(path, True)

    # -- reading ---------------------------------------------------------------------------
    def files_of(self, name: str, record: dict | None = None) -> dict:
        """Where a published table lies: its folders and, if it has any, its changed rows."""
        record = record or self.current()
        if record is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return record["files"].get(name) or {"table": [f"{record['snapshot']}/{name}"]}

    def read(self, name: str, schema, record: dict | None = None) -> DataFrame:
        """A table of the current (or given) published snapshot."""
        files = self.files_of(name, record)
        table = self.spark.read.schema(schema).parquet(*[f"{self.root}/{p}" for p in files["table"]])
        if "changes" not in files:
            return table
        return apply_actions(table, self._actions(files, schema), files["key"])

    def _actions(self, files: dict, schema: T.StructType) -> DataFrame:
        """The changed rows of a table, at the step that ``files`` names if they are those of a series."""
        times = [T.StructField(c, T.IntegerType()) for c in (SINCE, UNTIL) if "step" in files]
        changed = T.StructType([T.StructField(ACTION, T.StringType()), *schema.fields, *times])
        rows = self.spark.read.schema(changed).parquet(f"{self.root}/{files['changes']}")
        if times:
            rows = rows.where((F.col(SINCE) <= files["step"]) & (F.col(UNTIL) > files["step"])).drop(SINCE, UNTIL)
        return rows

    def _outgrown(self, files: dict) -> bool:
        return self._bytes(files["changes"]) > max(REWRITE_BYTES, REWRITE_SHARE * sum(map(self._bytes, files["table"])))

    def _relative(self, path: str) -> str:
        return path[len(self.root) + 1:]

    def _bytes(self, relative: str) -> int:
        return self._fs.getContentSummary(self._Path(f"{self.root}/{relative}")).getLength()

"""Incremental loading on plain Parquet: high-water marks, keyed upserts, a schema
guard, and tables whose writes are committed through a small run log.

Parquet has no transactions, so a write that stops half way can leave files behind.
Both table kinds here write every attempt to a fresh folder and make it visible only
by committing a one-line record afterwards. Readers see committed folders only, so
a stopped write is never half visible, a restarted run neither loses nor repeats
rows, and a run already committed is skipped.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartflow.functions import surrogate_key
from cartflow.sources import fs

#: Codec of stored tables. Their hexadecimal keys take half the space that they take under Snappy.
CODEC = "zstd"

# --------------------------------------------------------------------------- marks and merges


def high_water_mark(target: DataFrame, column: str, floor: int = 0) -> Column:
    """The target's maximum ``column``, or ``floor`` when it is empty, as a scalar subquery."""
    return target.select(F.coalesce(F.max(column), F.lit(floor))).scalar()


def newer_than(source: DataFrame, target: DataFrame, column: str, floor: int = 0) -> DataFrame:
    """Source rows strictly above the target's high-water mark.

    The mark is a scalar subquery, so the comparison reaches the source's Parquet
    scan as a runtime filter. Late rows at or below the mark are never selected.
    """
    return source.where(F.col(column) > high_water_mark(target, column, floor))


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Batch rows replace target rows with the same key; other target rows stay.

    Target rows whose key is in the batch are removed with a left anti join on the
    key columns, then the batch is appended.
    """
    kept = target.join(batch.select(*key).distinct(), list(key), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


# --------------------------------------------------------------------------- schema guard


class SchemaDriftError(RuntimeError):
    """An incoming batch's columns or types differ from the target table's."""

    def __init__(self, differences: list[tuple]):
        self.differences = differences
        super().__init__(f"schema drift: {differences}")


def schema_diff(batch: StructType, target: StructType) -> list[tuple[str, str, str | None, str | None]]:
    """``(column_name, change, target_type, batch_type)`` per differing column.

    Names compare case-insensitively; nullability and column order are ignored.
    change is 'added' (only in the batch), 'dropped' (only in the target) or
    'retyped'.
    """
    b = {f.name.lower(): f for f in batch.fields}
    t = {f.name.lower(): f for f in target.fields}
    out = []
    for name, field in t.items():
        if name not in b:
            out.append((field.name, "dropped", field.dataType.simpleString(), None))
        elif b[name].dataType.simpleString() != field.dataType.simpleString():
            out.append((field.name, "retyped", field.dataType.simpleString(), b[name].dataType.simpleString()))
    for name, field in b.items():
        if name not in t:
            out.append((field.name, "added", None, field.dataType.simpleString()))
    return out


def check_schema(batch: StructType, target: StructType) -> None:
    """Raise :class:`SchemaDriftError` when the schemas differ."""
    differences = schema_diff(batch, target)
    if differences:
        raise SchemaDriftError(differences)


# --------------------------------------------------------------------------- hashed keys in storage

#: Metadata of a stored column: the columns that its keys are hashes of.
HASH_OF = "hash_of"


def without_hashes(rows: DataFrame, hashes: Mapping[str, Sequence[str]]) -> DataFrame:
    """``rows`` for storing, without the surrogate keys that follow from their row.

    ``hashes`` has the columns that each key is made of. Hashes don't compress and would take
    most of a table's space. NULL stands for a key that is the hash of its row's columns; any
    other value is kept as it is, in a struct. :func:`with_hashes` gives the same rows back.
    """
    for name in [c for c in rows.columns if c in hashes]:
        comment = rows.schema[name].metadata
        other = F.when(~F.col(name).eqNullSafe(surrogate_key(*hashes[name])), F.struct(F.col(name).alias("value")))
        rows = rows.withColumn(name, other).withMetadata(name, {**comment, HASH_OF: list(hashes[name])})
    return rows


def with_hashes(stored: DataFrame) -> DataFrame:
    """Stored rows with all their surrogate keys, see :func:`without_hashes`."""
    for field in [f for f in stored.schema if HASH_OF in f.metadata]:
        kept = F.col(field.name)
        key = F.when(kept.isNull(), surrogate_key(*field.metadata[HASH_OF])).otherwise(kept["value"])
        comment = {k: v for k, v in field.metadata.items() if k != HASH_OF}
        stored = stored.withColumn(field.name, key).withMetadata(field.name, comment)
    return stored


# --------------------------------------------------------------------------- committed tables


@dataclass
class RunRecord:
    run_id: str
    attempt: str
    rows: int
    mark: int | None
    schema: str
    folder: str | None = None


class RunLogTable:
    """An append-only table made of committed runs.

    Layout below ``path``::

        data/run=<run_id>/attempt=<token>/part-*.parquet   one folder per attempt
        _runs/<run_id>.json                                 commit record of a run

    A run's rows become part of the table when its record is written; a record is
    written once, after its attempt's Spark write has committed. The table's mark
    (the maximum of ``mark_column`` over committed rows) is kept in the records, so
    reading it costs no scan. A new table leaves out the surrogate keys named in
    ``hashes`` (:func:`without_hashes`); reading gives them back.
    """

    def __init__(
        self, spark: SparkSession, path: str, mark_column: str = "order_id", hashes: Mapping[str, Sequence[str]] | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.mark_column = mark_column
        self.hashes = hashes or {}
        self._records: list[RunRecord] | None = None

    # --- reading
    def records(self) -> list[RunRecord]:
        """Committed runs, read once from the log and kept up to date by :meth:`commit`."""
        if self._records is None:
            names = [n for n in fs.list_names(self.spark, f"{self.path}/_runs") if n.endswith(".json")]
            recs = [RunRecord(**fs.read_json(self.spark, f"{self.path}/_runs/{n}")) for n in names]
            self._records = sorted(recs, key=lambda r: r.run_id)
        return list(self._records)

    def refresh(self) -> None:
        """Forget the cached log, e.g. after another process committed runs."""
        self._records = None

    def applied(self) -> set[str]:
        return {r.run_id for r in self.records()}

    def exists(self) -> bool:
        return bool(self.records())

    def stored_schema(self) -> StructType | None:
        """The schema of the table's files."""
        recs = self.records()
        return StructType.fromJson(json.loads(recs[0].schema)) if recs else None

    def schema(self) -> StructType | None:
        stored = self.stored_schema()
        return with_hashes(self.spark.createDataFrame([], stored)).schema if stored else None

    def mark(self, floor: int = 0) -> int:
        """Highest committed ``mark_column`` value, or ``floor`` when the table is empty."""
        marks = [r.mark for r in self.records() if r.mark is not None]
        return max(marks) if marks else floor

    def read(self, before: str | None = None) -> DataFrame:
        """The rows of all committed runs, or of those whose id sorts below ``before``."""
        recs = self.records()
        if not recs:
            raise FileNotFoundError(f"no committed runs in {self.path}")
        return self._read([r for r in recs if r.rows and (before is None or r.run_id < before)])

    def read_run(self, run_id: str) -> DataFrame:
        """The rows of one committed run."""
        return self._read([r for r in self.records() if r.run_id == run_id and r.rows])

    def _read(self, recs: list[RunRecord]) -> DataFrame:
        schema, paths = self.stored_schema(), [self.folder_of(r) for r in recs]
        return with_hashes(self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema))

    def folder_of(self, rec: RunRecord) -> str:
        return rec.folder or self.attempt_path(rec.run_id, rec.attempt)

    # --- writing
    def attempt_path(self, run_id: str, attempt: str) -> str:
        return f"{self.path}/data/run={run_id}/attempt={attempt}"

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def stored(self, rows: DataFrame) -> DataFrame:
        """``rows`` in the form of the table's files."""
        schema = self.stored_schema()
        hashes = {f.name: f.metadata[HASH_OF] for f in schema if HASH_OF in f.metadata} if schema else self.hashes
        return without_hashes(rows, hashes)

    def commit(self, run_id: str, attempt: str, schema: StructType, rows: int | None = None, mark=None) -> RunRecord:
        """Make an attempt's rows part of the table.

        ``rows`` and ``mark`` are the attempt's row count and maximum mark value as
        observed while writing; when absent they are read back from the attempt.
        """
        folder = self.attempt_path(run_id, attempt)
        if not fs.has_success_marker(self.spark, folder):
            raise RuntimeError(f"attempt {folder} did not complete")
        if rows is None:
            stats = self.spark.read.parquet(folder).agg(F.count(F.lit(1)), F.max(self.mark_column)).first()
            rows, mark = stats[0], stats[1]
        rec = RunRecord(run_id, attempt, int(rows), None if mark is None else int(mark), schema.json())
        fs.write_json(self.spark, f"{self.path}/_runs/{run_id}.json", rec.__dict__)
        if self._records is not None:
            self._records = sorted([*self._records, rec], key=lambda r: r.run_id)
        return rec

    def append_runs(self, rows: DataFrame, run_col: str, run_ids: list[str]) -> list[RunRecord]:
        """Write several runs in one Spark job; ``run_col`` names each row's run.

        The rows are written once, partitioned by run, into a fresh folder; then a
        record is committed per run in ``run_ids`` order (a run without rows gets an
        empty record). Runs already committed must not be in ``run_ids``, and every row
        must belong to one of them. A stop before a run's record leaves that run
        uncommitted, to be recomputed.
        """
        applied = self.applied()
        if any(r in applied for r in run_ids):
            raise ValueError("runs already committed")
        target = self.stored_schema()
        if target is not None:
            check_schema(rows.drop(run_col).schema, self.schema())
        rows = self.stored(rows)
        attempt = self.new_attempt()
        folder = f"{self.path}/data/batch-{attempt}"
        rows.write.mode("errorifexists").partitionBy(run_col).parquet(folder, compression=CODEC)
        stats = {
            r[0]: (r[1], r[2])
            for r in self.spark.read.schema(rows.schema).parquet(folder)  # no files where there are no rows
            .groupBy(run_col)
            .agg(F.count(F.lit(1)), F.max(self.mark_column))
            .collect()
        }
        if not stats.keys() <= set(run_ids):
            raise ValueError(f"rows of runs that are not listed: {sorted(stats.keys() - set(run_ids), key=str)}")
        schema = rows.drop(run_col).schema if target is None else target
        out = []
        for run_id in run_ids:
            count, mark = stats.get(run_id, (0, None))
            rec = RunRecord(run_id, attempt, int(count), None if mark is None else int(mark), schema.json(), f"{folder}/{run_col}={run_id}")
            fs.write_json(self.spark, f"{self.path}/_runs/{run_id}.json", rec.__dict__)
            if self._records is not None:
                self._records = sorted([*self._records, rec], key=lambda r: r.run_id)
            out.append(rec)
        return out

    def append_run(self, run_id: str, rows: DataFrame) -> RunRecord | None:
        """Write ``rows`` as run ``run_id`` unless that run is already committed.

        The schema guard runs first: a changed column set or type raises before
        anything is written. Returns the new record, or None for a skipped run.
        """
        if run_id in self.applied():
            return None
        target = self.stored_schema()
        if target is not None:
            check_schema(rows.schema, self.schema())
        rows = self.stored(rows)
        attempt = self.new_attempt()
        seen = Observation(f"run-{attempt}")
        observed = rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.max(self.mark_column).alias("mark"))
        observed.write.mode("errorifexists").parquet(self.attempt_path(run_id, attempt), compression=CODEC)
        stats = seen.get
        return self.commit(run_id, attempt, rows.schema if target is None else target, stats["rows"], stats["mark"])


def _version(folder_name: str) -> int:
    """Version number of a folder ``v=<n>`` or ``v=<n>.<attempt>``."""
    return int(folder_name[2:].split(".")[0])


class VersionedTable:
    """A table rewritten as a whole into numbered versions; the newest committed wins.

    ``v=<n>/`` folders hold full copies. Writing version n+1 never touches version n,
    and the switch happens when the new folder's Spark write commits, so readers see
    either the old or the new table, never a mix. Versions are written without the surrogate
    keys named in ``hashes`` (:func:`without_hashes`); reading gives them back.
    """

    def __init__(self, spark: SparkSession, path: str, hashes: Mapping[str, Sequence[str]] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.hashes = hashes or {}

    def _committed(self) -> dict[int, str]:
        """Folder name of every committed version."""
        names = [name for name in fs.list_names(self.spark, self.path) if name.startswith("v=")]
        return {_version(name): name for name in names if fs.has_success_marker(self.spark, f"{self.path}/{name}")}

    def versions(self) -> list[int]:
        return sorted(self._committed())

    def current_path(self) -> str | None:
        committed = self._committed()
        return f"{self.path}/{committed[max(committed)]}" if committed else None

    def read(self, version: int | None = None) -> DataFrame:
        """The newest committed version, or the one with the given number."""
        committed = self._committed()
        if not committed or version is not None and version not in committed:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return with_hashes(self.spark.read.parquet(f"{self.path}/{committed[max(committed) if version is None else version]}"))

    def has_version(self, n: int) -> bool:
        return n in self.versions()

    def write_version(self, df: DataFrame, n: int) -> str:
        """Write ``df`` as version ``n`` (numbers chosen by the caller, e.g. a batch id).

        What a stopped write of the same version left behind stays aside, unread: the
        new attempt gets a folder of its own, ``v=<n>.<attempt>``.
        """
        attempts = [name for name in fs.list_names(self.spark, self.path) if name.startswith("v=") and _version(name) == n]
        if n in self._committed():
            raise FileExistsError(f"version {n} of {self.path} is already committed")
        folder = f"{self.path}/v={n:06d}" + (f".{len(attempts)}" if attempts else "")
        without_hashes(df, self.hashes).write.mode("errorifexists").parquet(folder, compression=CODEC)
        return folder

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as the next version; numbers of stopped writes are not reused."""
        taken = [_version(n) for n in fs.list_names(self.spark, self.path) if n.startswith("v=")]
        nxt = max(taken) + 1 if taken else 1
        folder = f"{self.path}/v={nxt:06d}"
        writer = without_hashes(df, self.hashes).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder, compression=CODEC)
        return folder


def schema_drift(spark: SparkSession, target: StructType, batches: dict[str, StructType]) -> DataFrame:
    """``(variant, column_name, change, target_type, batch_type)`` for every batch schema
    that differs from ``target``. Only schemas are compared; no rows are read.
    """
    rows = [(variant, *d) for variant, schema in batches.items() for d in schema_diff(schema, target)]
    return spark.createDataFrame(
        rows, "variant string, column_name string, change string, target_type string, batch_type string"
    )

"""Append-only stored tables whose runs appear all at once.

A run writes its tables to folders of its own, which no reader looks at. When
all are complete, one small file, the run's mark, names them, and from then on
every reader sees the run in all its tables. A run that stops before leaves
nothing visible, wherever it stops.

A rerun gets a new mark, which replaces the earlier one of the same run. Several
runs may write at the same time: each claims its surrogate ids in advance.

Erasing rows rewrites only the files that hold them. One more small file, the
erasure's record, then swaps these files for their shorter copies in all tables
at once; all other files stay as they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from leadmill.operators.lookups import broadcast_if_small
from leadmill.session import checkpoint_root, work_dir
from leadmill.sources.files import SharedFolder
from leadmill.sources.schemas import TABLES

RUN_COLUMN = "run_id"
ROW_COLUMN = "_row"  # a stored row's place in the job that wrote it

# Each lead is stored with its research text and the raw answer that holds this text once more.
PACKED = {"compression": "zstd"}


@dataclass(eq=False)
class Mark:
    """What one finished run made visible."""
    run_id: str
    number: int
    attempt: str
    first_id: int
    ids: int
    tables: list[str]

    @property
    def name(self) -> str:
        """The mark is an empty file; everything is in its name, so a listing tells all runs."""
        return (f"{RUN_COLUMN}={quote(self.run_id, safe=' ')}.{self.number}.{self.attempt}."
                f"{self.first_id}.{self.ids}.{'+'.join(self.tables)}")

    @classmethod
    def read(cls, name: str) -> Mark:
        run, number, attempt, first_id, ids, tables = name.rsplit(".", 5)
        return cls(unquote(run.removeprefix(f"{RUN_COLUMN}=")), int(number), attempt, int(first_id), int(ids),
                   tables.split("+"))


@dataclass
class Erasure:
    """Files that an erasure took out of sight, and the attempts that hold the rest of their rows."""
    replaced: set[str] = field(default_factory=set)
    copies: dict[str, list[str]] = field(default_factory=dict)  # by the folder of the attempt they belong to

    def line(self) -> str:
        return json.dumps({"replaced": sorted(self.replaced), "copies": self.copies})

    @classmethod
    def read(cls, line: str) -> Erasure:
        record = json.loads(line)
        return cls(set(record["replaced"]), record["copies"])

    def __add__(self, later: Erasure) -> Erasure:
        folders = [*self.copies, *later.copies]
        return Erasure(self.replaced | later.replaced,
                       {f: self.copies.get(f, []) + later.copies.get(f, []) for f in folders})


@dataclass
class Run:
    """A run that is being written. Nobody else sees it before it is finished."""
    store: Store
    run_id: str
    attempt: str = field(default_factory=lambda: uuid.uuid4().hex)
    tables: list[str] = field(default_factory=list)
    first_id: int = 0
    ids: int = 0

    def write(self, table: str, rows: DataFrame) -> None:
        """Write the run's rows of ``table``, be they none."""
        rows = rows.drop(RUN_COLUMN).withColumn(ROW_COLUMN, F.monotonically_increasing_id())
        rows.write.mode("overwrite").options(**PACKED).parquet(self.store.folder(table, self.run_id, self.attempt))
        self.tables.append(table)

    def read(self, table: str, columns: StructType | None = None) -> DataFrame:
        schema = self.store.schema(table, columns).add(ROW_COLUMN, LongType())
        return self.store.read_folders(table, schema, [(self.run_id, self.attempt)])

    def numbered(self, rows: DataFrame, above: int = 0, id_col: str = "id") -> DataFrame:
        """Rows of :meth:`read` with ids without gaps, from a range that this run claims for itself.

        A rerun with no more rows than before takes the ids of the run that it replaces.
        """
        checkpoint_root(self.store.spark)
        task = F.shiftrightunsigned(ROW_COLUMN, 33)
        before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
        # One row for each task that wrote the table.
        sizes = (rows.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
                 .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).checkpoint())
        if not self.ids:
            self.ids = int(sizes.agg(F.sum("_n")).head()[0] or 0)
            earlier = self.store.mark(self.run_id)
            fits = earlier is not None and earlier.ids >= self.ids and earlier.first_id > above
            self.first_id = earlier.first_id if fits else self.store.claim_ids(self.ids, above)
        place = F.col(ROW_COLUMN).bitwiseAND(F.lit((1 << 33) - 1))
        return (rows.join(F.broadcast(sizes), task == F.col("_task"))
                .withColumn(id_col, F.col("_before") + place + F.lit(self.first_id)).drop("_task", "_n", "_before"))

    def finish(self) -> None:
        """Make all written tables visible at once."""
        earlier = self.store.mark(self.run_id)
        self.store.marks.publish(Mark(self.run_id, earlier.number + 1 if earlier else 1, self.attempt,
                                      self.first_id, self.ids, self.tables).name)


class Store:
    """Stored tables under ``root``: ``root/<table>/run_id=<run>/attempt=<attempt>/part-*.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.marks = SharedFolder(spark, f"{self.root}/_runs")
        self.claims = SharedFolder(spark, f"{self.root}/_ids")
        self.erasures = SharedFolder(spark, f"{self.root}/_erased")

    def folder(self, table: str, run_id: str, attempt: str) -> str:
        return f"{self.root}/{table}/{RUN_COLUMN}={quote(run_id, safe=' ')}/attempt={attempt}"

    def schema(self, table: str, columns: StructType | None = None) -> StructType:
        base = columns or TABLES[table]
        return StructType([*base.fields, StructField(RUN_COLUMN, StringType(), True)])

    # --- reading ---------------------------------------------------------------

    def finished(self, table: str | None = None) -> dict[str, Mark]:
        """The latest mark of every finished run, or of every run that wrote ``table``."""
        found: dict[str, Mark] = {}
        for mark in map(Mark.read, self.marks.names()):
            if table is None or table in mark.tables:
                found[mark.run_id] = max(mark, found.get(mark.run_id, mark), key=lambda m: (m.number, m.attempt))
        return found

    def mark(self, run_id: str) -> Mark | None:
        return self.finished().get(run_id)

    def read_folders(self, table: str, schema: StructType, runs: list[tuple[str, str]]) -> DataFrame:
        erased = self.erased()
        paths = [path for run_id, attempt in runs for path in self.visible(table, run_id, attempt, erased)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
                .parquet(*paths).select(*schema.names))

    def erased(self, records: list[str] | None = None) -> Erasure:
        """All erasures so far, or those in ``records``, as one."""
        names = self.erasures.names() if records is None else records
        return reduce(Erasure.__add__, (Erasure.read(self.erasures.line(name)) for name in names), Erasure())

    def visible(self, table: str, run_id: str, attempt: str, erased: Erasure) -> list[str]:
        """What to read of an attempt: its folder, or single files once rows have been erased from it."""
        folder = self.folder(table, run_id, attempt)
        if folder not in erased.copies:
            return [folder]
        return list(self.files(table, run_id, attempt, erased).values())

    def files(self, table: str, run_id: str, attempt: str, erased: Erasure) -> dict[str, str]:
        """Path of each visible file of an attempt by its name, which Spark never uses twice."""
        folder = self.folder(table, run_id, attempt)
        folders = [folder, *(self.folder(table, run_id, copy) for copy in erased.copies.get(folder, []))]
        return {name: path for f in folders for name, path in SharedFolder(self.spark, f).data_files().items()
                if name not in erased.replaced}

    def read(self, table: str, columns: StructType | None = None) -> DataFrame:
        """All finished runs of a table; an empty frame when there are none."""
        runs = [(m.run_id, m.attempt) for m in self.finished(table).values()]
        return self.read_folders(table, self.schema(table, columns), runs)

    def read_run(self, table: str, run_id: str, columns: StructType | None = None) -> DataFrame:
        runs = [(m.run_id, m.attempt) for m in self.finished(table).values() if m.run_id == run_id]
        return self.read_folders(table, self.schema(table, columns), runs)

    def others(self, table: str, run_id: str, columns: StructType | None = None) -> DataFrame:
        """Rows of every run except ``run_id`` (what a rerun of it builds on)."""
        runs = [(m.run_id, m.attempt) for m in self.finished(table).values() if m.run_id != run_id]
        return self.read_folders(table, self.schema(table, columns), runs)

    # --- writing ---------------------------------------------------------------

    @contextmanager
    def run(self, run_id: str) -> Iterator[Run]:
        """Write the tables of one run; they appear together when the block ends without an error."""
        run = Run(self, run_id)
        yield run
        run.finish()

    def write_run(self, table: str, rows: DataFrame, run_id: str) -> None:
        """Replace the rows of ``run_id`` in ``table`` with ``rows``, be they none."""
        with self.run(run_id) as run:
            run.write(table, rows)

    def write_run_with_ids(self, table: str, rows: DataFrame, run_id: str, above: int, id_col: str = "id") -> None:
        """The same with new values in ``id_col``, all larger than ``above``."""
        staged = f"{work_dir(self.spark, 'numbering')}/rows"
        rows.withColumn(ROW_COLUMN, F.monotonically_increasing_id()).write.parquet(staged)
        with self.run(run_id) as run:
            numbered = run.numbered(self.spark.read.parquet(staged), above, id_col)
            run.write(table, numbered.select(*rows.columns))

    def erase(self, keys: dict[str, DataFrame]) -> DataFrame:
        """Erase rows from finished runs, in all given tables at the same moment.

        ``keys`` gives for each table a one-column frame: the values to erase of the column of that
        name. NULL erases nothing. Returns (table_name, rows_removed, files_rewritten, files_kept).
        No reader sees the replaced files any more; :meth:`replaced_files` lists them for deletion.
        If another erasure finishes first, this one starts again on what that has left.
        """
        held: list[DataFrame] = []
        wanted = {table: broadcast_if_small(values.dropna().distinct(), keep=held) for table, values in keys.items()}
        try:
            while True:
                records = self.erasures.names()
                now = Erasure()
                report = [(table, *self._erase_from(table, values, self.erased(records), now))
                          for table, values in wanted.items()]
                number = int(records[-1]) + 1 if records else 1
                if not now.replaced or self.erasures.publish(f"{number:012d}", now.line()):
                    return self.spark.createDataFrame(
                        report, "table_name string, rows_removed long, files_rewritten long, files_kept long")
        finally:
            for values in held:
                values.unpersist()

    def _erase_from(self, table: str, values: DataFrame, before: Erasure, now: Erasure) -> tuple[int, int, int]:
        """Copy the files that hold ``values`` without these rows, and note the swap in ``now``."""
        (key,) = values.columns
        runs = {mark: self.files(table, mark.run_id, mark.attempt, before) for mark in self.finished(table).values()}
        paths = [path for files in runs.values() for path in files.values()]
        if not paths:
            return 0, 0, 0
        # One pass over the key column finds the files.
        found = (self.spark.read.parquet(*paths).select(key, F.col("_metadata.file_name").alias("_file"))
                 .join(values, key, "left_semi").groupBy("_file").agg(F.count(F.lit(1)).alias("_n")).collect())
        hits = {r["_file"]: r["_n"] for r in found}
        for mark, files in runs.items():
            touched = [name for name in files if name in hits]
            if touched:
                copy = uuid.uuid4().hex
                rows = self.spark.read.parquet(*(files[name] for name in touched))
                (rows.join(values, key, "left_anti").select(*rows.columns)
                 .write.options(**PACKED).parquet(self.folder(table, mark.run_id, copy)))
                now.replaced.update(touched)
                now.copies.setdefault(self.folder(table, mark.run_id, mark.attempt), []).append(copy)
        return sum(hits.values()), len(hits), len(paths) - len(hits)

    def replaced_files(self) -> list[str]:
        """Files that still hold erased rows. Delete them once no reader that began earlier is at work."""
        erased = self.erased()
        found = (SharedFolder(self.spark, f"{folder.rpartition('=')[0]}={attempt}").data_files()
                 for folder, copies in erased.copies.items() for attempt in (folder.rpartition("=")[2], *copies))
        return sorted(path for files in found for name, path in files.items() if name in erased.replaced)

    def claim_ids(self, count: int, above: int = 0) -> int:
        """First of ``count`` ids that no other run gets, all larger than ``above``.

        Claims are numbered files that say where a range ends. Only one run can create the next one;
        a run that comes second tries again behind it.
        """
        while True:
            claims = self.claims.names()
            end = int(self.claims.line(claims[-1])) if claims else 0
            first = max(end, above) + 1
            if self.claims.publish(f"{int(claims[-1]) + 1 if claims else 1:012d}", str(first + count - 1)):
                return first

"""Warehouse tables on plain Parquet, with commits, history and point-in-time reads.

Each table is a directory partitioned by ``batch_id``; a layer run writes its rows into
its own partition path and then appends one ``run_log`` file that names the tables it
committed. Readers only see partitions that ``run_log`` names, so a run that fails half
way leaves nothing visible, and its retry overwrites the same partition paths. Batches of many
runs that are worked through together share the partition path of one of them (``stored_in``), so
that a table's files don't grow with the number of runs. There, a snapshot's row that later ones
repeat is stored once.

Tables come in three kinds:

* ``append`` - each batch adds rows (raw, bookings, fact, audit, rejects).
* ``changes`` - each batch adds change rows (``change_action``, ``change_is_update``);
  the current table is the net of all changes (silver entities, dimensions).
* ``snapshot`` - each batch holds the whole table (the small daily metrics table).

A ``RETIRE`` row in ``run_log`` says that a later batch of an append table holds what is left of
an earlier one, which current reads then leave out; reads of an earlier time still see it.

A ``changes`` table can be compacted: :meth:`Warehouse.compact` writes the net rows up to
its last committed batch into ``<table>__state``, so the current state (and any read at
or after that batch) nets the compacted rows plus later batches only. History reads and
change feeds keep reading the change rows themselves.
"""

from __future__ import annotations

import datetime as dt
from bisect import insort
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate, pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, functions as F, types as T

from skyledger import schemas
from skyledger.operators.changes import state_as_of, expand_copies, net_weights, \
    state_from_weights
from skyledger.operators.keys import max_key
from skyledger.sources.scratch import CODEC, scratch_root, shared_dir, small_table, written

RUN_LOG = schemas.struct(
    ("batch_id", schemas.L), ("layer", schemas.S), ("table_name", schemas.S),
    ("event", schemas.S), ("query_text", schemas.S), ("start_time", schemas.TS),
    ("commit_time", schemas.TS), ("consumed_upto", schemas.L), ("source_epoch", schemas.L),
    ("note", schemas.S), ("run_id", schemas.S), ("key_high", schemas.L), ("stored_in", schemas.L))

#: In a partition path that batches share: the batch that a row belongs to.
OWN_BATCH = T.StructField("_batch", T.LongType())

#: In a shared path of a snapshot table: the last batch that still holds the row as it is.
UPTO = T.StructField("_upto", T.LongType())

#: What each batch of a snapshot table sets anew in all its rows: its number and its time.
STAMPS = {"_written_batch": "_of", "last_updated": "_at"}

TABLES = {
    "raw_airline_data": (schemas.struct(*[(f.name, f.dataType) for f in schemas.RAW.fields],
                                        ("_file_seq", schemas.L)), "append"),
    "rejected_rows": (schemas.REJECTS, "append"),
    "loaded_files": (schemas.LOADED_FILES, "append"),
    "staging_passengers": (schemas.STAGING_PASSENGERS, "changes"),
    "staging_airports": (schemas.STAGING_AIRPORTS, "changes"),
    "staging_flight_bookings": (schemas.struct(*[(f.name, f.dataType)
                                                 for f in schemas.STAGING_BOOKINGS.fields],
                                               ("_file_seq", schemas.L)), "append"),
    "dim_passengers": (schemas.DIM_PASSENGERS, "changes"),
    "dim_airports": (schemas.DIM_AIRPORTS, "changes"),
    "fact_bookings": (schemas.struct(*[(f.name, f.dataType) for f in schemas.FACT_BOOKINGS.fields],
                                     ("_file_seq", schemas.L)), "append"),
    "agg_daily_booking_metrics": (schemas.struct(*[(f.name, f.dataType)
                                                   for f in schemas.DAILY_METRICS.fields],
                                                 ("_written_batch", schemas.L)), "snapshot"),
    "audit_log": (schemas.AUDIT_LOG, "append"),
    "user_continents": (schemas.ROLE_GRANTS, "snapshot"),
}


class TableDroppedError(RuntimeError):
    """Raised when a dropped table is read."""


class Warehouse:
    """All tables of one warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str, tables: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(TABLES if tables is None else tables)
        self._log_rows: list | None = None
        self._held: list | None = None  # run-log rows of an open transaction
        self._together: dict[str, dict[int, int]] = {}  # by table: batches written into another's path

    # ---- run log -------------------------------------------------------------------
    def run_log(self) -> DataFrame:
        try:
            return self.spark.read.schema(RUN_LOG).parquet(f"{self.root}/run_log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RUN_LOG).limit(0)

    def log_rows(self) -> list:
        """Committed run-log rows (one per batch and table: a few per run)."""
        if self._log_rows is None:
            self._log_rows = sorted(self.run_log().collect(),
                                    key=lambda r: (r.batch_id, r.table_name or ""))
        return self._log_rows

    def next_batch_id(self) -> int:
        return max((r.batch_id for r in self.log_rows()), default=0) + 1

    def commits(self, table: str | None = None, layer: str | None = None) -> list:
        return [r for r in self.log_rows() if r.event == "COMMIT"
                and (table is None or r.table_name == table)
                and (layer is None or r.layer == layer)]

    def committed_batches(self, table: str, upto_time=None, below_batch=None,
                          after_batch=None) -> list[int]:
        seen = [r for r in self.log_rows() if r.table_name == table
                and (upto_time is None or r.commit_time <= upto_time)
                and (below_batch is None or r.batch_id < below_batch)]
        retired = {int(r.note) for r in seen if r.event == "RETIRE"}
        return sorted({r.batch_id for r in seen if r.event == "COMMIT"
                       and r.batch_id not in retired
                       and (after_batch is None or r.batch_id > after_batch)})

    def consumed_upto(self, layer: str) -> int:
        return max((r.consumed_upto or 0 for r in self.commits(layer=layer)), default=0)

    def layer_done(self, layer: str, run_id: str) -> bool:
        """True when ``layer`` already committed as part of the run ``run_id``."""
        return any(r.run_id == run_id for r in self.commits(layer=layer))

    def issued_key(self, table: str, key_col: str) -> int:
        """Largest surrogate key ever issued in ``table`` (0 before any).

        Every commit that writes keys records its high-water mark in the run log, so the
        answer comes from the log, not from a scan of the table's whole history. A table
        with a commit that carries no mark is scanned instead.
        """
        commits = self.commits(table)
        if all(r.key_high is not None for r in commits):
            return max((r.key_high for r in commits), default=0)
        return max_key(self.history(table), key_col)

    def epoch_done(self, layer: str, stream: str, epoch: int) -> bool:
        """Whether ``layer`` has committed this micro-batch of this stream (by its run id)."""
        return any(r.source_epoch == epoch and r.run_id == stream for r in self.commits(layer=layer))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Publish the commits made inside together at the end. Until then only this object
        sees them; if the block fails, none of them happened."""
        before, self._held = list(self.log_rows()), []
        try:
            yield
            self._append_log(self._held)
        except BaseException:
            self._log_rows = before
            raise
        finally:
            self._held = None

    def _append_log(self, rows: list[tuple]) -> None:
        if rows:
            small_table(self.spark, rows, RUN_LOG).coalesce(1).write.mode("append").parquet(
                f"{self.root}/run_log")

    def commit(self, batch_id: int, layer: str, tables: list[str], clock: dt.datetime,
               query_text: str, consumed_upto: int | None = None,
               source_epoch: int | None = None, note: str | None = None,
               event: str = "COMMIT", run_id: str | None = None,
               key_high: dict[str, int] | None = None) -> None:
        """Make a batch visible: one small file appended last, after every table write.
        ``key_high`` names, per table that issues surrogate keys, the largest key issued
        up to and including this batch."""
        key_high = key_high or {}
        rows = [(batch_id, layer, t, event, query_text, clock, clock, consumed_upto,
                 source_epoch, note, run_id, key_high.get(t), self._together.get(t, {}).get(batch_id))
                for t in tables or [None]]
        if self._held is None:
            self._append_log(rows)
        else:
            self._held.extend(rows)
        if self._log_rows is not None:
            # One writer per warehouse at a time: keep the cached log instead of
            # listing and reading every run-log file again.
            names = RUN_LOG.fieldNames()
            for r in rows:
                insort(self._log_rows, Row(**dict(zip(names, r))),
                       key=lambda r: (r.batch_id, r.table_name or ""))

    # ---- storage ---------------------------------------------------------------------
    def schema(self, table: str) -> T.StructType:
        schema, kind = self.tables[table]
        return schemas.with_change_cols(schema) if kind == "changes" else schema

    def kind(self, table: str) -> str:
        return self.tables[table][1]

    def partition_path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch_id={batch_id}"

    def write(self, table: str, batch_id: int, df: DataFrame) -> None:
        """Write a batch's rows for ``table``; invisible until the batch commits. The
        partition path itself is overwritten, so a retried batch replaces its leftovers
        (an empty batch too)."""
        cols = [f.name for f in self.schema(table).fields]
        df.select(*cols).to(self.schema(table)).write.mode("overwrite").parquet(
            self.partition_path(table, batch_id), compression=CODEC)

    def write_batches(self, table: str, rows: DataFrame, path_of: int) -> dict[int, int]:
        """Write the rows of many batches at once, told apart by ``batch_id``, into the partition
        path of the batch ``path_of``; invisible until they commit. Returns how many rows each batch
        has. The commit of one without rows must not name the table."""
        stored = self._write_shared(table, rows, path_of, OWN_BATCH)
        counts = {r["_batch"]: r["count"] for r in stored.groupBy("_batch").count().collect()}
        self._together[table] = self._together.get(table, {}) | dict.fromkeys(counts, path_of)
        return counts

    def write_snapshots(self, table: str, rows: DataFrame, batches: list[int], path_of: int) -> dict[int, int]:
        """As :meth:`write_batches` for a snapshot table, of which each of the ascending ``batches``
        holds all rows: one that stays as it is from ``batch_id`` to ``_upto`` is written once, and
        gets the ``STAMPS`` of a batch when that is read."""
        stamped = rows.withColumns({c: F.lit(None) for c in STAMPS})
        steps = self._write_shared(table, stamped, path_of, OWN_BATCH, UPTO).select(F.inline(F.array(
            F.struct(F.col("_batch").alias("at"), F.lit(1).alias("n")),
            F.struct((F.col("_upto") + 1).alias("at"), F.lit(-1).alias("n")))))
        change = {r["at"]: r["n"] for r in steps.groupBy("at").agg(F.sum("n").alias("n")).collect()}
        held = accumulate(sum(change.get(at, 0) for at in range(before + 1, b + 1))
                          for before, b in pairwise([min([0, *change]), *batches]))
        counts = {b: n for b, n in zip(batches, held) if n}
        self._together[table] = self._together.get(table, {}) | dict.fromkeys(counts, path_of)
        return counts

    def _write_shared(self, table: str, rows: DataFrame, path_of: int, *places: T.StructField) -> DataFrame:
        """Write rows with their ``places`` (which batches they belong to), and return only these."""
        schema, path = self.schema(table), self.partition_path(table, path_of)
        rows.withColumn("_batch", F.col("batch_id")).select(*schema.names, *[p.name for p in places]).to(
            T.StructType([*schema, *places])).write.mode("overwrite").parquet(path, compression=CODEC)
        return self.spark.read.schema(T.StructType([*places])).parquet(path)

    def stored_together(self, table: str) -> dict[int, int]:
        """The batches of ``table`` that share a partition path, with the batch it is named after."""
        return {r.batch_id: r.stored_in for r in self.commits(table)
                if r.stored_in is not None} | self._together.get(table, {})

    def is_dropped(self, table: str) -> bool:
        events = [r for r in self.log_rows() if r.table_name == table
                  and r.event in ("DROP", "UNDROP")]
        return bool(events) and events[-1].event == "DROP"

    def read_batches(self, table: str, batches: list[int]) -> DataFrame:
        """Rows of the given committed batches, with ``batch_id``. Only the partition folders that
        hold them are listed and read."""
        schema = T.StructType([*self.schema(table), T.StructField("batch_id", T.LongType())])
        if not batches:  # known to be empty when planned, so that joins with it fall away
            return self.spark.createDataFrame([], schema).limit(0)
        shared, wanted = self.stored_together(table), set(batches)
        folders = {shared.get(b, b) for b in wanted}
        rows = (self.spark.read.schema(T.StructType([*schema, OWN_BATCH, UPTO]))
                .option("basePath", f"{self.root}/{table}")
                .parquet(*[self.partition_path(table, b) for b in sorted(folders)]))
        if folders.isdisjoint(shared.values()):
            return rows.select(*schema.names)
        if self.kind(table) == "snapshot":
            return self._snapshots(table, rows, wanted).select(*schema.names)
        rows = rows.withColumn("batch_id", F.coalesce("_batch", "batch_id")).select(*schema.names)
        others = [b for b, folder in shared.items() if folder in folders and b not in wanted]
        if not others:
            return rows
        first, last = min(wanted), max(wanted)
        return rows.where(F.col("batch_id").between(first, last)
                          & ~F.col("batch_id").isin([b for b in others if first < b < last]))

    def _snapshots(self, table: str, rows: DataFrame, wanted: set[int]) -> DataFrame:
        """The stored ``rows`` of a snapshot table once for each of the ``wanted`` batches that holds them."""
        times = {r.batch_id: r.start_time for r in self.commits(table)}
        batches = small_table(self.spark, [(b, times.get(b)) for b in sorted(wanted)],
                              "_of bigint, _at timestamp_ntz")
        since = F.coalesce("_batch", "batch_id")
        held = rows.join(F.broadcast(batches), F.col("_of").between(since, F.coalesce("_upto", since)))
        return held.withColumns({"batch_id": F.col("_of")} | {
            c: F.when(F.col("_upto").isNull(), F.col(c)).otherwise(F.col(stamp))
            for c, stamp in STAMPS.items() if c in rows.columns})

    def history(self, table: str, upto_time=None, below_batch=None, after_batch=None,
                check_dropped: bool = True) -> DataFrame:
        """Committed rows (or change rows) of ``table`` with ``batch_id``."""
        if check_dropped and self.is_dropped(table):
            raise TableDroppedError(f"table {table} is dropped")
        return self.read_batches(table, self.committed_batches(
            table, upto_time=upto_time, below_batch=below_batch, after_batch=after_batch))

    def read(self, table: str, upto_time=None, below_batch=None,
             check_dropped: bool = True, only: DataFrame | None = None) -> DataFrame:
        """The table's rows, now or as of a commit time or before a batch. ``only`` names the
        keys wanted of an entity table: others are left out before any row is shuffled."""
        cols = [f.name for f in self.tables[table][0].fields]
        kind = self.kind(table)
        if kind == "snapshot":
            batches = self.committed_batches(table, upto_time=upto_time,
                                             below_batch=below_batch)
            if check_dropped and self.is_dropped(table):
                raise TableDroppedError(f"table {table} is dropped")
            return self.read_batches(table, batches[-1:]).select(*cols)
        if kind == "append":
            return self.history(table, upto_time=upto_time, below_batch=below_batch,
                                check_dropped=check_dropped).select(*cols)
        if check_dropped and self.is_dropped(table):
            raise TableDroppedError(f"table {table} is dropped")
        return self.current(table, self.committed_batches(
            table, upto_time=upto_time, below_batch=below_batch), only)

    def only_first(self, table: str, batches: list[int]) -> bool:
        """Whether ``batches`` are just the first that a changes table ever got. There was nothing
        to change or delete before it, so its rows are inserts that no other row takes back, unless a
        statement brought a whole change log."""
        return (len(batches) == 1 and self.committed_batches(table)[:1] in ([], batches)
                and all(r.layer != "statement" for r in self.commits(table) if r.batch_id in batches))

    def current(self, table: str, batches: list[int], only: DataFrame | None = None) -> DataFrame:
        """The rows of a changes table after ``batches``, for the keys in ``only`` if given."""
        if self.only_first(table, batches):
            rows = self.read_batches(table, batches).select(*self.tables[table][0].names)
            return rows if only is None else rows.join(only, only.columns, "left_semi")
        return expand_copies(self.state(table, batches, only))

    # ---- compaction --------------------------------------------------------------------
    def state_path(self, table: str, upto_batch: int) -> str:
        return f"{self.root}/{table}__state/upto={upto_batch}"

    def compactions(self, table: str) -> list[int]:
        """Batches up to which ``table`` has committed compacted state, oldest first."""
        return sorted({r.batch_id for r in self.log_rows()
                       if r.event == "COMPACT" and r.table_name == table})

    def state(self, table: str, batches: list[int], only: DataFrame | None = None) -> DataFrame:
        """Net rows (with ``copies``) of a changes table over the committed ``batches``, for the
        keys in ``only`` if given.

        When a compaction up to batch N covers exactly the batches up to N that this
        read includes, it nets the compacted rows plus the batches after N."""
        cols = [f.name for f in self.tables[table][0].fields]
        wanted = lambda rows: rows if only is None else rows.join(only, only.columns, "left_semi")
        committed = self.committed_batches(table)
        for upto in reversed(self.compactions(table)):
            if [b for b in committed if b <= upto] == [b for b in batches if b <= upto]:
                weights = self.spark.read.schema(self._weights_schema(table)).parquet(
                    self.state_path(table, upto))
                later = self.read_batches(table, [b for b in batches if b > upto])
                return state_from_weights(wanted(weights), wanted(later), cols)
        return state_as_of(wanted(self.read_batches(table, batches)), cols, "batch_id")

    def _weights_schema(self, table: str) -> T.StructType:
        return T.StructType(list(self.tables[table][0].fields)
                            + [T.StructField("copies", T.LongType(), True)])

    def compact(self, table: str, clock: dt.datetime) -> int | None:
        """Write the net rows of ``table`` up to its last committed batch and record them
        in the run log; returns that batch, or None when there is nothing new to compact.

        The rows are written before the log names them, so a failed compaction leaves
        readers on the change rows; a retry overwrites its leftovers."""
        if self.kind(table) != "changes":
            raise ValueError(f"table {table} keeps no change rows")
        committed = self.committed_batches(table)
        if not committed or committed[-1] in self.compactions(table):
            return None
        upto = committed[-1]
        cols = [f.name for f in self.tables[table][0].fields]
        previous = [u for u in self.compactions(table) if u < upto]
        if previous:
            weights = self.spark.read.schema(self._weights_schema(table)).parquet(
                self.state_path(table, previous[-1]))
            later = self.read_batches(table, [b for b in committed if b > previous[-1]])
            rows = (weights.select(*cols, "copies").unionByName(
                net_weights(later, cols).select(*cols, "copies"))
                .groupBy(*cols).agg(F.sum("copies").cast("long").alias("copies"))
                .where(F.col("copies") != 0))
        else:
            rows = net_weights(self.read_batches(table, committed), cols)
        rows.select(*cols, "copies").to(self._weights_schema(table)).write.mode(
            "overwrite").parquet(self.state_path(table, upto), compression=CODEC)
        self.commit(upto, "compaction", [table], clock, f"COMPACT {table}", event="COMPACT")
        return upto

    # ---- catalog events ----------------------------------------------------------------
    def drop(self, table: str, clock: dt.datetime) -> None:
        """Drop a table by name: readers fail until it is recovered. Its files stay."""
        self.commit(self.next_batch_id(), "catalog", [table], clock,
                    f"DROP TABLE {table}", event="DROP")

    def undrop(self, table: str, clock: dt.datetime) -> None:
        """Recover a dropped table under its old name, rows and keys as last committed."""
        if not self.is_dropped(table):
            raise ValueError(f"table {table} is not dropped")
        self.commit(self.next_batch_id(), "catalog", [table], clock,
                    f"UNDROP TABLE {table}", event="UNDROP")

    def table_names(self) -> list[str]:
        return list(self.tables)

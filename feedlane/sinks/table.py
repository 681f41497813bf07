"""The typed target table, file-backed or JDBC.

``FileTable`` keeps its rows in named loads: every write names its load, and
writing a load again replaces exactly that load.  A replayed micro-batch or a
rerun therefore never adds rows twice.  A small list names the folder of each
load, so a repair writes only the loads it changes, and loads can be merged
while a stream writes others.  ``JdbcTable`` appends through Spark's JDBC writer.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from feedlane import schema as S
from feedlane.session import materialize

LOAD = "load"


def new_load(name: str) -> str:
    """A load name never used before, so that a rerun adds to earlier loads instead of replacing one."""
    return f"{name}-{uuid.uuid4().hex[:12]}"


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, table: str) -> None:
    """Create the database of ``database.table`` where it is missing; a bare table name needs none."""
    database = table.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def load_named_table(rows: DataFrame, table: str) -> DataFrame:
    """Load change rows into the catalog table ``database.table`` and return it.

    Database and table are created where they are missing; what they hold
    stays.  Rows whose uid the table has are skipped, so a rerun adds nothing.
    """
    spark = rows.sparkSession
    create_database(spark, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_columns(S.target_schema())}) USING parquet")
    new = rows.select(*S.TARGET_COLUMNS).dropDuplicates(["uid"]).join(spark.table(table).select("uid"), "uid", "left_anti")
    new.select(*S.TARGET_COLUMNS).write.insertInto(table)
    return spark.table(table)


def _with_load_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(LOAD, T.StringType())])


_LOADS = "load string, folder string, rows long"
#: Writers in one process take turns when they publish a new list of loads.
_TURNS: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)


@dataclass
class FileTable:
    """The target table as parquet files, one folder for each load.

    ``versions/N`` lists the loads of version N with their folders.  Data is
    written first and takes effect when the next list appears, so readers see
    the table before or after a change and never in between, and a change that
    breaks off leaves the table as it was.  Files of earlier versions stay for
    readers that still use them.

    Streams and repairs of one process may write at the same time.  Writers in
    different processes must not: a file store may let both publish one version.
    """
    path: str
    schema: T.StructType = field(default_factory=S.target_schema)
    _version: int = field(default=-1, init=False, repr=False, compare=False)

    def _list(self, spark: SparkSession, version: int) -> DataFrame | None:
        try:
            return spark.read.schema(_LOADS).parquet(f"{self.path}/versions/{version}")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def version(self, spark: SparkSession) -> int:
        """The number of the newest version; -1 before the table exists."""
        newest, step = self._version, 1  # of this call alone: other threads search at the same time
        while step:  # versions have no gaps: leap ahead while there is one, then halve the leaps
            if self._list(spark, newest + step) is not None:
                newest += step
                step *= 2
            else:
                step //= 2
        self._version = newest
        return newest

    def loads(self, spark: SparkSession) -> dict[str, tuple[str, int]]:
        """Folder and number of rows of each load."""
        return self._loads_of(spark, self.version(spark))

    def _loads_of(self, spark: SparkSession, version: int) -> dict[str, tuple[str, int]]:
        return {r.load: (r.folder, r.rows) for r in self._list(spark, version).collect()} if version >= 0 else {}

    def _publish(self, spark: SparkSession, change: Callable[[dict], dict | None], first: bool = False) -> bool:
        """Make ``change`` of the newest list the next version; false if it returns None.

        With ``first`` only a table without versions gets one.
        """
        with _TURNS[self.path]:
            version = self.version(spark)
            now = None if first and version >= 0 else change(self._loads_of(spark, version))
            if now is None:
                return False
            rows = [(load, *place) for load, place in sorted(now.items())]
            spark.createDataFrame(rows, _LOADS).coalesce(1).write.parquet(f"{self.path}/versions/{version + 1}")
            return True

    def create_if_missing(self, spark: SparkSession) -> None:
        """Start an empty table; one that exists keeps its loads."""
        self._publish(spark, lambda loads: {}, first=True)

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        schema = _with_load_schema(self.schema)
        if not folders:
            return spark.createDataFrame([], schema)
        base = f"{self.path}/data"
        return (spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/{f}" for f in folders))
                .select(*schema.fieldNames()))

    def read_all(self, spark: SparkSession) -> DataFrame:
        """All rows with their load."""
        return self._read(spark, [folder for folder, _ in self.loads(spark).values()])

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, target columns only."""
        return self.read_all(spark).select(*self.schema.fieldNames())

    def _store(self, rows: DataFrame) -> dict[str, tuple[str, int]]:
        """Write rows by load; nothing reads them before they are published."""
        spark, write = rows.sparkSession, f"write={uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames(), LOAD).write.partitionBy(LOAD).parquet(f"{self.path}/data/{write}")
        stored = spark.read.schema(_with_load_schema(self.schema)).parquet(f"{self.path}/data/{write}")
        counts = stored.groupBy(LOAD).agg(F.count("*").alias("rows")).collect()
        return {r.load: (f"{write}/{LOAD}={r.load}", r.rows) for r in counts}

    def replace_loads(self, rows: DataFrame, loads: list[str], seen: dict[str, tuple[str, int]]) -> bool:
        """Put ``rows``, which name their load, in the place of ``loads``; other loads are untouched.

        ``seen`` is what ``loads()`` gave when the rows were read.  False, with the
        table as it was, if one of the loads has changed since.
        """
        stored = self._store(rows)

        def change(now: dict) -> dict | None:
            if any(now.get(load) != seen.get(load) for load in {*loads, *stored}):
                return None
            return {load: place for load, place in now.items() if load not in loads} | stored

        return self._publish(rows.sparkSession, change)

    def write_load(self, rows: DataFrame, load: str) -> None:
        """Replace load ``load`` with ``rows`` (other loads are untouched)."""
        if not re.fullmatch(r"[\w.-]+", load, re.ASCII):
            raise ValueError(f"a load's name has letters, digits, '_', '-' and '.' only, not {load!r}")
        stored = self._store(rows.withColumn(LOAD, F.lit(load)))
        self._publish(rows.sparkSession, lambda now: {k: v for k, v in now.items() if k != load} | stored)

    def write_new(self, rows: DataFrame, load: str, key: str = "uid") -> None:
        """Replace load ``load`` with those ``rows`` whose ``key`` no other load holds, each key once."""
        rows = materialize(rows.dropDuplicates([key]))
        least, most = rows.agg(F.min(key), F.max(key)).first()
        known = self.read_all(rows.sparkSession).filter((F.col(LOAD) != load) & F.col(key).between(least, most))
        self.write_load(rows.join(known.select(key), key, "left_anti"), load)

    def upsert(self, rows: DataFrame, load: str, key: str, newer: str) -> None:
        """Add rows as load ``load``; a row with a known ``key`` takes the other's place if its ``newer`` is greater.

        Rows that are not newer change nothing.  Only loads that hold replaced rows
        are rewritten, and files without keys in the range of ``rows`` are skipped.
        """
        spark, rows = rows.sparkSession, materialize(rows)
        least, most = rows.agg(F.min(key), F.max(key)).first()
        while True:
            seen = self.loads(spark)
            others = self._read(spark, [folder for name, (folder, _) in seen.items() if name != load])
            known = others.filter(F.col(key).between(least, most)).select(key, F.col(newer).alias("_known"), LOAD)
            both = materialize(rows.select(key, F.col(newer).alias("_new")).join(known, key))
            stale = both.filter("_known >= _new").select(key)
            new = rows.join(stale, key, "left_anti").withColumn(LOAD, F.lit(load))
            replaced = both.filter("_known < _new")
            changed = [r.load for r in replaced.select(LOAD).distinct().collect()]
            rest = others.filter(F.col(LOAD).isin(changed)).join(replaced.select(key), key, "left_anti")
            if self.replace_loads(new.unionByName(rest), [*changed, load], seen):
                return

    def repair(self, spark: SparkSession, repaired: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Apply ``repaired`` to the table and rewrite only the loads in which it changes a row; returns those.

        ``repaired`` takes the rows with their load and returns them, changed or
        fewer, in the same loads.  It is tried again when a stream replaced one
        of the loads meanwhile.  A batch that is replayed later writes its own load
        unrepaired.
        """
        while True:
            seen = self.loads(spark)
            before = self._read(spark, [folder for folder, _ in seen.values()])
            after = materialize(repaired(before).select(*before.columns))
            prints = [F.count("*").alias("rows"), F.sum(F.xxhash64(*before.columns).cast("decimal(38,0)")).alias("print")]
            old, new = (df.groupBy(LOAD).agg(*prints) for df in (before, after))
            changed = [r.load for r in old.join(new, [LOAD, "rows", "print"], "left_anti").select(LOAD).collect()]
            if not changed or self.replace_loads(after.filter(F.col(LOAD).isin(changed)), changed, seen):
                return changed

    def compact(self, spark: SparkSession, load: str, partitions: int | None = None, small_rows: int = 10_000_000) -> bool:
        """Merge the loads of fewer than ``small_rows`` rows into the new load ``load``, also while streams run.

        A stream writes one load per micro-batch; compacting now and then keeps
        the number of folders and small files down.  Each stream's newest load
        stays as it is: its batch may be replayed after a failure and must then
        find its own load to replace.  False if there was nothing to merge.
        """
        loads = self.loads(spark)
        newest: dict[str, str] = {}
        for name in loads:
            if stream := re.fullmatch(r"(stream-[0-9a-f]+)-[0-9]+", name):
                newest[stream[1]] = max(name, newest.get(stream[1], ""))
        small = [name for name, (_, rows) in loads.items() if rows < small_rows and name not in newest.values()]
        if len(small) < 2:
            return False
        rows = self._read(spark, [loads[name][0] for name in small]).withColumn(LOAD, F.lit(load))
        return self.replace_loads(rows.repartition(partitions) if partitions else rows, small, seen=loads)


@dataclass
class CatalogTable(FileTable):
    """The file table registered in the session catalog under ``name``.

    Created where missing (parquet, partitioned by ``load``) with its database,
    so SQL users can query it by name; each load is a partition whose location
    follows the load's folder.
    """
    name: str = "wiki_recent_changes"

    def create_if_missing(self, spark: SparkSession) -> None:
        create_database(spark, self.name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({_columns(self.schema)}, `{LOAD}` string) "
                  f"USING parquet PARTITIONED BY (`{LOAD}`) LOCATION '{self.path}/data'")
        super().create_if_missing(spark)

    def _publish(self, spark: SparkSession, change: Callable[[dict], dict | None], first: bool = False) -> bool:
        before = self.loads(spark)
        if not super()._publish(spark, change, first):
            return False
        now = self.loads(spark)
        for load in before.keys() - now.keys():
            spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION (`{LOAD}` = '{load}')")
        for load, (folder, _) in now.items():
            if before.get(load, ("",))[0] != folder:
                place = f"PARTITION (`{LOAD}` = '{load}')"
                spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {place} LOCATION '{self.path}/data/{folder}'")
                spark.sql(f"ALTER TABLE {self.name} {place} SET LOCATION '{self.path}/data/{folder}'")
        return True


@dataclass
class JdbcTable:
    """A table reached through JDBC; connection options come from the caller."""
    url: str
    table: str
    options: dict[str, str] = field(default_factory=dict)
    limits: dict[str, int] = field(default_factory=dict)
    #: What the database puts around column names.
    quote: str = '"'

    def _writer(self, df: DataFrame):
        return df.write.format("jdbc").option("url", self.url).option("dbtable", self.table).options(**self.options)

    def create_if_missing(self, spark: SparkSession) -> None:
        empty = spark.createDataFrame([], S.target_schema())
        writer = self._writer(empty).mode("ignore")
        # Bounded text, which every database can compare and index.
        writer.option("createTableColumnTypes", S.target_ddl({"uid": 64, **self.limits})).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, target columns only."""
        return (spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table)
                .option("pushDownPredicate", "false").option("preferTimestampNTZ", "true")
                .options(**self.options).load())

    def append(self, rows: DataFrame) -> None:
        """Append rows through JDBC."""
        self._writer(rows.select(*S.TARGET_COLUMNS)).mode("append").save()

    def read_uids(self, spark: SparkSession) -> DataFrame:
        """The uids of all rows, read by several tasks at once: one for each first character that ids have."""
        first = sorted("0123456789abcdef" + "r")  # digests, UUIDs and record ids
        uid = f"{self.quote}uid{self.quote}"
        parts = [f"{uid} < '{first[0]}' OR {uid} IS NULL", f"{uid} >= '{first[-1]}'"]
        parts += [f"{uid} >= '{a}' AND {uid} < '{b}'" for a, b in zip(first, first[1:])]
        options = {**self.options, "pushDownPredicate": "false"}
        return spark.read.jdbc(self.url, self.table, predicates=parts, properties=options).select("uid")

    def append_new(self, rows: DataFrame) -> None:
        """Append rows whose uid the table does not hold yet (replay-safe, costs a uid scan)."""
        self.append(rows.join(self.read_uids(rows.sparkSession), "uid", "left_anti"))

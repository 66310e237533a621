"""The ledger store: the ledger's tables as Parquet under one root folder.

* Fact tables (``shop_sales``, ``shop_purchases``) are partitioned by
  ``month`` ('YYYY-MM' of ``sale_date``). New facts are appended; changed or
  deleted facts are applied by rewriting only the touched months with
  dynamic partition overwrite. Each stored fact carries ``source_key`` (the
  mail path or CSV line it came from), which makes a retried append a no-op.
* Other tables (customers, the mail ledger, reject quarantines) are stored as
  numbered snapshots ``<table>/v=<n>``; a snapshot becomes visible only after
  Spark commits it (``_SUCCESS``), so a rewrite is atomic for readers.
  Appends go into the current snapshot.
* New ids are handed out above a recorded high-water mark per table; the
  mark is recorded before the rows are written, so a failed write leaves a gap,
  never a reused id.

Every write reads its input from staged (already written) data, so no job
overwrites a path it is reading.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.sources import tables as t
from bazaar.sources.workspace import path_exists

FACT_TABLES = ("shop_sales", "shop_purchases")
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("mail_id", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("file_mtime", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]
)
CSV_REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)
SNAPSHOT_SCHEMAS = {
    "shop_customers": t.CUSTOMERS_SCHEMA,
    "mail_ingests": t.LEDGER_SCHEMA,
    "mail_rejects": REJECTS_SCHEMA,
    "csv_rejects": CSV_REJECTS_SCHEMA,
    "imported_customers": T.StructType().add("import_id", "string").add("customer_id", "long"),
    "undone_imports": T.StructType().add("import_id", "string"),
    "refused_corrections": T.StructType().add("id", "long").add("sale_date", "timestamp_ntz").add("vendor", "string").add("item", "string").add("run_id", "string"),
    "summary_months": T.StructType().add("month", "string").add("version", "string").add("counted_at", "timestamp"),
}
MONTHLY_SCHEMAS = {
    "daily_sales": T.StructType().add("day", "date").add("vendor", "string").add("category", "string")
    .add("sales", "long").add("credits", "long").add("month", "string"),
    "mail_archive": T.StructType([*t.MAIL_FILES_SCHEMA.fields]).add("run", "string").add("month", "string"),
}


def fact_schema(name: str) -> T.StructType:
    base = t.SALES_SCHEMA if name == "shop_sales" else t.PURCHASES_SCHEMA
    return T.StructType(list(base.fields) + [T.StructField("source_key", T.StringType())])


def fact_columns(name: str) -> list[str]:
    return [f.name for f in fact_schema(name).fields]


class LedgerStore:
    """Read and write the ledger tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = uuid.uuid4().hex[:12]
        self._stage_no = 0
        self._marks: dict[str, int] = {}

    # -- file system -----------------------------------------------------
    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _fs_and_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _versions(self, name: str) -> list[int]:
        fs, p = self._fs_and_path(self._path(name, "v=*", "_SUCCESS"))
        found = fs.globStatus(p) or []
        out = []
        for st in found:
            seg = st.getPath().getParent().getName()
            if seg.startswith("v="):
                out.append(int(seg[2:]))
        return sorted(out)

    # -- reading ---------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """A table as a DataFrame; a table never written reads as empty."""
        if name in FACT_TABLES or name in MONTHLY_SCHEMAS:
            schema = MONTHLY_SCHEMAS.get(name) or T.StructType([*fact_schema(name).fields, T.StructField("month", T.StringType())])
            path = self._path(name)
            if not path_exists(self.spark, path):
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(path)
        schema = SNAPSHOT_SCHEMAS[name]
        versions = self._versions(name)
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(name, f"v={versions[-1]}"))

    def facts(self, name: str) -> DataFrame:
        """A fact table with its public columns only."""
        cols = [f.name for f in (t.SALES_SCHEMA if name == "shop_sales" else t.PURCHASES_SCHEMA).fields]
        return self.read(name).select(*cols)

    # -- staging ---------------------------------------------------------
    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once under this run's staging folder and read it back.

        Fixes non-deterministic columns (generated ids) and cuts lineage, so
        later writes never read the paths they replace.
        """
        self._stage_no += 1
        path = self._path("_staging", self.run_id, f"{self._stage_no:03d}-{label}")
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def new_run(self) -> str:
        """A label of its own for one call that changes the store."""
        self._stage_no += 1
        return f"{self.run_id}-{self._stage_no:03d}"

    def log_decisions(self, plan: DataFrame) -> DataFrame:
        """Keep what one load decided for each file, under its own number, and read it back."""
        path = self._path("decisions", f"run={self.new_run()}")
        plan.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self.spark.read.schema(plan.schema).parquet(path)

    def decisions(self) -> DataFrame:
        """The decisions of all loads so far, with their ``run``."""
        return self.spark.read.parquet(self._path("decisions"))

    # -- ids ---------------------------------------------------------------
    def _high_water(self, name: str) -> int:
        if name in self._marks:
            return self._marks[name]
        path = self._path("_ids", name)
        recorded = None
        if path_exists(self.spark, path):
            recorded = self.spark.read.parquet(path).agg(F.max("hwm")).collect()[0][0]
        if recorded is None:
            recorded = self.read(name).agg(F.max("id")).collect()[0][0]
        return int(recorded or 0)

    def _record_high_water(self, name: str, hwm: int) -> None:
        self.spark.createDataFrame([(int(hwm), self.run_id)], "hwm long, run_id string").write.mode(
            "append"
        ).parquet(self._path("_ids", name))
        self._marks[name] = max(int(hwm), self._marks.get(name, int(hwm)))

    def with_new_ids(self, df: DataFrame, name: str, column: str = "id") -> DataFrame:
        """Stage ``df`` with a fresh unique ``column`` above the table's high-water mark."""
        base = self._high_water(name) + 1
        staged = self.stage(df.withColumn(column, F.lit(base) + F.monotonically_increasing_id()), f"ids-{name}")
        top = staged.agg(F.max(column)).collect()[0][0]
        if top is not None:
            self._record_high_water(name, int(top))
        return staged

    # -- snapshot tables ---------------------------------------------------
    def replace(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the next snapshot of ``name`` (atomic for readers)."""
        versions = self._versions(name)
        nxt = (versions[-1] + 1) if versions else 1
        cols = [f.name for f in SNAPSHOT_SCHEMAS[name].fields]
        df.select(*cols).write.mode("errorifexists").option("compression", "zstd").parquet(self._path(name, f"v={nxt}"))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the current snapshot of ``name`` (creating the first one)."""
        versions = self._versions(name)
        cols = [f.name for f in SNAPSHOT_SCHEMAS[name].fields]
        if not versions:
            df.select(*cols).write.mode("errorifexists").option("compression", "zstd").parquet(self._path(name, "v=1"))
        else:
            df.select(*cols).write.mode("append").option("compression", "zstd").parquet(self._path(name, f"v={versions[-1]}"))

    # -- fact tables -------------------------------------------------------
    @staticmethod
    def months_in(df: DataFrame, column: str = "month") -> list[str]:
        """Distinct months of ``df`` on the driver: at most one value per calendar month."""
        return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)

    def read_months(self, name: str, months: list[str]) -> DataFrame:
        """A fact table restricted to ``months``, pruned to those partition folders."""
        return self.read(name).filter(F.col("month").isin(months))

    def append_facts(self, name: str, rows: DataFrame) -> int:
        """Append facts whose ``source_key`` is not stored yet; returns the rows added.

        ``rows`` must be staged. The check joins on (month, source_key), so only
        the months being appended to are scanned.
        """
        cols = fact_columns(name)
        new = rows.select(*cols).withColumn("month", F.date_format("sale_date", "yyyy-MM"))
        months = self.months_in(new)
        if not months:
            return 0
        existing = (
            self.read_months(name, months).filter(F.col("source_key").isNotNull()).select("month", "source_key")
        )
        todo = self.stage(new.join(existing, ["month", "source_key"], "left_anti"), f"append-{name}")
        n = todo.count()
        if n:
            # By month, so that a task writes to few months: else each adds a small file to all of them.
            todo.select(*cols, "month").repartitionByRange("month", "id").write.mode("append").option(
                "compression", "zstd"
            ).partitionBy("month").parquet(self._path(name))
        return n

    def rewrite_facts(self, name: str, drop: DataFrame, add: DataFrame | None = None) -> None:
        """Delete the facts in ``drop`` and write those in ``add`` instead.

        ``drop(id, month)`` names each fact with the month it is stored under, so
        only months that lose or gain a fact are read and rewritten. Facts stored
        under a ``source_key`` of ``add`` in the same month go too, which makes a
        retry harmless. Both inputs must be staged.
        """
        cols = fact_columns(name)
        moved = drop.select("month")
        if add is not None:
            add = add.select(*cols).withColumn("month", F.date_format("sale_date", "yyyy-MM"))
            moved = moved.unionByName(add.select("month"))
        months = self.months_in(moved)
        if not months:
            return
        content = self.read_months(name, months).join(drop.select("id", "month"), ["id", "month"], "left_anti")
        if add is not None:
            written = add.filter(F.col("source_key").isNotNull()).select(
                F.col("month").alias("_month"), F.col("source_key").alias("_key")
            ).distinct()
            # Facts without a key match nothing; their ids keep those of a month from meeting in one task.
            key = F.coalesce("source_key", F.col("id").cast("string"))
            again = [F.col("month") == F.col("_month"), key == F.col("_key"), F.col("source_key").isNotNull()]
            content = content.join(written, again, "left_anti").unionByName(add)
        self.overwrite_months(name, content.select(*cols, "month"), months, by="id")

    def overwrite_months(self, name: str, rows: DataFrame, months: list[str], by: str = "day") -> None:
        """Make ``rows`` all that a table partitioned by month holds of ``months``; other months stay untouched."""
        staged = self.stage(rows, f"rewrite-{name}")
        staged.repartitionByRange("month", by).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).option("compression", "zstd").partitionBy("month").parquet(self._path(name))
        # A dynamic overwrite leaves months without new rows as they were: those get an empty file.
        for month in sorted(set(months) - set(self.months_in(staged))):
            staged.drop("month").limit(0).write.mode("overwrite").parquet(f"{self._path(name)}/month={month}")

    def append_months(self, name: str, rows: DataFrame) -> None:
        """Add ``rows`` to a table partitioned by their ``month``."""
        rows.write.mode("append").partitionBy("month").parquet(self._path(name))

    def month_versions(self, name: str) -> dict[str, str]:
        """A digest of each month's files in a fact table; it changes with every write to the month."""
        found: dict[str, list[str]] = {}
        for path in sorted(self.read(name).inputFiles()):
            month = path.rsplit("month=", 1)[1].split("/", 1)[0]
            found.setdefault(month, []).append(path.rsplit("/", 1)[1])
        return {month: hashlib.sha256("\n".join(names).encode()).hexdigest() for month, names in found.items()}

    # -- setup -------------------------------------------------------------
    @classmethod
    def seed(cls, spark: SparkSession, root: str, table_dir: str) -> "LedgerStore":
        """Create a store at ``root`` holding the ledger tables of ``table_dir``."""
        store = cls(spark, root)
        for name in FACT_TABLES:
            df = t.read_table(spark, table_dir, name).withColumn("source_key", F.lit(None).cast("string"))
            df = df.select(*fact_columns(name)).withColumn("month", F.date_format("sale_date", "yyyy-MM"))
            # Range-partition on (month, id): each task writes few month folders,
            # and a busy month is still split over several tasks.
            df = df.repartitionByRange("month", "id")
            df.write.mode("errorifexists").option("compression", "zstd").partitionBy("month").parquet(store._path(name))
        store.replace("shop_customers", t.read_table(spark, table_dir, "shop_customers"))
        store.replace("mail_ingests", t.read_table(spark, table_dir, "mail_ingests"))
        # Record every table's largest id once, so id allocation reads a tiny table.
        for name in (*FACT_TABLES, "shop_customers", "mail_ingests"):
            store._record_high_water(name, store._high_water(name))
        return store

"""Declared schemas, the input tables and the layered warehouse.

The warehouse keeps seven layers (landing, staging, rejected, bronze, silver,
gold, audit) and thirteen typed Parquet tables under one root folder. Nothing is
inferred: every read applies the declared schema, and a table that has not
been written yet reads as an empty DataFrame of that schema.

Parquet has no MERGE or UPDATE, so every table that is rewritten is
partitioned and rewritten one touched partition at a time with dynamic
partition overwrite: silver and gold by snapshot date, bronze by a hash
bucket of ``coin_id``, cursors by stage and runs by start date. Append-only
tables (staging, rejects, quality metrics) are written once per key and
pruned by their id range when a write checks for existing keys. Landing is
append-only too, with one folder per extraction day; the table of landed
fetches says which ids belong to which fetch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.merge import last_per_key, newest_prices
from marketlake.session import apply_runtime_conf

LONG, INT, STR = T.LongType(), T.IntegerType(), T.StringType()
NTZ, TS, DATE, BOOL = T.TimestampNTZType(), T.TimestampType(), T.DateType(), T.BooleanType()
PRICE, CAP, PCT, SCORE = T.DecimalType(20, 8), T.DecimalType(30, 2), T.DecimalType(10, 4), T.DecimalType(5, 2)


def schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- input tables
INPUT_SCHEMAS = {
    "quote_log": schema(("ingestion_id", LONG), ("batch_id", LONG), ("source_name", STR),
                        ("extraction_timestamp", NTZ), ("payload", STR), ("created_at", NTZ)),
    "feed_pages": schema(("page_key", LONG), ("source_name", STR), ("requested_at", NTZ), ("page_no", INT),
                         ("per_page", INT), ("http_status", INT), ("elapsed_ms", INT), ("body", STR)),
    "coin_latest": schema(("coin_id", STR), ("symbol", STR), ("coin_name", STR), ("current_price", PRICE),
                          ("market_cap", CAP), ("market_cap_rank", INT), ("last_updated", NTZ),
                          ("ingestion_id", LONG), ("created_at", NTZ), ("updated_at", NTZ)),
    "coin_daily": schema(("coin_id", STR), ("symbol", STR), ("coin_name", STR), ("current_price", PRICE),
                         ("market_cap", CAP), ("market_cap_rank", INT), ("snapshot_date", DATE),
                         ("processed_at", TS), ("ingestion_id", LONG), ("last_ingestion_id", LONG)),
    "stage_cursors": schema(("pipeline_name", STR), ("last_ingestion_id", LONG), ("updated_at", NTZ)),
    "quality_log": schema(("from_id", LONG), ("run_id", LONG), ("execution_timestamp", NTZ),
                          ("total_records", LONG), ("valid_records", LONG), ("invalid_records", LONG),
                          ("quality_score", SCORE), ("created_at", NTZ)),
    "run_log": schema(("run_id", LONG), ("pipeline_name", STR), ("start_time", NTZ), ("end_time", NTZ),
                      ("duration_seconds", INT), ("records_extracted", LONG), ("records_valid", LONG),
                      ("records_invalid", LONG), ("status", STR), ("error_message", STR),
                      ("created_at", NTZ), ("start_date", DATE)),
    "run_events": schema(("event_time", NTZ), ("run_id", LONG), ("pipeline_name", STR), ("event_type", STR),
                         ("task_id", STR), ("error_message", STR)),
    "events": schema(("event_id", LONG), ("ts", NTZ), ("user_id", LONG), ("event_type", STR),
                     ("value", T.DoubleType()), ("props", STR)),
}


def input_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the given Parquet tables with its declared schema.

    Also applies the SQL settings every job relies on (UTC session clock,
    ANSI arithmetic), so a job gives the same result in any session.
    """
    apply_runtime_conf(spark)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(folder, name))


# ------------------------------------------------------------- warehouse tables
@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    schema: T.StructType
    keys: tuple
    partition_by: tuple = ()
    mode: str = "merge"  # "merge": rewritten by partition; "append": once per key; "latest": the last row per key counts
    latest_by: tuple = ()  # the columns whose highest values mark the last row of a key
    day_of: str | None = None  # a timestamp whose day names the row's folder, in place of partition_by
    stamped: bool = False  # day_of is the writing run's own clock, so that a write fills one folder

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.name}"


LAYERS = ("landing", "staging", "rejected", "bronze", "silver", "gold", "audit")

TABLES = {
    "landing.raw": TableSpec("landing", "raw", INPUT_SCHEMAS["quote_log"], ("ingestion_id",),
                             (), "append", day_of="extraction_timestamp"),
    "landing.fetches": TableSpec("landing", "fetches", schema(
        ("window_start", NTZ), ("page_no", INT), ("page_key", LONG), ("source_name", STR), ("requested_at", NTZ),
        ("n", LONG), ("batch_id", LONG), ("first_id", LONG)), ("window_start", "page_no"), (), "latest", ("batch_id",)),
    "staging.valid": TableSpec("staging", "valid", schema(
        ("ingestion_id", LONG), ("payload", STR), ("coin_id", STR), ("symbol", STR), ("coin_name", STR),
        ("current_price", PRICE), ("market_cap", CAP), ("market_cap_rank", INT), ("created_at", TS)),
                               ("ingestion_id",), (), "append", day_of="created_at", stamped=True),
    "rejected.records": TableSpec("rejected", "records", schema(("ingestion_id", LONG), ("source_payload", STR),
                                                                ("rejection_reason", STR), ("rejected_at", NTZ)),
                                  ("ingestion_id",), (), "append", day_of="rejected_at"),
    "bronze.latest": TableSpec("bronze", "latest", T.StructType(INPUT_SCHEMAS["coin_latest"].fields
                                                                + [T.StructField("bucket", INT)]),
                               ("coin_id",), ("bucket",)),
    "silver.daily": TableSpec("silver", "daily", INPUT_SCHEMAS["coin_daily"], ("coin_id", "snapshot_date"),
                              ("snapshot_date",)),
    "silver.carried": TableSpec("silver", "carried", schema(
        ("coin_id", STR), ("snapshot_date", DATE), ("current_price", PRICE), ("previous_date", DATE), ("previous_price", PRICE),
        ("bucket", INT)), ("coin_id",), ("bucket",)),
    "gold.summary": TableSpec("gold", "summary", schema(
        ("snapshot_date", DATE), ("total_coins", LONG), ("total_market_cap", CAP), ("avg_price", PRICE),
        ("highest_price", PRICE), ("lowest_price", PRICE), ("top_coin_id", STR), ("top_coin_market_cap", CAP),
        ("generated_at", TS)), ("snapshot_date",), ("snapshot_date",)),
    "gold.performers": TableSpec("gold", "performers", schema(
        ("snapshot_date", DATE), ("coin_id", STR), ("symbol", STR), ("coin_name", STR), ("current_price", PRICE),
        ("previous_price", PRICE), ("price_change", PRICE), ("price_change_pct", PCT), ("market_cap_rank", INT),
        ("performance_label", STR), ("generated_at", TS)), ("coin_id", "snapshot_date"), ("snapshot_date",)),
    "gold.dominance": TableSpec("gold", "dominance", schema(
        ("snapshot_date", DATE), ("coin_id", STR), ("symbol", STR), ("coin_name", STR), ("market_cap", CAP),
        ("total_market_cap", CAP), ("dominance_pct", PCT), ("market_cap_rank", INT), ("market_cap_tier", STR),
        ("generated_at", TS)), ("coin_id", "snapshot_date"), ("snapshot_date",)),
    "audit.cursors": TableSpec("audit", "cursors", INPUT_SCHEMAS["stage_cursors"], ("pipeline_name",),
                               ("pipeline_name",)),
    "audit.quality": TableSpec("audit", "quality", INPUT_SCHEMAS["quality_log"], ("from_id",), (), "latest",
                               ("created_at", "total_records")),
    "audit.runs": TableSpec("audit", "runs", INPUT_SCHEMAS["run_log"], ("run_id",), ("start_date",)),
}

# Folder column of the tables that keep one folder per day.
DAY = "day"

# Hash buckets of the latest-state table; a merge rewrites only the buckets it touches.
DEFAULT_BRONZE_BUCKETS = 64


def bronze_bucket(coin_id, buckets: int) -> "F.Column":
    return F.pmod(F.xxhash64(coin_id), F.lit(buckets)).cast("int")


@dataclass
class Warehouse:
    """The layered tables under one root folder.

    ``extra_reads`` lists read-only Parquet folders that also belong to a
    table, such as an existing landing log the warehouse was started from.
    """
    spark: SparkSession
    root: str
    bronze_buckets: int = DEFAULT_BRONZE_BUCKETS
    extra_reads: dict = field(default_factory=dict)

    def path(self, table: str) -> str:
        spec = TABLES[table]
        return f"{self.root.rstrip('/')}/{spec.layer}/{spec.name}"

    def _exists(self, path: str) -> bool:
        try:
            jvm = self.spark._jvm
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            return hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(hpath)
        except Exception:  # no JVM handle (Spark Connect): probe the path with a read instead
            try:
                self.spark.read.format("binaryFile").load(path).limit(0).collect()
                return True
            except Exception:
                return False

    def has(self, table: str) -> bool:
        """Whether the table was ever written."""
        return self._exists(self.path(table))

    def empty(self, table: str) -> DataFrame:
        spec = TABLES[table]
        return self.spark.createDataFrame([], spec.schema)

    def read(self, table: str) -> DataFrame:
        """The table as stored, columns in declared order; empty when never written."""
        spec = TABLES[table]
        cols = [f.name for f in spec.schema.fields]
        parts = []
        for path in [self.path(table), *self.extra_reads.get(table, [])]:
            if self._exists(path):
                parts.append(self.spark.read.schema(spec.schema).parquet(path).select(*cols))
        if not parts:
            return self.empty(table)
        out = parts[0]
        for extra in parts[1:]:
            out = out.unionByName(extra)
        if spec.mode == "latest":
            out = last_per_key(out, spec.keys, F.struct(*spec.latest_by), cols).select(*cols)
        return out

    def stored(self, table: str) -> DataFrame:
        """Every row the warehouse itself wrote to a table, earlier versions and the folder's day included."""
        spec = TABLES[table]
        fields = [*spec.schema.fields, *([T.StructField(DAY, DATE)] if spec.day_of else [])]
        if not self._exists(self.path(table)):
            return self.spark.createDataFrame([], T.StructType(fields))
        return self.spark.read.schema(T.StructType(fields)).parquet(self.path(table))

    def write(self, table: str, df: DataFrame) -> None:
        """Append (append and latest tables) or replace the partitions present in ``df`` (merge tables)."""
        if TABLES[table].mode == "merge":
            self.replace(table, df)
        else:
            self.append(table, df)

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the partitions that ``df`` has rows for and leave the others."""
        self._writer(table, df).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path(table))

    def remove(self, table: str, gone: DataFrame, key: str) -> None:
        """Take the rows with the given keys out of a table that is kept by day; only the days that hold some are rewritten."""
        rows = self.stored(table)
        days = {r[0] for r in rows.join(gone, key, "left_semi").select(DAY).distinct().collect()}
        if not days:
            return
        self.replace_folders(table, rows.where(F.col(DAY).isin(list(days))).join(gone, key, "left_anti"), days)

    def replace_folders(self, table: str, df: DataFrame, values) -> None:
        """Replace the folders of the given days or buckets by ``df``, also those that it has no rows for."""
        folder = DAY if TABLES[table].day_of else TABLES[table].partition_by[0]
        emptied = set(values) - {r[0] for r in df.select(folder).distinct().collect()}
        self.replace(table, df)
        for value in emptied:
            # Folders without rows are not part of the write above.
            self.empty(table).drop(folder).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                f"{self.path(table)}/{folder}={value}")

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to any table and leave those that it holds as they are."""
        self._writer(table, df).mode("append").parquet(self.path(table))

    def _writer(self, table: str, df: DataFrame) -> DataFrameWriter:
        spec = TABLES[table]
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        folders = spec.partition_by
        if spec.day_of:
            rows, folders = rows.withColumn(DAY, F.to_date(spec.day_of)), (DAY,)
        if not folders or spec.stamped:
            return rows.write.partitionBy(*folders)
        # Gathers each folder's rows first, so that files follow the data's size; large folders stay split.
        return rows.hint("rebalance", *folders).write.partitionBy(*folders)

    def attach(self, table: str, path: str) -> None:
        self.extra_reads.setdefault(table, []).append(path)

    def start_carried(self, snapshots: DataFrame) -> None:
        """Begin the table of each coin's newest prices, which later merges keep current."""
        prices = newest_prices(self.empty("silver.carried").drop("bucket"), snapshots)
        self.write("silver.carried", prices.withColumn("bucket", bronze_bucket(F.col("coin_id"), self.bronze_buckets)))

    def register_views(self) -> None:
        """Expose every table as a temp view named ``<layer>_<table>``."""
        for name, spec in TABLES.items():
            self.read(name).createOrReplaceTempView(f"{spec.layer}_{spec.name}")

    # ------------------------------------------------------------- start states
    @classmethod
    def create(cls, spark: SparkSession, root: str, bronze_buckets: int = DEFAULT_BRONZE_BUCKETS) -> "Warehouse":
        """A fresh warehouse; every table reads as empty until written."""
        return cls(spark, root, bronze_buckets)

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, folder: str,
                    tables: tuple = ("landing", "bronze", "silver", "carried", "cursors", "quality", "runs"),
                    bronze_buckets: int = DEFAULT_BRONZE_BUCKETS) -> "Warehouse":
        """A warehouse started from the given tables of ``folder``.

        The landing log is attached read-only (it is only ever appended to);
        latest state, daily snapshots, cursors, metrics and runs are imported
        into their partitioned layouts so that later merges can rewrite them.
        ``tables`` limits the start state to the parts a job needs.
        """
        wh = cls(spark, root, bronze_buckets)
        if "landing" in tables:
            wh.attach("landing.raw", input_path(folder, "quote_log"))
        if "bronze" in tables:
            latest = read_input(spark, folder, "coin_latest")
            wh.write("bronze.latest", latest.withColumn("bucket", bronze_bucket(F.col("coin_id"), bronze_buckets)))
        if "silver" in tables:
            wh.write("silver.daily", read_input(spark, folder, "coin_daily"))
        if "carried" in tables:
            wh.start_carried(read_input(spark, folder, "coin_daily"))
        if "cursors" in tables:
            wh.write("audit.cursors", read_input(spark, folder, "stage_cursors"))
        if "quality" in tables:
            wh.write("audit.quality", read_input(spark, folder, "quality_log"))
        if "runs" in tables:
            wh.write("audit.runs", read_input(spark, folder, "run_log"))
        return wh

    def init_layers(self) -> DataFrame:
        """Create every layer folder and report each table's layer, columns and row count."""
        rows = []
        for name, spec in TABLES.items():
            rows.append((spec.layer, spec.name, ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                          for f in spec.schema.fields),
                         ", ".join(spec.keys), ", ".join(spec.partition_by) or (DAY if spec.day_of else None), spec.mode))
            if not self._exists(self.path(name)):
                self.write(name, self.empty(name))
        out = self.spark.createDataFrame(rows, "layer string, table_name string, columns string, "
                                               "key string, partitioned_by string, write_mode string")
        counts = {name: self.read(name).count() for name in TABLES}
        count_rows = [(TABLES[n].layer, TABLES[n].name, c) for n, c in counts.items()]
        count_df = self.spark.createDataFrame(count_rows, "layer string, table_name string, row_count bigint")
        return out.join(count_df, ["layer", "table_name"])

"""The curated lake: a feature table partitioned by processing month,
snapshot tables, scoring lookups and run logs, all as Parquet under one
root on shared storage, registered by name in the session catalog.

Snapshot tables live in releases. A release is one small file that names the
folder of every snapshot; it is written last, so several tables change together
or not at all, and any later session finds them again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATABASE = "tripcast"
FEATURE_TABLE = "trip_features"
PARTITION_COLUMNS = ("processed_year", "processing_month")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared table folder: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir),
    else a checkpoint folder inside the shared warehouse directory."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return d or f"{shared_root(spark).rstrip('/')}/_checkpoints"


def fresh_folder(parent: str, prefix: str) -> str:
    """A new, unique folder name below `parent` for one run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{parent.rstrip('/')}/{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_lake(spark: SparkSession, prefix: str = "tripcast-run") -> "Lake":
    """A lake in a fresh folder of the shared warehouse, with its own
    catalog database, for one run that must not see another run's tables."""
    root = fresh_folder(shared_root(spark), prefix)
    return Lake(spark, root, database=f"{DATABASE}_{root.rsplit('-', 1)[-1]}")


def deployment_lake(spark: SparkSession, tables_dir: str) -> "Lake":
    """The lasting lake of the deployment whose raw tables lie in `tables_dir`:
    later runs and other sessions find the same one."""
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return Lake(spark, f"{shared_root(spark).rstrip('/')}/{DATABASE}/{name}", database=f"{DATABASE}_{name}")


class ReleaseConflict(RuntimeError):
    """Somebody else released tables since they were read."""


def is_missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


RELEASE_SCHEMA = "number bigint, folders map<string, string>"
#: `checks` counts nulls and implausible values of the month's derived features.
RUN_LOG_SCHEMA = (
    "source_file string, processing_date string, initial_records bigint, final_records bigint, success boolean, "
    "checks map<string, bigint>"
)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Lake:
    """Tables of one deployment under `root`, registered in `database`."""

    def __init__(self, spark: SparkSession, root: str, database: str = DATABASE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.has_releases = False

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def location(self, name: str) -> str:
        """The folder a table's name points to now, which a rewrite may have
        moved; its first folder if there is no such table yet."""
        if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            return self.path(name)
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return described.filter("col_name = 'Location'").first()["data_type"]

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def register(self, name: str, schema: T.StructType, partitioned_by=(), path: str | None = None) -> None:
        """Creates the namespace and an external Parquet table if absent."""
        location = path or self.path(name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({_ddl(schema)}) USING parquet{parts} "
            f"LOCATION '{location}'"
        )

    def table(self, name: str) -> DataFrame:
        """The table of that name; a snapshot is read as last released, whoever did that."""
        folder = self.release()[1].get(name)
        if folder and self.location(name).removeprefix("file:") != folder.removeprefix("file:"):
            self._point(name, self.spark.read.parquet(folder).schema, folder)
        return self.spark.table(self.qualified(name))

    # Feature table -----------------------------------------------------

    def write_months(self, features: DataFrame, grouped: bool = False) -> None:
        """Replaces exactly the (processed_year, processing_month) partitions
        present in `features`; other months are untouched, so a rerun adds
        no duplicates. Rows are clustered by partition before the write, and
        large months are split, so each month lands in few even files. Rows
        that lie together already (`grouped`) are written as they are."""
        (
            (features if grouped else features.hint("rebalance", *PARTITION_COLUMNS))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(self.location(FEATURE_TABLE))
        )
        self.register(FEATURE_TABLE, features.schema, PARTITION_COLUMNS)
        self.spark.sql(f"ALTER TABLE {self.qualified(FEATURE_TABLE)} RECOVER PARTITIONS")
        self.spark.sql(f"REFRESH TABLE {self.qualified(FEATURE_TABLE)}")

    def empty_month(self, schema: T.StructType, year: str, month: str) -> None:
        """Replaces one month's partition with an empty one.

        Dynamic overwrite only replaces partitions that receive rows, so a
        month whose every row was rejected would otherwise keep its old
        rows; its partition folder is overwritten with an empty file set."""
        data_fields = [f for f in schema.fields if f.name not in PARTITION_COLUMNS]
        empty = self.spark.createDataFrame([], T.StructType(data_fields))
        target = f"{self.location(FEATURE_TABLE)}/processed_year={year}/processing_month={month}"
        empty.write.mode("overwrite").parquet(target)
        self.spark.sql(f"REFRESH TABLE {self.qualified(FEATURE_TABLE)}")

    def add_feature_columns(self, new: T.StructType) -> None:
        """Gives the feature table further columns, which stored months read as null."""
        stored, location = self.features().schema, self.location(FEATURE_TABLE)
        fields = [f for f in stored if f.name not in PARTITION_COLUMNS] + list(new)
        self.spark.sql(f"DROP TABLE {self.qualified(FEATURE_TABLE)}")
        schema = T.StructType([*fields, *(stored[name] for name in PARTITION_COLUMNS)])
        self.register(FEATURE_TABLE, schema, PARTITION_COLUMNS, path=location)
        self.spark.sql(f"ALTER TABLE {self.qualified(FEATURE_TABLE)} RECOVER PARTITIONS")

    def features(self) -> DataFrame:
        return self.table(FEATURE_TABLE)

    def replace_feature_table(self, features: DataFrame) -> DataFrame:
        """Rewrites the whole feature table into a new folder and points the
        table at it; readers of the old folder are not disturbed mid-write."""
        location = fresh_folder(self.path(FEATURE_TABLE + "_versions"), "v")
        features.write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(location)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(FEATURE_TABLE)}")
        self.register(FEATURE_TABLE, features.schema, PARTITION_COLUMNS, path=location)
        self.spark.sql(f"ALTER TABLE {self.qualified(FEATURE_TABLE)} RECOVER PARTITIONS")
        return self.features()

    # Snapshots -----------------------------------------------------------

    def release(self) -> tuple[int, dict[str, str]]:
        """Number and folders of the newest release. A new lake gets release 0,
        which names no tables."""
        folder = self.path("releases")
        if not self.has_releases:
            start = self.spark.createDataFrame([(0, {})], RELEASE_SCHEMA).coalesce(1)
            start.write.mode("ignore").json(f"{folder}/{0:08d}")
            self.has_releases = True
        listed = self.spark.read.schema(RELEASE_SCHEMA).option("recursiveFileLookup", "true").json(folder)
        newest = listed.orderBy(F.col("number").desc()).first()
        return newest["number"], dict(newest["folders"] or {})

    def _point(self, name: str, schema: T.StructType, folder: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.register(name, schema, path=folder)

    def publish(self, tables: dict[str, DataFrame], read_at: int | None = None) -> int:
        """Replaces the named snapshots together and returns the release's number.

        Each table is first written in full to a new folder. If that fails for
        any, the release before stays. With `read_at`, the number of the release
        that the tables were worked out from, nothing is replaced if there has
        been another one since.
        """
        folders = {}
        for name, df in tables.items():
            folders[name] = fresh_folder(self.path(name), "v")
            df.write.mode("errorifexists").parquet(folders[name])
        return self.release_folders(folders, read_at)

    def release_folders(self, folders: dict[str, str], read_at: int | None = None) -> int:
        """Puts finished folders in service under their names, in one step."""
        while True:
            number, before = self.release()
            if read_at is not None and number != read_at:
                raise ReleaseConflict(f"release {number} came after release {read_at} was read")
            row = self.spark.createDataFrame([(number + 1, before | folders)], RELEASE_SCHEMA)
            try:
                row.coalesce(1).write.mode("errorifexists").json(f"{self.path('releases')}/{number + 1:08d}")
                return number + 1
            except AnalysisException as error:
                if error.getCondition() != "PATH_ALREADY_EXISTS":
                    raise

    def save_snapshot(self, df: DataFrame, name: str) -> DataFrame:
        """Writes a derived table in full and puts it in the place of its
        previous version for every later reader."""
        self.publish({name: df})
        return self.table(name)

    # Run log -------------------------------------------------------------

    def append_run_log(self, records: list[dict]) -> None:
        """Appends one JSON record for each curated month to the run log, all in one small file."""
        self.spark.createDataFrame(records, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").json(self.path("run_log"))

    def run_log(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG_SCHEMA).json(self.path("run_log"))

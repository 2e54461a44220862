"""Loading staged scored Parquet files into the serving table.

The load is a full refresh: Spark reads the stage with the table's columns,
matching names without regard to case, and writes a new version of the table's
data. The table is a view, which then moves to that version. Files that cannot
be read or converted are skipped and reported, never silently dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickscope.config import work_dir
from tickscope.plans.staging import materialize
from tickscope.sources.staged_files import common_shape, read_footers
from tickscope.sources.versions import new_version

STAGED_FILE = "_staged_file"


def _ddl(columns: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns)


def _plain_path(path: Column) -> Column:
    """A file's location in one spelling, whichever reader named it."""
    return F.regexp_replace(path, r"^(\w+):/+", "$1:/")


def register_stage(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                   columns: Sequence[tuple[str, str]] | None = None) -> bool:
    """Name a staged location so SQL can read it as ``name``.

    Files are found recursively and unreadable ones are skipped. With
    ``columns`` the view has that schema; otherwise it is inferred. Returns
    False (and leaves no view) when no schema can be inferred from the stage.
    """
    cols = f"({_ddl(columns)}) " if columns else ""
    try:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{name}` {cols}USING {fmt} OPTIONS "
            f"(path '{location}', recursiveFileLookup 'true', ignoreCorruptFiles 'true')"
        )
        return True
    except AnalysisException as exc:
        print(f"stage {location} not registered as {name}: {exc}")
        return False


def _files_without_bytes(spark: SparkSession, stage: str) -> list[tuple[str, int, float]]:
    root = spark._jvm.org.apache.hadoop.fs.Path(stage)
    store = root.getFileSystem(spark._jsc.hadoopConfiguration())
    above = len(store.makeQualified(root).toString().rstrip("/")) + 1
    found, files = [], store.listFiles(root, True)
    while files.hasNext():
        file = files.next()
        path = file.getPath().toString()
        if file.getLen() == 0 and not any(part[:1] in "_." for part in path[above:].split("/")):
            found.append((path, 0, file.getModificationTime() / 1000))
    return found


def stage_listing(spark: SparkSession, stage: str) -> DataFrame:
    """Every data file under the stage (recursive; names starting with _ or . are not data)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(stage)
    listed = files.select(_plain_path(F.col("path")).alias("path"), F.col("length").alias("size"), F.col("modificationTime").alias("last_modified"))
    # Spark's readers pass over files of zero bytes, so those are looked up in the store itself.
    if len(files.inputFiles()) == listed.count():
        return listed
    empty = spark.createDataFrame(_files_without_bytes(spark, stage), "path string, size long, seconds double")
    return listed.union(empty.select(_plain_path(F.col("path")), "size", F.timestamp_seconds("seconds")))


def stage_footers(spark: SparkSession, stage: str) -> DataFrame:
    """Every data file of the stage with its rows and its shape, as its footer tells: path, rows, shape."""
    return materialize(spark, read_footers(stage_listing(spark, stage)), "stage-footers")


def fitted_columns(footers: DataFrame) -> tuple[list[tuple[str, str]], dict[str, str]]:
    """Columns of a table that takes all staged files but those that clash, and the clashing column by shape."""
    shapes = footers.where("shape IS NOT NULL").groupBy("shape").count().collect()  # one row per distinct schema
    table, clashes = common_shape([tuple(r) for r in shapes])
    return [(f.name, f.dataType.simpleString()) for f in table.fields], clashes


def infer_columns(spark: SparkSession, stage: str) -> list[tuple[str, str]]:
    """Table columns with their types, taken from all readable staged files that fit together."""
    return fitted_columns(stage_footers(spark, stage))[0]


def load_files(spark: SparkSession, stage: str, columns: Sequence[tuple[str, str]], location: str,
               footers: DataFrame | None = None, clashes: dict[str, str] | None = None) -> tuple[str, DataFrame]:
    """Write the staged rows below the new folder ``location``; return where they are and a report on each file.

    The report holds path, status, rows_loaded and reason, why a file was skipped.

    A column that a file lacks is NULL in its rows, and columns that the table
    lacks are left out. A file counts as loaded only if as many rows were read as
    its footer names; of a file damaged anywhere no row is kept. ``clashes`` names
    shapes that are set aside, with the column that is the reason.
    """
    footers = stage_footers(spark, stage) if footers is None else footers
    reason = F.when(F.col("shape").isNull(), "not a whole Parquet file")
    for shape, column in (clashes or {}).items():
        reason = reason.when(F.col("shape") == shape, f"type of column {column}")
    footers = footers.select("path", "rows", reason.alias("reason"))

    reader = spark.read.schema(StructType.fromDDL(_ddl(columns))).option("recursiveFileLookup", True).option("ignoreCorruptFiles", True)
    # The reader writes special characters of a file's name as in a URL.
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rows = reader.parquet(stage).select("*", _plain_path(name).alias(STAGED_FILE))
    data = f"{location}/read"
    rows.write.parquet(data)
    read = spark.read.parquet(data).groupBy(F.col(STAGED_FILE).alias("path")).agg(F.count("*").alias("read"))
    report = footers.join(read, "path", "left").withColumn("read", F.coalesce("read", F.lit(0)))
    found = F.coalesce("reason", F.when(F.col("read") != F.col("rows"), "rows that can't be read or converted"))
    report = materialize(spark, report.withColumn("reason", found), "load-report")

    partly_read = report.where("reason IS NOT NULL AND read > 0").select(F.col("path").alias(STAGED_FILE))
    if not partly_read.isEmpty():
        spark.read.parquet(data).join(partly_read, STAGED_FILE, "left_anti").write.parquet(f"{location}/whole")
        data = f"{location}/whole"
    loaded = F.col("reason").isNull()
    return data, report.select(
        "path", F.when(loaded, "loaded").otherwise("skipped").alias("status"), F.when(loaded, F.col("read")).otherwise(0).alias("rows_loaded"), "reason")


def run_warehouse_load(spark: SparkSession, stage: str, table: str, table_location: str,
                       columns: Sequence[tuple[str, str]] | None = None, preview_rows: int = 50) -> DataFrame:
    """Refresh ``table`` from the stage and return the per-file report.

    The table is a view over the newest version under ``table_location``; it
    moves there once the load is complete. An existing table of that name that
    is no view makes the load fail, as replacing it would delete data.
    """
    footers, clashes = stage_footers(spark, stage), {}
    if columns is None:
        columns, clashes = fitted_columns(footers)
    register_stage(spark, f"{table}_stage", stage, columns=columns)
    version = new_version(table_location)
    data, report = load_files(spark, stage, columns, version, footers, clashes)
    names = ", ".join(f"`{name}`" for name, _ in columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{table}` AS SELECT {names} FROM parquet.`{data}`")
    listing = work_dir(spark, "stage-listing")
    stage_listing(spark, stage).join(report, "path", "left").write.parquet(listing)
    skipped = report.where(F.col("status") == "skipped")
    print(f"skipped staged files: {skipped.count()}; every staged file with its status is listed in {listing}")
    skipped.show(truncate=False)
    spark.table(table).limit(preview_rows).show(preview_rows, truncate=False)
    return report

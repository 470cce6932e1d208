"""Reading the raw lake.

A lake table lives either as one Parquet file ``<root>/<name>.parquet`` or as
a folder ``<root>/<name>/`` of day or month partitions (``dt=YYYY-MM-DD`` or
``month=YYYY-MM``).  Either way it is read with its declared schema, so
partition discovery adds nothing and column pruning and filter pushdown reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freight_signals.schemas import ALL_TABLES


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly under ``path``, from the file system listing.

    Only folder names are listed (one entry per partition), so no data file
    is opened however large the table is.  Folders whose names start with
    ``_`` or ``.`` (commit and staging folders) are skipped.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    prefix = column + "="
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    values = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(unescape(name[len(prefix):]))
    return values


def committed(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the complete ``<prefix>=<number>`` folders under ``folder``, ascending."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    numbers = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix + "=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            numbers.append(int(name[len(prefix) + 1:]))
    return sorted(numbers)


def move_partitions(spark: SparkSession, source: str, target: str, column: str) -> None:
    """Move the data files of each ``column=value`` folder under ``source`` to the same folder under ``target``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in fs.listStatus(path(source)):
        name = folder.getPath().getName()
        if not name.startswith(f"{column}="):
            continue
        fs.mkdirs(path(f"{target}/{name}"))
        for file in fs.listStatus(folder.getPath()):
            moved = path(f"{target}/{name}/{file.getPath().getName()}")
            if not fs.rename(file.getPath(), moved):
                raise OSError(f"could not move {file.getPath()} to {moved}")


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of a table under ``root``: the single file if present, else the folder."""
    base = root.rstrip("/")
    single = f"{base}/{name}.parquet"
    if path_exists(spark, single):
        return single
    return f"{base}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one lake or input table with its declared schema.

    A folder that does not exist yet reads as an empty table, so a lake that
    has never been loaded behaves like an empty one.
    """
    schema = ALL_TABLES[name]
    path = table_path(spark, root, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def scan_lake(spark: SparkSession, root: str, table: str = "port_ops") -> DataFrame:
    """Every row of a raw lake table, unchanged, with its declared columns."""
    if table not in ("port_ops", "trade_records", "event_daily", "weather_daily", "load_manifests"):
        raise ValueError(f"unknown lake table {table!r}")
    return read_table(spark, root, table)


def partition_keys(rows: DataFrame) -> DataFrame:
    """Each row's date with its day and month keys and its day and month partition values."""
    from pyspark.sql import functions as F

    from freight_signals.functions.keys import date_key, day_partition, month_key, month_partition

    d = F.col("date")
    return rows.select(d, date_key(d).alias("date_key"), month_key(d).alias("month_key"),
                       day_partition(d).alias("dt"), month_partition(d).alias("month"))

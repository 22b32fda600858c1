"""Writing tables: partition overwrite, appends, dimension snapshots and an atomic table switch.

Plain Parquet has no row-level update, so a dimension load never edits files in place: it writes a
complete new snapshot to a new folder named for the batch, computed from the previous snapshot,
which stays as it was.  A retry recomputes the same snapshot from the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def partition_overwrite(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df``; others are untouched.

    A rerun therefore replaces its own partition instead of adding rows, and an empty frame writes
    no partition at all, leaving existing ones in place.
    """
    if not partition_col:
        raise ValueError("partition_overwrite needs a partition column; an unpartitioned target would be replaced whole")
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def overwrite_table_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions present in ``df`` in a partitioned catalog table.

    ``insertInto`` ignores a per-writer overwrite mode and would erase every other partition, so the
    session's mode is switched to dynamic for this one write and restored afterwards.  Columns are
    matched by name and put in the table's order, because ``insertInto`` matches by position.
    """
    spark = df.sparkSession
    columns = spark.table(table).columns
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"frame lacks column(s) {missing} of table {table}")
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)


def append_rows(df: DataFrame, path: str, columns: list[str]) -> None:
    """Append rows to an existing table folder, matching columns by name; existing files are kept."""
    df.select(*columns).write.mode("append").parquet(path)


def append_to_table(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, matching columns by name (put in the table's order)."""
    columns = df.sparkSession.table(table).columns
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"frame lacks column(s) {missing} of table {table}")
    df.select(*columns).write.insertInto(table, overwrite=False)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a complete dimension snapshot to its own folder in one write."""
    df.write.mode("overwrite").parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a table that was written to its end (partition overwrites leave no mark)."""
    return exists(spark, f"{path}/_SUCCESS")


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` and return the view read back through that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def publish_table(spark: SparkSession, table: str, location: str) -> None:
    """Point a catalog table at a fully written snapshot folder in one catalog operation.

    Readers that resolve the table see either the old folder or the new one, never a mixture; if
    the job fails before this call, the table keeps its old rows.
    """
    loc = location.replace("'", "\\'")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{loc}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{loc}'")

"""Reading tables: schema-checked scans and partitioned folders read back with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from histdim.schema import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source's columns or types differ from the declared schema."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str, allow_extra: bool = False) -> None:
    """Compare column names and types; raise before any row is read."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if not allow_extra:
        declared_names = {f.name for f in declared.fields}
        problems += [f"unexpected column {n}" for n in have if n not in declared_names]
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def table_scan(spark: SparkSession, source: str, declared: T.StructType, allow_extra: bool = False) -> DataFrame:
    """Read a table with its declared schema, rejecting a source whose columns or types differ.

    ``source`` is a catalog table name (``db.table``) or a Parquet path.  The check uses the catalog
    or the file footers only; the returned DataFrame lists the declared columns in declared order,
    with every stored row (copies included) unchanged.
    """
    is_path = "/" in source or source.endswith(".parquet")
    df = spark.read.parquet(source) if is_path else spark.table(source)
    check_schema(df.schema, declared, source, allow_extra)
    return df.select(*[f.name for f in declared.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table of a folder of Parquet tables, checked against its declared schema."""
    declared = TABLE_SCHEMAS.get(name)
    path = table_path(tables_dir, name)
    if declared is None:
        return spark.read.parquet(path)
    return table_scan(spark, path, declared)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A partitioned Parquet folder read with an explicit schema, so labels like ``20240601`` stay text."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])

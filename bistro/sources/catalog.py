"""Catalog DDL: namespaces, external partitioned tables and partition registration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def quote_ident(name: str) -> str:
    """Back-quotes an identifier (names may hold spaces, dots or hyphens)."""
    return "`" + name.replace("`", "``") + "`"


def _qualified(name: str) -> str:
    return ".".join(quote_ident(part) for part in name.split("."))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str) -> None:
    """Creates a namespace if it does not exist; running twice is harmless."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)}")


def create_external_table(spark: SparkSession, name: str, columns: Sequence[tuple[str, str]],
                          partitioned_by: Sequence[tuple[str, str]], location: str,
                          if_not_exists: bool = True) -> None:
    """Declares a typed Parquet table over existing files, partitioned by typed columns.

    The declared columns may be fewer than the files hold. Dropping the table later leaves the
    files in place.
    """
    cols = ", ".join(f"{quote_ident(c)} {t}" for c, t in [*columns, *partitioned_by])
    parts = ", ".join(quote_ident(c) for c, _ in partitioned_by)
    exists = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(
        f"CREATE TABLE {exists}{_qualified(name)} ({cols}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION {_sql_string(location)}"
    )


def repair_partitions(spark: SparkSession, name: str) -> None:
    """Registers the partition folders found under the table's location."""
    spark.sql(f"MSCK REPAIR TABLE {_qualified(name)}")


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder of a declared table; None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {_qualified(name)}").where("col_name = 'Location'").select("data_type").first()
    return row and row[0].rstrip("/")


def drop_table_elsewhere(spark: SparkSession, name: str, location: str) -> None:
    """Drops a table definition that belongs to another folder than ``location``."""
    place = location.rstrip("/")
    if table_location(spark, name) not in (None, place if "://" in place or place.startswith("file:") else f"file:{place}"):
        drop_table(spark, name)


def point_partitions(spark: SparkSession, name: str, partitions: Sequence[tuple[Mapping[str, object], str]]) -> None:
    """Registers the given partitions, each (its column values, its folder), and moves those that are
    registered already to their new folder. No other partition is listed or touched.

    A reader sees a partition's old folder or its new one, never rows of both.
    """
    if not partitions:
        return
    value = lambda v: _sql_string(v) if isinstance(v, str) else str(v)
    specs = ["PARTITION (" + ", ".join(f"{quote_ident(c)} = {value(v)}" for c, v in keys.items()) + ")" for keys, _ in partitions]
    places = [_sql_string(folder) for _, folder in partitions]
    added = " ".join(f"{spec} LOCATION {place}" for spec, place in zip(specs, places))
    spark.sql(f"ALTER TABLE {_qualified(name)} ADD IF NOT EXISTS {added}")
    for spec, place in zip(specs, places):
        spark.sql(f"ALTER TABLE {_qualified(name)} {spec} SET LOCATION {place}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drops a table definition if present; an external table's files survive."""
    spark.sql(f"DROP TABLE IF EXISTS {_qualified(name)}")


def register_raw_table(spark: SparkSession, name: str, path: str, source: str = "parquet", **options) -> DataFrame:
    """Declares landed files as a table whose schema is taken from the data itself.

    Any earlier definition of the same name is dropped first (the files are not touched), so the
    call replaces it.
    """
    drop_table(spark, name)
    spark.catalog.createTable(name, path=path, source=source, **options)
    return spark.table(name)

"""Imports of raw exports into typed tables: sales lines as Latin-1 CSV, repository records as JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bistro.plans.activity import BRANCH_SCHEMA, COMMIT_SCHEMA, PULL_SCHEMA
from bistro.session import scratch_path
from bistro.sources.files import read_csv, read_csv_quoted, read_json_records, read_parquet, write_parquet

ORDER_LINE_SCHEMA = (
    "ORDERNUMBER bigint, QUANTITYORDERED int, PRICEEACH double, ORDERLINENUMBER int, SALES double, ORDERDATE string, "
    "STATUS string, QTR_ID int, MONTH_ID int, YEAR_ID int, PRODUCTLINE string, MSRP double, PRODUCTCODE string, "
    "CUSTOMERNAME string, PHONE string, ADDRESSLINE1 string, ADDRESSLINE2 string, CITY string, STATE string, "
    "POSTALCODE string, COUNTRY string, TERRITORY string, CONTACTLASTNAME string, CONTACTFIRSTNAME string, DEALSIZE string")
RECORD_SCHEMAS = {"repo_branches": BRANCH_SCHEMA, "repo_commits": COMMIT_SCHEMA, "pull_requests": PULL_SCHEMA}


def import_sales_export(spark: SparkSession, export: str, out_dir: str | None = None, line_sep: str = "\n") -> DataFrame:
    """Reads the sales export ``export`` (Latin-1 CSV files with a header row), writes it as a typed
    table and returns that table.

    Columns are found by their header. Text stays as it is, line breaks in quotes included; an empty
    field is null, and only that: 'NA' is a territory. A number that does not read fails the import
    rather than being lost. Quoted line breaks keep each file in one task, so exports should come in
    many files. ``line_sep`` is the line ending of the files, one character.
    """
    text = read_csv(spark, export, infer=False, encoding="ISO-8859-1", multiline=True, line_sep=line_sep)
    fields = StructType.fromDDL(ORDER_LINE_SCHEMA).fields
    typed = text.select(*[F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in fields])
    target = out_dir or scratch_path(spark, "sales-lines")
    write_parquet(typed, target)
    return read_parquet(spark, target)


def _as_text(schema: str) -> str:
    return schema.replace("timestamp_ntz", "string")


def _utc(text: Column) -> Column:
    """UTC time from ISO text ending in Z, as a timestamp without zone: the session's zone plays no part."""
    return F.regexp_replace(text, "Z$", "").cast("timestamp_ntz")


def import_repo_records(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reads the JSON records ``<landed_dir>/<table>.json`` of branches, commits and pull requests, writes
    three typed tables ``<out_dir>/<table>`` and returns all commits with author and date.

    A missing author or field is null; a time that does not read fails the import.
    """
    target = out_dir or scratch_path(spark, "repo-records")
    branches, commits, pulls = (read_json_records(spark, f"{landed_dir}/{name}.json", _as_text(schema))
                                for name, schema in RECORD_SCHEMAS.items())
    author = F.col("commit.author")
    dated_author = F.when(author.isNotNull(), author.withField("date", _utc(author["date"])))
    commits = commits.withColumn("commit", F.when(F.col("commit").isNotNull(), F.struct(dated_author.alias("author"))))
    pulls = pulls.withColumns({c: _utc(F.col(c)) for c in ("created_at", "merged_at")})
    for name, table in zip(RECORD_SCHEMAS, (branches, commits, pulls)):
        write_parquet(table, f"{target}/{name}")
    imported = read_parquet(spark, f"{target}/repo_commits")
    return imported.select("sha", "branch", F.col("commit.author.name").alias("author_name"),
                           F.col("commit.author.date").alias("author_date"))


PASSENGER_SCHEMA = ("PassengerId bigint, Split string, Survived int, Pclass int, Name string, Sex string, Age double, SibSp int, "
                    "Parch int, Ticket string, Fare double, Cabin string, Embarked string")
MISSING_MARKERS = ("NA", "N/A", "NaN", "null")


def import_passenger_files(spark: SparkSession, files: Mapping[str, str], out_dir: str | None = None) -> DataFrame:
    """Reads passenger files (UTF-8 CSV with a header row), named by split, into one typed manifest.

    An empty field and the markers NA, N/A, NaN and null, spelled so, are missing in every column; other
    text stays as it is. A column that a file lacks is null, a number that does not read fails the
    import. The manifest is written to ``<out_dir>/manifest``, and ``<out_dir>/missing_values`` counts the
    missing values by file and column.
    """
    target = out_dir or scratch_path(spark, "passengers")
    manifest = None
    for split, path in files.items():
        text = read_csv_quoted(spark, path, MISSING_MARKERS, multiline=True, infer=False, line_sep="\n")
        text = text.withColumn("Split", F.lit(split))
        value = lambda f: F.nullif(F.col(f.name), F.lit("")) if f.name in text.columns else F.lit(None)
        part = text.select(*(value(f).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(PASSENGER_SCHEMA)))
        manifest = part if manifest is None else manifest.unionByName(part)
    write_parquet(manifest, f"{target}/manifest")
    manifest = read_parquet(spark, f"{target}/manifest")
    columns = [c for c in manifest.columns if c != "Split"]
    missing = manifest.groupBy("Split").agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in columns))
    write_parquet(missing.unpivot(["Split"], columns, "column_name", "missing"), f"{target}/missing_values")
    return manifest

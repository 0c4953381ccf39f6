"""Reading landed files and writing curated ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bistro.operators.columns import normalize_column_names

# Read-side null marker that never occurs in text, so only an unquoted empty field reads as null.
NULL_MARKER = "\u0000"
# Encoding names Python accepts for Latin-1 that the JVM CSV reader rejects.
_ENCODING_ALIASES = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "l1": "ISO-8859-1", "utf8": "UTF-8"}


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None,
             encoding: str = "UTF-8", multiline: bool = False, infer: bool = True,
             line_sep: str | None = None) -> DataFrame:
    """Reads a CSV file or folder with a header row.

    Quoted fields may hold the separator, and doubled quotes inside quotes read as one quote.
    Only an unquoted empty field is null; a quoted empty field ("") is the empty string, which is
    how ``write_csv`` keeps the two apart. An explicit ``schema`` saves the inference pass, and without
    ``infer`` all columns are text; ``multiline``
    (quoted line breaks) keeps each file in one task, so it is off by default. ``line_sep`` names the
    line ending instead of detecting it, so that other line breaks in quotes stay as they are.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", _ENCODING_ALIASES.get(encoding.lower(), encoding))
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
    )
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def read_csv_as(spark: SparkSession, path: str, schema: str, **kwargs) -> DataFrame:
    """Reads a CSV export into declared columns, matched by name after normalising the header row.

    Every field is read as text and cast, so a text column keeps leading zeros and long amounts. A
    field that doesn't fit its type is null, as is a declared column that the file lacks.
    """
    fields = StructType.fromDDL(schema)
    text = normalize_column_names(read_csv(spark, path, infer=False, **kwargs))
    value = lambda f: F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in text.columns else F.lit(None).cast(f.dataType)
    return text.select(*(value(f).alias(f.name) for f in fields))


def read_csv_encoded(spark: SparkSession, path: str, encoding: str, **kwargs) -> DataFrame:
    """Reads a CSV written in another encoding (Latin-1 exports) into UTF-8 strings."""
    return read_csv(spark, path, encoding=encoding, **kwargs)


def read_csv_quoted(spark: SparkSession, path: str, na_values: Sequence[str] = ("",), multiline: bool = False,
                    schema: StructType | str | None = None, infer: bool = True, line_sep: str | None = None) -> DataFrame:
    """Reads quoted CSV (separators and doubled quotes inside quotes) and turns the given marker
    texts into null in text columns. Only the empty field is null by default, so 'NA' stays text."""
    df = read_csv(spark, path, schema=schema, multiline=multiline, infer=infer, line_sep=line_sep)
    tokens = [t for t in na_values if t != ""]
    return nullify_tokens(df, tokens) if tokens else df


def nullify_tokens(df: DataFrame, tokens: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Turns chosen marker texts (such as 'NA') into null in text columns; opt-in, since 'NA'
    can be a real value."""
    targets = cols or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c in targets})


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Scans Parquet; with a schema, partition columns keep their declared types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Reads landed JSON records with a declared (possibly nested) schema."""
    return spark.read.schema(schema).json(path)


def read_landed(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Reads a landed table: Parquet, or JSON lines when the path ends in .json."""
    if path.endswith(".json"):
        return read_json_records(spark, path, schema)
    return read_parquet(spark, path, schema)


def load_tables(spark: SparkSession, paths: Mapping[str, str], reader=read_parquet) -> tuple[dict[str, DataFrame], DataFrame]:
    """Loads named tables and registers each as a temporary view.

    Returns the loaded tables, and a row (name, status, row_count) for every name: ``loaded``, or
    ``missing`` if nothing is there, or ``unreadable`` if what is there can't be read. One file's state
    never keeps another from loading.
    """
    loaded, report = {}, []
    for name, path in paths.items():
        try:
            df = reader(spark, path)
            report.append((name, "loaded", df.count()))
        except AnalysisException as failure:
            report.append((name, "missing" if failure.getCondition() == "PATH_NOT_FOUND" else "unreadable", None))
        except (PySparkException, Py4JJavaError):
            report.append((name, "unreadable", None))
        else:
            df.createOrReplaceTempView(name)
            loaded[name] = df
    return loaded, spark.createDataFrame(report, "name string, status string, row_count bigint")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes UTF-8 CSV part files with a header, keeping surrounding spaces of text values."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes unpartitioned Parquet, replacing the target."""
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite",
                      dynamic: bool = False) -> None:
    """Writes Parquet partitioned by ``by``.

    Rows are first rebalanced on the partition keys, so each output folder is written by few
    tasks (few files) while adaptive execution still splits a hot partition. ``dynamic``
    replaces only the partitions present in ``df``; otherwise the whole target is replaced.
    """
    writer = df.hint("rebalance", *by).write.mode(mode).partitionBy(*by)
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path)

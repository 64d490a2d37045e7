"""Declared-schema scans of the capture tables and stage tables.

Capture tables are Parquet files named after the table inside one folder.
Reading with the declared schema prunes the scan to those columns and keeps
ids as text; no schema is ever inferred.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.functions.text import nullif_empty
from lotledger.schemas import CAPTURE_SCHEMAS, SAMPLE_INDEX_COLUMNS
from lotledger.sources.records import csv_records

# How the fields of one CSV record are read: text exactly as written, quotes doubled.
CSV_FIELD_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "nullValue": "", "emptyValue": "", "mode": "FAILFAST", "maxCharsPerColumn": "-1",
                     "lineSep": "\u0000"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_capture(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one capture table with its declared schema."""
    schema = CAPTURE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_sample_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The public sample listing, five columns."""
    return read_capture(spark, data_dir, "sample_listing").select(*SAMPLE_INDEX_COLUMNS)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)


def read_sample_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """A sample listing exported as CSV: headers lose surrounding spaces and '#'.

    The export names its columns 'GEO Accession', 'Sample Name', 'Experiment',
    'NA Accession' and 'Center', in any order; a missing one is an error and
    others are ignored. An empty field, quoted or not, is NULL. All other text
    stays exactly as written. Large files are read by many tasks. If ``path``
    is a folder, its files must have the same headers.
    """
    headers = spark.read.option("header", True).option("escape", '"').csv(path).columns
    schema = T.StructType([T.StructField(c.strip(" #"), T.StringType()) for c in headers])
    raw = (csv_records(spark, path).where(~F.col("is_first"))
           .select(F.from_csv("record", _ddl(schema), CSV_FIELD_OPTIONS).alias("f"))
           .select("f.*"))
    names = {"GEO Accession": "sample_id", "Sample Name": "sample_name",
             "Experiment": "experiment", "NA Accession": "na_accession", "Center": "center"}
    return raw.select(*[nullif_empty(F.col(f"`{k}`")).alias(v) for k, v in names.items()])


def read_curated_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-kept reagent list, as written. A missing list is an error."""
    return read_capture(spark, data_dir, "curated_list")


def read_curated_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """A curated list kept as CSV with its original headers."""
    schema = T.StructType([T.StructField(n, T.StringType(), True)
                           for n in ("target", "vendor", "catalog_id", "lot_number")])
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path))


# CSV options that keep text exactly: no trimming, quotes doubled, '' distinct
# from NULL (NULL is an empty field, '' a quoted empty string).
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "quoteAll": "false",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "emptyValue": '""', "nullValue": ""}
# On read, an unquoted empty field comes back as the null marker and a quoted
# one as the empty value; the two must differ, or '' would read as NULL. The
# marker is a lone NUL character, which the writer never emits for text.
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "emptyValue": "", "nullValue": "\u0000", "mode": "FAILFAST"}


def write_stage(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "error") -> None:
    """Write a stage table. Parquet by default; CSV keeps a header and exact text."""
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        raise ValueError(f"unknown stage format {fmt!r}")


def read_stage(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stage table back with its declared schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    raise ValueError(f"unknown stage format {fmt!r}")

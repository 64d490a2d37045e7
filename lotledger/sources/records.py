"""Records of CSV files that many tasks read at once, line breaks in fields included.

Spark splits plain text anywhere between lines, but a quoted field may hold
line breaks. Whether a line starts a record depends on the quotes before it:
an even number, and it does. Quotes are added up per split first (one small
row each), so every split knows how it begins and can be cut on its own. Only
records of several lines are put together afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record, is_first) for every CSV record under ``path``; ``is_first`` marks the first one of each file.

    Quotes within fields must be doubled. Records end with LF or CRLF; empty
    lines between records are left out. Rows come in no particular order.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"),
        F.regexp_count("value", F.lit('"')).alias("quotes"))
    earlier_splits = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = lines.groupBy("file", "split").agg(F.sum("quotes").alias("n")).select(
        "file", "split", F.coalesce(F.sum("n").over(earlier_splits), F.lit(0)).alias("before"))
    in_split = Window.partitionBy("file", "split").orderBy("line")
    until = F.col("before") + F.sum("quotes").over(in_split)
    cut = lines.join(before, ["file", "split"]).withColumn("until", until).withColumns({
        "starts": (F.col("until") - F.col("quotes")) % 2 == 0, "ends": F.col("until") % 2 == 0})
    cut = cut.withColumn("is_first", (F.col("split") == 0) & (F.row_number().over(in_split) == 1))
    whole = cut.where("starts and ends").select("text", "is_first")
    # Lines of records that span several: each belongs to the last line before it that starts a record.
    parts = cut.where("not (starts and ends)")
    own_start = F.last(F.when(F.col("starts"), F.struct("split", "line")), ignorenulls=True)
    last_starts = parts.groupBy("file", "split").agg(F.max(F.when(F.col("starts"), F.struct("split", "line"))).alias("s"))
    carried = last_starts.select("file", "split", F.last("s", ignorenulls=True).over(earlier_splits).alias("carried"))
    parts = parts.withColumn("own", own_start.over(in_split)).join(carried, ["file", "split"])
    joined = parts.groupBy("file", F.coalesce("own", "carried").alias("start")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("split", "line", "text"))),
                                 lambda part: part["text"]), "\n").alias("text"), F.max("is_first").alias("is_first"))
    records = whole.union(joined.select("text", "is_first"))
    return records.select(F.regexp_replace("text", "\r\\z", "").alias("record"), "is_first").where("record != ''")

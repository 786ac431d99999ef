"""CSV whose quoted values hold line breaks, read by many tasks a file.

A line break ends a record only outside quotes, and whether a line starts inside quotes
depends on everything before it. So quotes are counted first, for each block of a file
that a task reads; sums over the blocks before tell each block how it starts. Lines are
then joined into records wherever the file is divided.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BLOCK = ["file", "block"]


def csv_records(spark: SparkSession, path: str | list[str], quote: str = '"') -> DataFrame:
    """``file, record_no, record``: the text of every record, headers included.

    Records count from 1 in each file; line breaks inside quotes stay as they are. A block
    is what one task reads of a file, so no task holds more than that or one record.
    """
    value = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        (F.length(value) - F.length(F.replace(value, F.lit(quote), F.lit("")))).alias("quotes"))
    before = Window.partitionBy(*BLOCK).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*BLOCK).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    # 1 if the quotes before the line in its block are odd in number, 0 if even.
    placed = lines.withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)

    # Which lines begin a record depends on how the block starts, so both cases are counted.
    blocks = placed.groupBy(*BLOCK).agg(F.sum("quotes").alias("quotes"), F.count_if(F.col("odd") == 0).alias("even_lines"),
                                        F.count_if(F.col("odd") == 1).alias("odd_lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("inside") == 0, F.col("even_lines")).otherwise(F.col("odd_lines"))
    starts = starts.select(*BLOCK, "inside", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("records"))

    begins = (F.col("odd") == F.col("inside")).cast("bigint")
    numbered = placed.join(starts, BLOCK).withColumn("record_no", F.col("records") + F.sum(begins).over(so_far))
    ordered = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    return (numbered.groupBy("file", "record_no")
            .agg(F.array_join(F.transform(ordered, lambda part: part["value"]), "\n").alias("record")))


def spans_lines(spark: SparkSession, path: str | list[str], quote: str = '"') -> bool:
    """Whether any record may hold a line break: it then has a line with an odd number of quotes.

    Carriage returns count too, as Spark's own reader ends a line at them.
    """
    value = F.col("value")
    quotes = F.length(value) - F.length(F.replace(value, F.lit(quote), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path)
    return not lines.where((quotes % 2 == 1) | value.contains("\r")).isEmpty()


def header_names(spark: SparkSession, path: str | list[str], sep: str = ",") -> list[str]:
    """Column names in the first record of one of the files; empty if there is no record."""
    first = csv_records(spark, path).where("record_no = 1").select("record").first()
    return next(csv.reader(io.StringIO(first[0], newline=""), delimiter=sep), []) if first else []


# What a column may hold, narrowest first; text if nothing fits all of its values.
CELL_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")


def infer_types(cells: DataFrame) -> StructType:
    """The narrowest type of each text column that all of its values fit, in one aggregation."""
    def misfits(i: int, kind: str):
        cell = F.col(f"`{cells.columns[i]}`")
        fits = F.try_to_date(cell, "yyyy-MM-dd") if kind == "date" else cell.try_cast(kind)
        return F.count_if(cell.isNotNull() & fits.isNull()).alias(f"{kind}{i}")
    found = cells.agg(*[F.count(f"`{name}`").alias(f"n{i}") for i, name in enumerate(cells.columns)],
                      *[misfits(i, kind) for i in range(len(cells.columns)) for kind in CELL_TYPES]).first()
    kinds = [next((kind for kind in CELL_TYPES if found[f"n{i}"] and not found[f"{kind}{i}"]), "string")
             for i in range(len(cells.columns))]
    return StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in zip(cells.columns, kinds)))


def read_csv_records(spark: SparkSession, path: str | list[str], schema: StructType,
                     options: dict[str, str]) -> DataFrame:
    """Typed rows of CSV files with a header; quoted values may hold line breaks.

    Cells that do not parse are NULL, and so is an empty unquoted cell. Blank lines
    between records are skipped, and a carriage return that ends a record is dropped.
    """
    records = csv_records(spark, path, options.get("quote", '"')).where("record_no > 1")
    text = F.regexp_replace("record", r"\r\z", "")
    parsed = F.from_csv(text, schema_text(schema),
                        {**options, "header": "false", "mode": "PERMISSIVE", "multiLine": "true"})
    return records.where(text != "").select(parsed.alias("row")).select("row.*")


def schema_text(schema: StructType) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)


def text_schema(names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])

"""File readers and writers: CSV, tab-separated text, JSON and Parquet.

CSV here follows the common dialect: a header line, fields quoted with ``"``
where needed and quotes doubled inside them. Readers with a declared schema
turn a cell that does not parse into NULL (Spark's PERMISSIVE mode).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tablecraft.functions.json import one_object
from tablecraft.sources.records import (header_names, infer_types, read_csv_records, spans_lines,
                                        text_schema)

CSV_DIALECT = {"header": "true", "quote": '"', "escape": '"'}

CORRUPT_COLUMN = "_corrupt_record"


def _schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True,
                      sampling_ratio: float = 1.0) -> DataFrame:
    """CSV with a header; column types inferred from the values.

    Inference is an extra pass over the data; ``sampling_ratio`` below 1 makes it read a
    fraction. ``multi_line`` lets quoted values hold line breaks: files are looked
    through for them first, and either way many tasks read a large file.
    """
    if multi_line and spans_lines(spark, path):
        names = text_schema(header_names(spark, path))
        cells = read_csv_records(spark, path, names, CSV_DIALECT)
        return read_csv_records(spark, path, infer_types(
            cells.sample(sampling_ratio) if sampling_ratio < 1 else cells), CSV_DIALECT)
    return (spark.read.options(**CSV_DIALECT).option("inferSchema", "true")
            .option("samplingRatio", sampling_ratio).csv(path))


def read_csv_typed(spark: SparkSession, path: str | Sequence[str], schema: StructType | str,
                   sep: str = ",", multi_line: bool = True) -> DataFrame:
    """CSV with a header against a declared schema; unparseable cells become NULL.

    See :func:`read_csv_inferred` for ``multi_line``.
    """
    if multi_line and spans_lines(spark, path):
        return read_csv_records(spark, path, _schema(schema), {**CSV_DIALECT, "sep": sep})
    return (spark.read.options(**CSV_DIALECT).option("sep", sep)
            .option("mode", "PERMISSIVE").schema(_schema(schema)).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = "\t") -> DataFrame:
    """Delimited text (tab by default) with a header, against a declared schema.

    One record per line, so large files split across tasks.
    """
    return read_csv_typed(spark, path, schema, sep=sep, multi_line=False)


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Typed CSV read; a missing path gives an empty frame with ``schema``."""
    schema = _schema(schema)
    try:
        return read_csv_typed(spark, path, schema)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines; schema inferred (columns in name order, whole numbers as BIGINT)."""
    return spark.read.json(path)


def read_json_typed(spark: SparkSession, path: str | Sequence[str],
                    schema: StructType | str) -> DataFrame:
    """JSON lines in a file or folder against a declared schema."""
    return spark.read.schema(_schema(schema)).json(path)


def read_json_multiline(spark: SparkSession, path: str) -> DataFrame:
    """Pretty-printed JSON documents; each file is read whole by one task."""
    return spark.read.option("multiLine", "true").json(path)


def with_corrupt_column(schema: StructType | str) -> StructType:
    schema = _schema(schema)
    if CORRUPT_COLUMN in schema.fieldNames():
        return schema
    return StructType([*schema.fields, StructField(CORRUPT_COLUMN, StringType())])


def read_permissive(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Every line kept; a malformed line keeps its raw text in ``_corrupt_record``.

    A line that is not one complete JSON object gives NULL in every declared column; a
    line with a value of the wrong type keeps its other values.
    """
    return parse_json_lines(spark, path, schema)


def parse_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines parsed from text, with the raw line of every malformed one.

    Reading the text and parsing it with ``from_json`` gives the same verdict
    on a line whichever columns a later step reads, unlike the file reader's
    DROPMALFORMED mode, whose result depends on the columns it is asked for.
    Blank lines are skipped as the JSON reader does.
    """
    full = with_corrupt_column(schema)
    whole = one_object(F.col("value"))
    parsed = F.from_json(whole, full,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    return (spark.read.text(path).where(F.trim("value") != "")
            .select("value", whole.isNull().alias("broken"), parsed.alias("r"))
            .select("r.*", "value", "broken")
            .withColumn(CORRUPT_COLUMN, F.when(F.col("broken"), F.col("value"))
                        .otherwise(F.col(CORRUPT_COLUMN))).drop("value", "broken"))


def read_drop_malformed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Only well-formed lines; malformed ones are dropped without notice."""
    return (parse_json_lines(spark, path, schema)
            .where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN))


def read_fail_fast(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Typed JSON lines; the first malformed record fails the whole read, whatever is read of it."""
    lines = parse_json_lines(spark, path, schema)
    broken = F.raise_error(F.concat(F.lit("malformed record: "), F.col(CORRUPT_COLUMN))).cast("boolean")
    return (lines.where(F.when(F.col(CORRUPT_COLUMN).isNotNull(), broken).otherwise(True))
            .drop(CORRUPT_COLUMN))


def read_quarantine(spark: SparkSession, path: str, schema: StructType | str,
                    out_dir: str) -> tuple[DataFrame, str]:
    """Split JSON lines into good rows and a quarantine folder of malformed lines.

    One pass parses every line and writes both kinds, partitioned by a
    ``malformed`` flag, under ``out_dir``: good rows as typed columns, bad
    lines as their unchanged text in column ``line``. Returns the good rows
    (read back from storage, so no re-parse and no lineage back to the input)
    and the quarantine folder.
    """
    schema = _schema(schema)
    parsed = parse_json_lines(spark, path, schema)
    bad = F.col(CORRUPT_COLUMN).isNotNull()
    tagged = parsed.select(
        *[F.when(~bad, F.col(f.name)).alias(f.name) for f in schema.fields],
        F.col(CORRUPT_COLUMN).alias("line"), bad.alias("malformed"))
    tagged.write.mode("errorifexists").partitionBy("malformed").parquet(out_dir)
    both = StructType([*schema.fields, StructField("line", StringType()),
                       StructField("malformed", BooleanType())])
    good = spark.read.schema(both).parquet(out_dir).where("NOT malformed")
    return good.drop("line", "malformed"), f"{out_dir}/malformed=true"


def read_quarantined_lines(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The malformed lines kept by :func:`read_quarantine`."""
    try:
        return spark.read.parquet(quarantine_dir).select("line")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "line STRING")


def write_json(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """JSON lines; fails if the folder exists unless ``overwrite``."""
    df.write.mode("overwrite" if overwrite else "errorifexists").json(path)


def write_columnar(df: DataFrame, path: str, overwrite: bool = False,
                   fmt: str = "parquet") -> None:
    """A columnar copy (Parquet by default); fails if the folder exists unless ``overwrite``."""
    df.write.format(fmt).mode("overwrite" if overwrite else "errorifexists").save(path)


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """CSV with a header in the common dialect; NULL and empty text as empty fields.

    Spaces at the ends of values are kept (Spark's writer trims them by default).
    """
    (df.write.mode("overwrite" if overwrite else "errorifexists")
     .options(**CSV_DIALECT).option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))

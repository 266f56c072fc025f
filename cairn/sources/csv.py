"""CSV that keeps every value: typed reading with rejected lines set aside, and
the matching writer.

NULL is written as \\N. A text that starts with a backslash gets a second one, so
no text reads as NULL, and an empty text stays empty. All values are quoted, which
keeps blanks at both ends, quotes, commas and line breaks. Timestamps have
microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cairn.sources.tables import staged

OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "\\N", "emptyValue": "", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
REJECTED = "_rejected_line"


def _texts(schema: StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, StringType)]


def _with(df: DataFrame, change) -> DataFrame:
    return df.withColumns({c: change(F.col(c)) for c in _texts(df.schema)})


def _escaped(text: Column) -> Column:
    return F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)


def _restored(text: Column) -> Column:
    return F.when(text.startswith("\\"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of headered CSV files that :func:`load_csv` reads back unchanged."""
    _with(df, _escaped).write.options(**OPTIONS, quoteAll="true").csv(path)


def load_csv(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """The typed rows of headered CSV files, and the lines that do not fit.

    A line with a value that is not of its column's type, or with too few or too
    many values, is no row: it comes whole in the second result, as
    ``rejected_line`` with its ``file``. Files are read once, each by one task,
    as values may hold line breaks; large exports should come in many files.
    """
    typed = StructType.fromDDL(schema)
    lines = (spark.read.schema(StructType(typed.fields).add(REJECTED, "string"))
             .options(**OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=REJECTED, multiLine="true", maxCharsPerColumn="-1")
             .csv(path).withColumn("_file", F.input_file_name()))
    stored = staged(lines, "csv")
    rows = stored.where(F.col(REJECTED).isNull()).drop(REJECTED, "_file")
    return _with(rows, _restored), stored.where(F.col(REJECTED).isNotNull()).select(
        F.col("_file").alias("file"), F.col(REJECTED).alias("rejected_line"))

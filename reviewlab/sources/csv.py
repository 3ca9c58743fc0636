"""Multi-part CSV folders that round-trip any text.

Review text holds newlines, carriage returns, quotes, leading and trailing
spaces and emoji, and both null and empty values. The writer quotes with
doubled quotes (RFC 4180), keeps surrounding white space, writes null as an
empty field and the empty string as ``""``; the reader parses quoted fields
across lines with the same conventions and a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_COMMON = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false"}

# The CSV reader maps a quoted empty field to the null value unless told
# otherwise, so quoted empty fields are read as this marker and turned back
# into empty strings; unquoted empty fields stay null.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"


def write_table(df: DataFrame, path: str, header: bool = True, compression: str | None = "gzip",
                mode: str = "errorifexists") -> None:
    """Write a CSV folder, one part per partition.

    ``mode`` is 'overwrite' or 'errorifexists' (fail when the folder exists).
    Gzip parts are not splittable, so a folder of many parts keeps reads
    parallel.
    """
    if mode not in ("overwrite", "errorifexists", "error"):
        raise ValueError("mode must be 'overwrite' or 'errorifexists'")
    writer = df.write.mode(mode).options(**_COMMON).option("header", str(header).lower()) \
        .option("emptyValue", '""')
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_table(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read a CSV folder written by :func:`write_table` with a declared schema.

    Malformed records fail the read instead of turning into nulls.
    """
    df = (spark.read.schema(schema).options(**_COMMON)
          .option("header", str(header).lower())
          .option("multiLine", "true")
          .option("mode", "FAILFAST")
          .option("emptyValue", _EMPTY_MARK)
          .csv(path))
    return df.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields])

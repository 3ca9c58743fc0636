"""Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlab import schemas
from reviewlab.sources.opinion_words import opinion_lexicon


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir``.

    Known tables are read with their declared schema, so columns arrive with
    the types the operators expect and Parquet pruning/pushdown still apply.
    """
    reader = spark.read
    schema = schemas.RAW.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, n) for n in names]


def read_if_there(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """A Parquet folder with a declared schema, or None where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment terms of ``data_dir``, or the library's own where the folder has none."""
    given = read_if_there(spark, table_path(data_dir, "lexicon"), schemas.LEXICON)
    return opinion_lexicon(spark) if given is None else given

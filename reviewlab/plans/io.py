"""Export jobs: the fact table as a CSV folder and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab import schemas
from reviewlab.plans.base import facts_of
from reviewlab.session import work_folder
from reviewlab.sources.csv import read_table, write_table


def export_facts_csv(spark: SparkSession, data_dir: str, out: str | None = None,
                     compression: str | None = "gzip", mode: str = "overwrite") -> DataFrame:
    """Write the fact table as a CSV folder with a header and read it back
    with the declared fact schema; the rows read back equal the facts."""
    path = out or work_folder(spark, "facts-csv")
    write_table(facts_of(spark, data_dir), path, header=True, compression=compression, mode=mode)
    return read_table(spark, path, schemas.FACTS, header=True)

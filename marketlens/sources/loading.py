"""Loading the raw exports into typed tables.

Each table is read with its declared schema (Parquet, or CSV with a header
and quoted multi-line fields), bound by column name, cast to the model
types and written unchanged as a Parquet table: no trimming, case change,
de-duplication or filtering, so every input row is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import load_tables, table_path


def load_source_tables(spark: SparkSession, source_dir: str, target_dir: str,
                       fmt: str | None = None) -> DataFrame:
    """Load the eight tables from ``source_dir`` into ``<target_dir>/<table>.parquet``,
    where every report can read them (``target_dir`` is then its source), register each as a temporary view of its name, and return one row per
    table with the rows written and the number of declared columns.

    A missing declared column fails the job before anything is written for
    that table; undeclared columns are dropped.
    """
    counts = []
    for name, schema in SCHEMAS.items():
        out = table_path(target_dir, name)
        load_tables(spark, source_dir, fmt).table(name).write.mode("overwrite").parquet(out)
        written = spark.read.parquet(out)
        written.createOrReplaceTempView(name)
        counts.append((name, written.count(), len(schema.fields)))
    return spark.createDataFrame(counts, "table_name string, rows bigint, columns int")

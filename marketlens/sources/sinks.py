"""Writing results: named tables, exports to Parquet or CSV, and
all-or-nothing publication with completion markers.

Folder operations go through Hadoop's ``FileSystem`` of the target path, so
the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import output_root

MARKER = "_COMPLETE"
#: Stands for a quoted empty field while CSV is read, as an unquoted one is null.
EMPTY_TEXT = "\x00"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker) atomically enough for readers that
    only trust it after it exists: write beside it, then rename."""
    fs, jpath = _fs_path(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    stream = fs.create(tmp, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(jpath):
        fs.delete(jpath, False)
    fs.rename(tmp, jpath)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_path(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def publish_table(df: DataFrame, name: str, root: str | None = None,
                  sort: Sequence[str | Column] = ()) -> DataFrame:
    """Write ``df`` as the Parquet table ``<root>/<name>`` (replacing earlier
    content), register it as the temporary view ``name`` and return the table
    read back, in ``sort`` order when given.

    A sorted table is written range-partitioned in that order, so its part
    files read back in order as well.
    """
    spark = df.sparkSession
    path = f"{(root or output_root(spark)).rstrip('/')}/{name}"
    (df.orderBy(*sort) if sort else df).write.mode("overwrite").parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    back.createOrReplaceTempView(name)
    return back.orderBy(*sort) if sort else back


def export_frame(df: DataFrame, folder: str, fmt: str = "parquet",
                 sort: Sequence[str | Column] = ()) -> None:
    """Write ``df`` to ``folder`` as Parquet or as CSV with one header line,
    replacing the folder's content. CSV writes NULL as an empty field, quotes
    fields holding separators, quotes or line breaks, dates as yyyy-MM-dd and
    decimals in plain notation."""
    out = df.orderBy(*sort) if sort else df
    writer = out.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(folder)
    elif fmt == "csv":
        (writer.option("header", True).option("nullValue", "").option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("quoteAll", False).option("escape", '"').option("dateFormat", "yyyy-MM-dd")
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(folder))
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_export(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read an export back with the report's schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(folder)
    rows = (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("nullValue", "").option("emptyValue", EMPTY_TEXT)
            .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("mode", "FAILFAST").csv(folder))
    return rows.select([F.when(F.col(f.name) != EMPTY_TEXT, F.col(f.name)).when(F.col(f.name).isNotNull(), "").alias(f.name)
                        if f.dataType.typeName() == "string" else F.col(f.name) for f in schema])


def publish_complete(df: DataFrame, folder: str, info: dict | None = None) -> int:
    """Write ``df`` to ``folder`` and then record a completion marker holding
    the row count. Readers treat the folder as absent until the marker
    exists, so a stop mid-write never exposes a partial result."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(folder)
    rows = spark.read.schema(df.schema).parquet(folder).count()
    write_text(spark, f"{folder}/{MARKER}", json.dumps({"rows": rows, **(info or {})}))
    return rows


def completed_rows(spark: SparkSession, folder: str, info: dict | None = None) -> int | None:
    """Row count recorded by :func:`publish_complete`, or None when the folder is
    incomplete or was published with other ``info``."""
    marker = f"{folder}/{MARKER}"
    if not path_exists(spark, marker):
        return None
    found = json.loads(read_text(spark, marker))
    return int(found["rows"]) if found == {"rows": found["rows"], **(info or {})} else None

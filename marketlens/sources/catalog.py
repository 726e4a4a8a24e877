"""Source tables that outlive the session.

:func:`store_tables` writes the tables of one source into a database of the
session's catalog. Tables with one or more rows for each order are bucketed by
``order_id``, so joining them needs no shuffle. A manifest beside the files
names the current version of every table, so :func:`open_database` gives any
later session the same names, also where the catalog itself is not kept.

Every load writes new folders and moves the manifest last. Sessions that are
reading the earlier version go on undisturbed, and a load that stops half-way
changes nothing. Folders of earlier versions are left for the owner to delete.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import output_root
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.sinks import path_exists, read_text, write_text
from marketlens.sources.tables import ShopTables

BUCKET_KEY = "order_id"


class CatalogTables(ShopTables):
    """The source tables of a database, by name."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)
        self.database = database

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{name}`")


def _manifest(spark: SparkSession, database: str, root: str | None) -> str:
    if not re.fullmatch(r"\w+", database):
        raise ValueError(f"a database name has letters, digits and underscores only, not {database!r}")
    return f"{(root or output_root(spark)).rstrip('/')}/databases/{database}/current.json"


def store_tables(tables: ShopTables, database: str, root: str | None = None, buckets: int | None = None) -> CatalogTables:
    """Store all source tables as tables of ``database``, replacing those of an
    earlier load, and return them.

    Files go to ``<root>/databases/<database>``, by default under the session's
    output folder. ``buckets`` defaults to the session's number of shuffle
    partitions; choose it so that a bucket of the largest table fits in a task.
    """
    spark = tables.spark
    manifest = _manifest(spark, database, root)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = f"{manifest.rsplit('/', 1)[0]}/{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in SCHEMAS.items():
        rows = tables.table(name)
        writer = rows.write
        if BUCKET_KEY in schema.names:
            writer = rows.repartition(buckets, BUCKET_KEY).write.bucketBy(buckets, BUCKET_KEY).sortBy(BUCKET_KEY)
        staged = f"`{database}`.`{name}_{folder[-32:]}`"
        writer.format("parquet").option("path", f"{folder}/{name}").saveAsTable(staged)
        spark.sql(f"DROP TABLE {staged}")  # its files stay, as they lie at a path of their own
    write_text(spark, manifest, json.dumps({"folder": folder, "buckets": buckets}))
    return open_database(spark, database, root)


def open_database(spark: SparkSession, database: str, root: str | None = None) -> CatalogTables:
    """The tables that :func:`store_tables` last stored in ``database``, by any
    session. They can then be read by name, as in ``SELECT ... FROM database.customers``."""
    manifest = _manifest(spark, database, root)
    if not path_exists(spark, manifest):
        raise ValueError(f"no tables are stored in {database!r}")
    stored = json.loads(read_text(spark, manifest))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in SCHEMAS.items():
        full = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"{database}.{name} was not stored by this library and would be lost")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        bucketed = (f"CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {stored['buckets']} BUCKETS"
                    if BUCKET_KEY in schema.names else "")
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet {bucketed} LOCATION '{stored['folder']}/{name}'")
    return CatalogTables(spark, database)

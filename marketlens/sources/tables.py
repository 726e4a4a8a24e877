"""Reading the export tables: by header name, cast to the declared types.

A table lives at ``<folder>/<name>.parquet`` (a file or a folder of part
files) or, where that is missing, at ``<folder>/<name>.csv``. Columns bind by name, never by position;
undeclared columns are dropped and a missing declared column fails the read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.sinks import EMPTY_TEXT, path_exists


class MissingColumnError(ValueError):
    """A declared column is absent from a source table."""


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def table_format(spark: SparkSession, folder: str, name: str) -> str:
    """``csv`` for a table that the folder holds only as CSV, else ``parquet``."""
    if not path_exists(spark, table_path(folder, name)) and path_exists(spark, table_path(folder, name, "csv")):
        return "csv"
    return "parquet"


def source_version(spark: SparkSession, folder: str) -> str:
    """A text that changes whenever a file of the source tables in ``folder``
    is added, removed or replaced. Lists the files without reading them."""
    paths = [table_path(folder, name, table_format(spark, folder, name)) for name in SCHEMAS]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([path for path in paths if path_exists(spark, path)]))
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(state)).first()
    return f"{count}:{total}"


def bind_columns(df: DataFrame, schema: StructType, table: str = "") -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table or 'table'} lacks declared columns {missing}")
    return df.select([F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               table: str = "") -> DataFrame:
    """Read one table at ``path`` in ``fmt`` (parquet or csv) and bind it to ``schema``.

    CSV is read with its header, every field as text, multi-line quoted fields
    allowed, and empty fields as NULL, but a quoted empty text as empty text; the
    cast then types each column, so an empty number or time becomes NULL rather
    than shifting columns.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = (spark.read.option("header", True).option("multiLine", True)
               .option("escape", '"').option("inferSchema", False)
               .option("nullValue", "").option("emptyValue", EMPTY_TEXT)
               .option("mode", "FAILFAST").csv(path))
        texts = {f.name.lower() for f in schema.fields if f.dataType.typeName() == "string"}
        raw = raw.select([F.when(F.col(c) != EMPTY_TEXT, F.col(c))
                          .when(F.col(c).isNotNull(), "" if c.lower() in texts else None).alias(c)
                          for c in raw.columns])
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return bind_columns(raw, schema, table)


class ShopTables:
    """The eight source tables of one data folder, read lazily on first use,
    each in the format it is stored in unless ``fmt`` names one.

    ``purchases`` may hold the stored result of
    :func:`marketlens.operators.customers.purchases` for reports to share."""

    purchases: DataFrame | None = None

    def __init__(self, spark: SparkSession, folder: str, fmt: str | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        fmt = self.fmt or table_format(self.spark, self.folder, name)
        return read_table(self.spark, table_path(self.folder, name, fmt), SCHEMAS[name], fmt, name)

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @cached_property
    def translation(self) -> DataFrame:
        return self.table("product_category_name_translation")

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in SCHEMAS}


def load_tables(spark: SparkSession, folder: str, fmt: str | None = None) -> ShopTables:
    return ShopTables(spark, folder, fmt)


class FrameTables(ShopTables):
    """Source tables given directly as DataFrames (tests, batches, streams)."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "", "parquet")
        self._frames = frames

    def table(self, name: str) -> DataFrame:
        return bind_columns(self._frames[name], SCHEMAS[name], name)

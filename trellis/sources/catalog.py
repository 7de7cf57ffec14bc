"""Catalog tables stored as comma-delimited text.

A table is created with an explicit location ``<warehouse>/<name>/v=<n>``.
Replacing its rows writes the new rows to the next version folder and then
points the table at it (``ALTER TABLE ... SET LOCATION``), a metadata
change: a failure before that switch leaves the old rows, after it the new
ones, never a mix.  Because the new rows are staged before the switch, a
table can be replaced by a query that reads the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _new_location(spark: SparkSession, name: str) -> str:
    return f"{_warehouse(spark)}/{name.replace('.', '/')}/v={uuid.uuid4().hex[:12]}"


def create_table(spark: SparkSession, name: str, schema: T.StructType, sep: str = ",") -> None:
    """Drop table ``name`` if it exists and create it empty as header-less delimited text."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    location = _new_location(spark, name)
    spark.createDataFrame([], schema).write.option("sep", sep).csv(location)
    spark.sql(
        f"CREATE TABLE {_quote(name)} ({_ddl(schema)}) USING csv "
        f"OPTIONS (sep '{sep}', header 'false') LOCATION '{location}' TBLPROPERTIES ('sep' = '{sep}')"
    )


def replace_rows(df: DataFrame, name: str) -> DataFrame:
    """Replace all rows of table ``name`` with ``df`` (columns taken by position), atomically."""
    spark = df.sparkSession
    table = spark.table(name)
    rows = df.toDF(*table.columns)
    for field in table.schema.fields:
        rows = rows.withColumn(field.name, rows[field.name].cast(field.dataType))
    sep = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").where("key = 'sep'").collect()
    location = _new_location(spark, name)
    rows.write.option("sep", sep[0]["value"] if sep else ",").csv(location)
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def load_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Load ``rows`` into table ``name``, replacing what it held (loading twice leaves one copy)."""
    return replace_rows(rows, name)


def overwrite_table(spark: SparkSession, name: str, query) -> DataFrame:
    """Replace table ``name`` by ``query(current_rows)``; the new rows are staged first."""
    return replace_rows(query(spark.table(name)), name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)

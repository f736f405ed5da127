"""Tables and views in the session's catalog, where later sessions over the same catalog find them by name.

How long they last is the catalog's affair: with a metastore they outlive the application; Spark's
in-memory catalog keeps them for all sessions of one application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def qualified(spark: SparkSession, name: str) -> str:
    """``name`` in the current database, which a temporary view of that name cannot hide."""
    return f"`{spark.catalog.currentDatabase()}`.`{name}`"


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and let the catalog's table ``name`` point to it.

    Readers see the old rows until the new ones are complete. The earlier folder is left alone.
    """
    spark = df.sparkSession
    table = qualified(spark, name)
    df.write.parquet(path)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{location}'")
    return spark.table(table)


def publish_lasting_view(spark: SparkSession, name: str, statement: str) -> DataFrame:
    """Create or replace the catalog's view ``name``; ``statement`` runs anew on each read."""
    view = qualified(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {statement}")
    return spark.table(view)

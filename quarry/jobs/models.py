"""Publish all inflation and trip models in the catalog: two tables and five views over them and the source."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.dates import run_instant
from quarry.plans import lakehouse
from quarry.schemas import STG_INFLATION_COLUMNS
from quarry.session import Workspace, resolve
from quarry.sinks.catalog import publish_lasting_view, publish_table, qualified
from quarry.sources.tables import read_trips, table_path

# Views are stored as text. These say what the plans of the same names say.
STG_COUNTRIES_VIEW = "SELECT DISTINCT country_code, country_name FROM {source}"
STG_INFLATION_VIEW = f"SELECT {', '.join(STG_INFLATION_COLUMNS)} FROM {{source}} WHERE inflation_rate <> 0"
STAMPED_VIEW = "SELECT *, TIMESTAMP '{load_dt}' AS load_dt FROM {staged}"
GOLD_TRIPS_VIEW = """
SELECT VendorID, PULocationID, payment_type, count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance,
       sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tip
FROM {silver} GROUP BY VendorID, PULocationID, payment_type ORDER BY total_fare DESC
"""


def publish_models(spark: SparkSession, data_dir: str, year: int = lakehouse.DEFAULT_YEAR,
                   month: str = lakehouse.DEFAULT_MONTH, as_of: dt.datetime | None = None,
                   workspace: Workspace | None = None) -> DataFrame:
    """Build every model of one run and publish it by name; returns model, kind and its number of rows.

    A later run replaces the tables' rows, and the views follow: ``gold_trips`` shows the month that
    ``silver_trips`` holds. Views of the inflation models read the source table where it lies.
    """
    ws = resolve(spark, data_dir, workspace)
    run = f"published/{uuid.uuid4().hex}"
    bronze = publish_table(lakehouse.bronze(read_trips(spark, table_path(data_dir, "trip_records"), year, month), year, month),
                           "bronze_trips", ws.path(f"{run}/bronze_trips"))
    silver = publish_table(lakehouse.silver(bronze), "silver_trips", ws.path(f"{run}/silver_trips"))
    source = "parquet.`{}`".format(table_path(data_dir, "inflation_observations").replace("`", "``"))
    load_dt = f"{run_instant(as_of, whole_seconds=as_of is None):%Y-%m-%d %H:%M:%S.%f}+00:00"
    views = {
        "stg_countries": STG_COUNTRIES_VIEW.format(source=source),
        "stg_inflation": STG_INFLATION_VIEW.format(source=source),
        "dwh_countries": STAMPED_VIEW.format(load_dt=load_dt, staged=qualified(spark, "stg_countries")),
        "dwh_inflation": STAMPED_VIEW.format(load_dt=load_dt, staged=qualified(spark, "stg_inflation")),
        "gold_trips": GOLD_TRIPS_VIEW.format(silver=qualified(spark, "silver_trips")),
    }
    published = {"bronze_trips": ("table", bronze), "silver_trips": ("table", silver)}
    for name, statement in views.items():
        published[name] = ("view", publish_lasting_view(spark, name, statement))
    rows = [(name, kind, model.count()) for name, (kind, model) in published.items()]
    return spark.createDataFrame(rows, "model string, kind string, rows bigint")

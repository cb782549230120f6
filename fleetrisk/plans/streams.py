"""Streaming jobs run to completion over the exports in a folder.

Each job streams the given export files through the same micro-batch logic a
continuous deployment runs, stops when everything available is processed, and
returns the maintained table. Output and progress live under the shared folder,
so a rerun resumes from the checkpoint instead of re-applying input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.plans import exceptions as exc_plan
from fleetrisk.plans.fleet_sql import with_fleet
from fleetrisk.plans.views import fleet, register
from fleetrisk.schemas import FEED_TABLES, FLEET_INPUTS
from fleetrisk.session import cut_lineage, shared_dir
from fleetrisk.sources.tables import input_version, read_tables
from fleetrisk.streaming.fleet_stream import FleetStream
from fleetrisk.streaming.register_stream import RegisterStream


def table_source(table_dir: str, name: str) -> str:
    """A stream source path matching exactly the export file ``{name}.parquet``.

    File streams watch folders; a one-character class turns the file into a glob
    over its folder that matches nothing else.
    """
    return f"{table_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def stream_build_fleet(spark: SparkSession, table_dir: str) -> DataFrame:
    """Maintain the fleet from streamed feed exports and return the current fleet."""
    static = read_tables(spark, table_dir, ("site_addresses", "site_locations", "closed_sites", "model_catalog"))
    sources = {name: table_source(table_dir, name) for name in FEED_TABLES}
    stream = FleetStream(spark, sources, static, f"{shared_dir(spark)}/fleet_stream/{input_version(spark, table_dir, FLEET_INPUTS)}")
    stream.run_available()
    return stream.scored_fleet()


STREAM_BUILD_FLEET_SQL = with_fleet("SELECT * FROM fleet")


def stream_register_updates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply streamed exception requests to the stored register and return the register."""
    tag = input_version(spark, table_dir, (*FLEET_INPUTS, "exception_register", "exception_requests"))
    root = f"{shared_dir(spark)}/register_stream/{tag}"
    stream = RegisterStream(
        spark, table_source(table_dir, "exception_requests"), root, cut_lineage(fleet(spark, table_dir))
    )
    stream.seed(register(spark, table_dir))
    stream.run_available()
    return stream.current()


STREAM_REGISTER_UPDATES_SQL = exc_plan.APPLY_EXCEPTION_REQUESTS_SQL

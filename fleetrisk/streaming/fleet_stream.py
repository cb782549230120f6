"""Keeping the fleet table current while inventory exports arrive as streams.

The four feeds are read with Structured Streaming and conformed as they arrive.
Each micro-batch (``foreachBatch``) keeps its best row per hostname, by the same rule as
the batch build (source priority, then record id), and appends them in a folder of its
own. Nothing is overwritten: a batch replayed after a stop adds nothing if its folder
is complete, and an incomplete folder is never read.

Reading takes the best row per hostname over all batches. Every few batches these
winners are saved as a snapshot, which stands for all batches up to it. Sites,
catalog and scores are applied when the fleet is read, since scores depend on the
largest raw score of the whole fleet. No row is dropped for arriving late: nothing
here is keyed on event time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.config import DEFAULT_RULES, RiskRules
from fleetrisk.operators import conform, risk
from fleetrisk.operators.dedup import dedup_by_priority
from fleetrisk.plans import fleet as fleet_plan
from fleetrisk.schemas import FEED_TABLES, FLEET_COLUMNS, INPUT_SCHEMAS
from fleetrisk.session import cut_lineage
from fleetrisk.sources.register_store import complete_folders

SNAPSHOT_EVERY = 20
_CANDIDATE_COLUMNS = conform.STANDARD + ["record_id"]


class FleetStream:
    """The streaming fleet maintained under ``out_dir`` from feed sources.

    ``sources`` maps each feed table name to a path (a folder or glob) that new
    export files land in; ``static`` holds the site tables, closed sites and catalog.
    """

    def __init__(self, spark: SparkSession, sources: dict[str, str], static: dict[str, DataFrame],
                 out_dir: str, rules: RiskRules = DEFAULT_RULES, files_per_trigger: int | None = None,
                 snapshot_every: int = SNAPSHOT_EVERY):
        self.spark = spark
        self.sources = sources
        self.static = static
        self.out_dir = out_dir.rstrip("/")
        self.rules = rules
        self.files_per_trigger = files_per_trigger
        self.snapshot_every = snapshot_every

    def _stream(self) -> DataFrame:
        feeds = []
        for name in FEED_TABLES:
            reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
            if self.files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
            raw = reader.parquet(self.sources[name])
            conformer = {
                "wired_inventory": conform.conform_wired,
                "wireless_inventory": conform.conform_wireless,
                "ap_inventory": conform.conform_access_points,
                "controller_inventory": conform.conform_controllers,
            }[name]
            feeds.append(conformer(raw, keep_record_id=True))
        return conform.union_feeds(feeds)

    def _append(self, df: DataFrame, kind: str, batch_id: int) -> None:
        if batch_id not in complete_folders(self.spark, f"{self.out_dir}/{kind}"):
            df.write.parquet(f"{self.out_dir}/{kind}/v{batch_id:08d}-{uuid.uuid4().hex[:12]}")

    def candidates(self) -> DataFrame:
        """The best row per hostname of all batches: the newest snapshot and what came after it."""
        snapshots = complete_folders(self.spark, f"{self.out_dir}/snapshots")
        last = max(snapshots, default=-1)
        batches = complete_folders(self.spark, f"{self.out_dir}/batches")
        folders = [snapshots[last]] if snapshots else []
        folders += [folder for batch, folder in batches.items() if batch > last]
        return dedup_by_priority(self.spark.read.parquet(*folders), _CANDIDATE_COLUMNS)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append the best rows of one micro-batch, and a snapshot when one is due."""
        self._append(dedup_by_priority(batch, _CANDIDATE_COLUMNS), "batches", batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            self._append(self.candidates(), "snapshots", batch_id)

    def run_available(self) -> None:
        """Process everything available now, then stop (restartable from the checkpoint)."""
        query = (
            self._stream()
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.out_dir}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def start(self, interval: str = "1 minute"):
        """Run continuously, one micro-batch per ``interval``; returns the StreamingQuery."""
        return (
            self._stream()
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.out_dir}/_checkpoint")
            .trigger(processingTime=interval)
            .start()
        )

    def scored_fleet(self) -> DataFrame:
        """The current fleet, scored against its own highest raw score."""
        located = fleet_plan.located_devices(self.candidates().select(*conform.STANDARD), self.static)
        base = cut_lineage(fleet_plan.costed_devices(located, self.static["model_catalog"], self.rules))
        return fleet_plan.score_fleet(base, self.rules).select(*FLEET_COLUMNS)

"""Applying exception requests to the register continuously as they arrive.

Requests take effect in request-id order, whatever order they arrive in. So the stream
keeps every request it has seen, in buckets by device id. For the device ids in a
micro-batch it works out their register rows again, from the starting register and all
their requests, and writes only these rows: a small batch reads the buckets of its own ids
and leaves the rest of the register alone. Readers take each id's rows from the last batch
that touched it. Every ``SNAPSHOT_EVERY`` batches the whole register is written, so readers
never look through many batches.

Micro-batch ``b`` writes requests ``b`` and changes ``b + 1`` (``foreachBatch``). A batch
replayed after a stop rebuilds the same changes from the same input, and changes already
complete are left alone. The register kept by the stream therefore equals one batch merge
over all requests.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from fleetrisk.functions.text import trim_ws
from fleetrisk.operators import register as reg
from fleetrisk.schemas import INPUT_SCHEMAS, REGISTER_COLUMNS
from fleetrisk.sources import register_store


# Buckets of requests by device id; a batch reads those of its own ids.
BUCKETS = 64
SNAPSHOT_EVERY = 20


def _bucket(device_id: Column) -> Column:
    return F.pmod(F.xxhash64(device_id), F.lit(BUCKETS)).cast("int")


class RegisterStream:
    """Maintains the versioned register under ``store_root`` from a request source."""

    def __init__(self, spark: SparkSession, source: str, store_root: str, fleet: DataFrame,
                 files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.store_root = store_root.rstrip("/")
        self.fleet = fleet
        self.files_per_trigger = files_per_trigger

    def seed(self, register: DataFrame) -> None:
        """Store ``register`` as version 0 unless the store already has versions."""
        if not register_store.complete_versions(self.spark, self.store_root):
            register_store.write_register(register, self.store_root, 0)

    def _seen(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """The requests up to this batch in the buckets of its ids, one complete copy of each batch's."""
        seen = f"{self.store_root}/requests"
        bucketed = requests.withColumn("bucket", _bucket(F.col("device_id")))
        if batch_id not in register_store.complete_versions(self.spark, seen):
            bucketed.repartition("bucket").write.partitionBy("bucket").parquet(f"{seen}/v{batch_id:08d}-{uuid.uuid4().hex[:12]}")
        touched = [r["bucket"] for r in bucketed.select("bucket").distinct().collect()]
        folders = register_store.complete_folders(self.spark, seen)
        parts = [self.spark.read.schema(bucketed.schema).parquet(f) for b, f in folders.items() if b <= batch_id]
        return reduce(DataFrame.unionByName, parts).filter(F.col("bucket").isin(touched)).drop("bucket")

    def apply_batch(self, requests: DataFrame, batch_id: int) -> None:
        changes = f"{self.store_root}/changes"
        if batch_id + 1 in register_store.complete_versions(self.spark, changes):
            return
        requests = requests.withColumn("device_id", trim_ws("device_id"))
        touched = requests.select("device_id").distinct()

        def matching(rows: DataFrame) -> DataFrame:
            # A missing id is an id like any other: its rows belong together.
            return rows.join(touched, rows["device_id"].eqNullSafe(touched["device_id"]), "left_semi")

        start = register_store.read_register(self.spark, self.store_root, 0)
        rows, rejected = reg.apply_exception_requests(matching(start), matching(self._seen(requests, batch_id)), self.fleet)
        rejected = rejected.join(requests.select("request_id"), on="request_id", how="left_semi")
        rejected.write.parquet(f"{self.store_root}/rejected/v{batch_id + 1:08d}-{uuid.uuid4().hex[:12]}")
        # An id without rows was removed, which readers must know too.
        marks = touched.select("device_id", F.lit(True).alias("mark"))
        rows.select(*REGISTER_COLUMNS).unionByName(marks, allowMissingColumns=True).write.parquet(
            f"{changes}/v{batch_id + 1:08d}-{uuid.uuid4().hex[:12]}"
        )
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            register_store.write_register(self.current(), self.store_root, batch_id + 1)

    def _stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(INPUT_SCHEMAS["exception_requests"])
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        return reader.parquet(self.source)

    def run_available(self) -> None:
        """Process every request available now, then stop (restartable)."""
        query = (
            self._stream().writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.store_root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def current(self) -> DataFrame:
        """The register now: the last snapshot, with the ids touched since then replaced."""
        versions = register_store.complete_versions(self.spark, self.store_root)
        register = register_store.read_register(self.spark, self.store_root)
        folders = register_store.complete_folders(self.spark, f"{self.store_root}/changes")
        schema = StructType([*register.schema.fields, StructField("mark", BooleanType())])
        later = [
            self.spark.read.schema(schema).parquet(folder).withColumn("version", F.lit(v))
            for v, folder in folders.items() if v > max(versions, default=0)
        ]
        if not later:
            return register
        changes = reduce(DataFrame.unionByName, later)
        last = changes.filter("mark").groupBy(F.col("device_id").alias("id")).agg(F.max("version").alias("last"))
        same = F.col("device_id").eqNullSafe(F.col("id"))
        kept = register.join(last, same, "left_anti")
        newest = changes.filter("mark IS NULL").join(last, same & (F.col("version") == F.col("last")))
        return kept.unionByName(newest.select(*REGISTER_COLUMNS))

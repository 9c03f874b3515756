"""Bronze call rows as a stream: silver upsert, customer totals, reconciliation counters,
and deduplication with bounded state.

The source is a folder of bronze Parquet files that grows as batches land.
Every query keeps its progress in a checkpoint folder, so a restart neither
loses nor repeats a micro-batch.  Sinks that go through ``foreachBatch`` are
idempotent per micro-batch (a merge by fingerprint, or an overwrite of the
batch's own partition), so a micro-batch replayed after a failure leaves the
same result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import session as rsession
from ..contract import SILVER_COLUMNS, SILVER_SCHEMA
from ..functions import utc_date
from ..operators.normalize import normalize
from ..operators.silver import enrich, silver_from_normalized, valid_duration_filter
from ..plans import merge

BRONZE_SCHEMA = (
    "call_id string, customer_id string, call_start string, call_end string, duration_seconds string, "
    "call_type string, origin_country string, destination_country string, cost_usd string, "
    "ingestion_date string, record_status string, source_file string, landed_at timestamp"
)


def bronze_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Bronze rows from Parquet files in ``folder``, oldest file first."""
    rsession.prepare(spark)
    return (
        spark.readStream.schema(BRONZE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Spark's RocksDB state store: dedup state lives on local disk, not on the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB unless the session chose a provider."""
    if spark.conf.get(STATE_STORE, None) in (None, ""):
        spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def silver_upsert(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the silver table at ``table`` current: each micro-batch is normalized, filtered,
    fingerprinted and de-duplicated, then merged in by record_hash (smaller file wins)."""
    spark = stream.sparkSession

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        merge.merge_silver(spark, table, silver_from_normalized(normalize(batch)))

    return _run(stream.writeStream.foreachBatch(upsert), checkpoint, available_now)


def customer_totals(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-customer calls, minutes and cost, each distinct record counted once.

    Streaming dedup on record_hash keeps one copy whenever its copies arrive (all
    copies carry the same customer and values), then a streaming aggregation
    keeps the sums; the complete result replaces the totals table each trigger.
    The dedup state grows with the distinct records, so it is kept in RocksDB.
    """
    use_disk_state(stream.sparkSession)
    silver_rows = enrich(valid_duration_filter(normalize(stream))).select(
        "record_hash", "customer_id", "call_duration_minutes", "cost_usd"
    )
    totals = (
        silver_rows.dropDuplicates(["record_hash"])
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            F.sum("call_duration_minutes").alias("_minutes"),
            F.sum("cost_usd").alias("_cost"),
        )
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.select(
            "customer_id",
            F.col("total_calls").cast("bigint"),
            F.round("_minutes", 2).alias("total_duration_minutes"),
            F.round("_cost", 2).alias("total_cost"),
        ).write.mode("overwrite").parquet(table)

    return _run(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def credit_limit_alerts(stream: DataFrame, table: str, checkpoint: str, limit: float, available_now: bool = True) -> StreamingQuery:
    """Append an alert (customer_id, month) to ``table`` once a customer's cost within a calendar month passes ``limit``.

    Every distinct record counts once, in the UTC month in which the call was made, however late or
    often it arrives.  Only costs above zero count, so a sum never falls and an alert is never
    withdrawn.  Costs are rounded to whole cents and added exactly; an infinite cost, or one of more
    than 26 digits, passes every limit.  Each trigger looks at the customers of its own rows and
    writes its alerts to a partition of its own, which a replay after a stop writes again.
    """
    spark = stream.sparkSession
    use_disk_state(spark)
    cost = F.round("cost_usd", 2)
    costs = (
        enrich(valid_duration_filter(normalize(stream)))
        .where("customer_id is not null and call_start is not null and cost_usd > 0 and not isnan(cost_usd)")
        .select("record_hash", "customer_id", F.trunc(utc_date("call_start"), "month").alias("month"), cost.try_cast("decimal(28,2)").alias("cost"))
        .dropDuplicates(["record_hash"])
    )
    sums = costs.groupBy("customer_id", "month").agg(F.sum("cost").alias("cost"), F.max(F.col("cost").isNull()).alias("boundless"))

    def alert(batch: DataFrame, epoch_id: int) -> None:
        above = batch.where(F.col("boundless") | (F.col("cost") > F.lit(Decimal(str(limit))))).select("customer_id", "month")
        if rsession.path_exists(spark, table):
            given = spark.read.schema("customer_id string, month date, epoch bigint").parquet(table).where(F.col("epoch") != epoch_id)
            above = above.join(given, ["customer_id", "month"], "left_anti")
        (
            above.withColumn("epoch", F.lit(epoch_id).cast("bigint")).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(table)
        )

    return _run(sums.writeStream.outputMode("update").foreachBatch(alert), checkpoint, available_now)


def quality_counters(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Row reconciliation counters kept current while rows stream in.

    Each micro-batch has its own partition, overwritten on replay, in three tables: its raw and
    rejected counts; the silver rows that are new or win over earlier ones; and by how much these
    change each customer's number of silver rows.  The counters are sums of such changes, so
    earlier silver rows are read for their keys only and never put together again.
    """
    spark = stream.sparkSession
    silver_path = f"{folder}/silver"

    def keep(frame: DataFrame, table: str, epoch_id: int) -> None:
        (
            frame.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(f"{folder}/{table}")
        )

    def update(batch: DataFrame, epoch_id: int) -> None:
        norm = normalize(batch)
        rejected = F.count_if(F.col("duration_seconds") < 0).alias("rejected_rows")
        keep(norm.agg(F.count(F.lit(1)).alias("raw_rows"), rejected), "batch_counts", epoch_id)

        if not rsession.path_exists(spark, silver_path):
            rsession.mkdirs(spark, silver_path)
        schema = f"{SILVER_SCHEMA}, replaces boolean, former_customer string, epoch bigint"
        earlier = spark.read.schema(schema).parquet(silver_path).where(F.col("epoch") != epoch_id)
        known = earlier.groupBy("record_hash").agg(F.min(F.struct("source_file", "customer_id")).alias("known"))
        fresh = silver_from_normalized(norm).join(known, "record_hash", "left").where(
            F.col("known").isNull() | (F.col("source_file") < F.col("known.source_file"))
        )
        replaced = F.col("known").isNotNull().alias("replaces"), F.col("known.customer_id").alias("former_customer")
        keep(fresh.select(*SILVER_COLUMNS, *replaced), "silver", epoch_id)

        own = spark.read.schema(schema).parquet(silver_path).where(F.col("epoch") == epoch_id)
        gone = own.where("replaces").select(F.col("former_customer").alias("customer_id"), F.lit(-1).alias("n"))
        changes = own.select("customer_id", F.lit(1).alias("n")).unionByName(gone)
        keep(changes.groupBy("customer_id").agg(F.sum("n").alias("n")), "customer_changes", epoch_id)
        counters(spark, folder).write.mode("overwrite").parquet(f"{folder}/counters")

    return _run(stream.writeStream.foreachBatch(update), checkpoint, available_now)


def counters(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciliation row from the counts and customer changes that ``quality_counters`` keeps."""
    raw = spark.read.parquet(f"{folder}/batch_counts").agg(
        F.coalesce(F.sum("raw_rows"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum("rejected_rows"), F.lit(0)).alias("rejected_rows"),
    ).withColumn("_k", F.lit(1))
    changes = spark.read.schema("customer_id string, n bigint, epoch bigint").parquet(f"{folder}/customer_changes")
    side = changes.groupBy("customer_id").agg(F.sum("n").alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("silver_rows"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("n"))), F.lit(0)).alias("null_customer_silver_rows"),
        F.count_if(F.col("customer_id").isNotNull() & (F.col("n") > 0)).alias("rollup_rows"),
    ).withColumn("_k", F.lit(1))
    valid = F.col("raw_rows") - F.col("rejected_rows")
    return raw.join(side, "_k").select(
        F.col("raw_rows").cast("bigint"),
        valid.cast("bigint").alias("valid_rows"),
        F.col("rejected_rows").cast("bigint"),
        F.col("silver_rows").cast("bigint"),
        (valid - F.col("silver_rows")).cast("bigint").alias("duplicates_removed"),
        F.col("null_customer_silver_rows").cast("bigint"),
        (F.col("silver_rows") - F.col("null_customer_silver_rows")).cast("bigint").alias("rollup_input_rows"),
        F.col("rollup_rows").cast("bigint"),
    )


def dedup_within_lateness(stream: DataFrame, table: str, checkpoint: str, lateness: str = "7 days",
                          available_now: bool = True) -> StreamingQuery:
    """Silver-shaped rows with landed_at, each record_hash kept once within ``lateness``.

    Each micro-batch is compared with the kept rows that landed up to ``lateness``
    before or after its own rows, so the work is bounded by that span, not by the
    table's age.  The first copy to arrive is kept; a copy landing further away is
    kept again.  A record seen for the first time is never dropped, however late or
    out of order it arrives.
    """
    spark = stream.sparkSession
    span = F.expr(f"INTERVAL {lateness}")

    def keep(batch: DataFrame, epoch_id: int) -> None:
        rows = enrich(valid_duration_filter(normalize(batch, keep=("landed_at",)))).select(*SILVER_COLUMNS, "landed_at")
        first = rows.groupBy("record_hash").agg(F.min(F.struct("landed_at", *SILVER_COLUMNS)).alias("row")).select("row.*")
        if rsession.path_exists(spark, table):
            bounds = rows.agg(F.min("landed_at") - span, F.max("landed_at") + span).first()
            near = (
                spark.read.schema(f"{SILVER_SCHEMA}, landed_at timestamp, epoch bigint").parquet(table)
                # A replayed micro-batch writes its own partition again.
                .where((F.col("epoch") != epoch_id) & F.col("landed_at").between(F.lit(bounds[0]), F.lit(bounds[1])))
                .select(F.col("record_hash").alias("_hash"), F.col("landed_at").alias("_landed"))
            )
            in_span = F.col("landed_at").between(F.col("_landed") - span, F.col("_landed") + span)
            first = first.join(near, (F.col("record_hash") == F.col("_hash")) & in_span, "left_anti")
        (
            first.withColumn("epoch", F.lit(epoch_id).cast("bigint")).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(table)
        )

    return _run(stream.writeStream.foreachBatch(keep), checkpoint, available_now)

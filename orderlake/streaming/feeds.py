"""Structured Streaming over the landing listing and the feed rows.

Every stream reads Parquet as a file source, processes what is available and stops
(``trigger(availableNow=True)``), and checkpoints its progress, so a restart resumes
where the last run stopped and no object or row is counted twice. Sinks are
``foreachBatch`` writers keyed by the micro-batch id, which makes a replayed
micro-batch overwrite its own output instead of appending it again.

Exact distinct counts are not allowed in streaming aggregations, and the KPIs gate on
verdicts that span several files, so the KPI streams run a batch job per micro-batch inside
``foreachBatch``. It judges and reads the new files only, lets the archive ledger, not the
stream offsets, decide what has been consumed, and recomputes the figures of those dates that the newly
consumed rows affect. All other dates keep the rows of the micro-batch that computed them last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orderlake.contracts import COLUMN_TYPES, FEED_TABLES, FEEDS, NON_NULL_COLUMNS
from orderlake.functions.measures import is_missing
from orderlake.operators import dimension, joins, kpis, orders, serving
from orderlake.operators import validation as val
from orderlake.plans import incremental as inc
from orderlake.plans import runs as runplan
from orderlake.sources import state as state_io
from orderlake.sources import tables


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 64) -> DataFrame:
    """A file stream over one table of ``data_dir`` (a Parquet file or folder)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_available(df: DataFrame, checkpoint: str, sink, output_mode: str = "append") -> None:
    """Process everything available through ``sink(batch_df, batch_id)`` and stop."""
    q = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _overwrite(path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return sink


def _append_by_batch(path: str):
    """Write each micro-batch to its own partition; a replayed batch replaces its own."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("micro_batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("micro_batch").parquet(path))
    return sink


def landing_arrivals(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Per run and folder: arrived objects, CSV files, empty objects, bytes, last landing."""
    listing = read_stream(spark, data_dir, "feed_files")
    counts = listing.groupBy("batch_id", "feed").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.col("file_name").endswith(".csv")).alias("csv_files"),
        F.count_if(F.col("bytes") == 0).alias("empty"),
        F.sum("bytes").alias("bytes"),
        F.max("modified_at").alias("last_modified"),
    )
    run_available(counts, f"{out_dir}/_checkpoint", _overwrite(f"{out_dir}/arrivals"), "complete")
    return spark.read.parquet(f"{out_dir}/arrivals")


def daily_revenue(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Running item counts and unrounded revenue per item date, from passing files only."""
    passing = val.verdicts(
        val.listed_files(tables.feed_files(spark, data_dir)),
        val.file_row_flags({f: tables.feed_rows(spark, data_dir, f) for f in FEEDS}),
    ).where(F.col("passed")).select("file_name")
    items = read_stream(spark, data_dir, "order_items").join(passing, "file_name", "left_semi")
    per_day = (
        items.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("items"), F.sum("sale_price").cast("decimal(28,6)").alias("revenue"))
    )
    run_available(per_day, f"{out_dir}/_checkpoint", _overwrite(f"{out_dir}/revenue"), "complete")
    return spark.read.parquet(f"{out_dir}/revenue")


_FLAG_COLUMNS = sorted({c for cols in NON_NULL_COLUMNS.values() for c in cols})


def _row_flags(rows: DataFrame, feed: str) -> DataFrame:
    types = COLUMN_TYPES[feed]
    cols = {
        f"f_{c}": (is_missing(F.col(c), types[c].typeName() == "string").cast("int")
                   if c in NON_NULL_COLUMNS[feed] else F.lit(0))
        for c in _FLAG_COLUMNS
    }
    return rows.select(F.lit(feed).alias("feed"), "file_name", *[v.alias(k) for k, v in cols.items()])


def file_verdicts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Verdicts of files whose listing row and rows arrived as streams.

    Row flags are kept per file by a streaming aggregation (one small state row per
    file); listing rows are appended per micro-batch. The verdicts are then read from
    both stored tables, one per listed file.
    """
    flags_stream = None
    for feed in FEEDS:
        part = _row_flags(read_stream(spark, data_dir, FEED_TABLES[feed]), feed)
        flags_stream = part if flags_stream is None else flags_stream.unionByName(part)
    per_file = flags_stream.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("rows"), *[F.max(f"f_{c}").alias(f"f_{c}") for c in _FLAG_COLUMNS]
    )
    run_available(per_file, f"{out_dir}/_checkpoint_rows", _overwrite(f"{out_dir}/row_flags"), "complete")
    listing = read_stream(spark, data_dir, "feed_files")
    run_available(listing, f"{out_dir}/_checkpoint_listing", _append_by_batch(f"{out_dir}/listing"))

    stored_listing = spark.read.parquet(f"{out_dir}/listing").drop("micro_batch").dropDuplicates(["file_name"])
    stored = spark.read.parquet(f"{out_dir}/row_flags")
    names = F.array_compact(F.array(*[F.when(F.col(f"f_{c}") > 0, F.lit(c)) for c in _FLAG_COLUMNS]))
    flags = stored.select("feed", "file_name", "rows", names.alias("null_cols"))
    return val.file_verdict(val.verdicts(val.listed_files(stored_listing), flags))


class BatchLog:
    """Tables under ``root`` of which each micro-batch writes its own part.

    A micro-batch that runs again after a stop replaces its part, and reads what came before it only.
    """

    def __init__(self, spark: SparkSession, root: str, batch_id: int):
        self.spark, self.root, self.batch_id = spark, root, batch_id

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}/micro_batch={self.batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def earlier(self, name: str, schema) -> DataFrame:
        rows = state_io.read_or_empty(self.spark, f"{self.root}/{name}", StructType([*schema, StructField("micro_batch", IntegerType())]))
        return rows.where(F.col("micro_batch") < self.batch_id).drop("micro_batch")

    def extend(self, df: DataFrame, name: str) -> DataFrame:
        """Write this micro-batch's part; returns it with all earlier ones."""
        return self.earlier(name, df.schema).unionByName(self.write(df, name))


@dataclass
class Consumption:
    """What a micro-batch newly consumes: ``new`` rows by feed, each with its consuming ``run``, and ``all`` rows so far."""

    files: DataFrame
    new: dict[str, DataFrame]
    all: dict[str, DataFrame]


def consume(spark: SparkSession, data_dir: str, arrived: DataFrame, log: BatchLog) -> Consumption | None:
    """Judge the arrived files and archive the rows of all files that a passed run now consumes."""
    first, last = arrived.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first is None:
        return None
    feed_rows = {f: tables.feed_rows(spark, data_dir, f) for f in FEEDS}
    arrived_rows = {f: r.where(F.col("batch_id").between(first, last)) for f, r in feed_rows.items()}
    listing = log.extend(arrived, "listing")
    verdicts = log.extend(val.verdicts(val.listed_files(arrived), val.file_row_flags(arrived_rows)), "verdicts")
    states = runplan.run_states(val.runs_of(listing), verdicts)
    files = runplan.consumed_files(verdicts, states).select("file_name", "feed", "batch_id", "consumed_by", "rows")
    files = files.join(log.earlier("ledger", files.schema), "file_name", "left_anti").checkpoint()
    oldest = files.agg(F.min("batch_id")).first()[0]
    new, everything = {}, {}
    for feed, rows in feed_rows.items():
        rows = rows.where(F.col("batch_id").between(last if oldest is None else oldest, last))
        consumed = inc.consumed_rows(rows, files.where(F.col("feed") == feed))
        new[feed] = log.write(consumed, f"archive/{feed}")
        everything[feed] = log.earlier(f"archive/{feed}", consumed.schema).unionByName(new[feed])
    return Consumption(files, new, everything)


def arriving_listing(spark: SparkSession, data_dir: str, listing_dir: str | None) -> DataFrame:
    """The listing as a stream; the files of a separate listing folder arrive one by one."""
    return read_stream(spark, listing_dir or data_dir, "feed_files", 1 if listing_dir else 64)


def _date_stream(spark: SparkSession, data_dir: str, out_dir: str, listing_dir: str | None, affected, compute) -> DataFrame:
    """Shared body of the KPI streams; returns each date's rows from the micro-batch that last computed it.

    Per micro-batch, ``affected(consumption)`` names the (batch_id, order_date) pairs to recompute, and
    ``compute(consumption, dates)`` their figures. The ledger is written last.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        log = BatchLog(spark, out_dir, batch_id)
        found = consume(spark, data_dir, batch.dropDuplicates(["file_name"]), log)
        if found:
            hit = log.write(affected(found), "recomputed")
            log.write(compute(found, hit.select("order_date").distinct()), "figures")
            log.write(found.files, "ledger")

    run_available(arriving_listing(spark, data_dir, listing_dir), f"{out_dir}/_checkpoint", sink)
    newest = spark.read.parquet(f"{out_dir}/recomputed").groupBy("order_date").agg(F.max("micro_batch").alias("micro_batch"))
    return spark.read.parquet(f"{out_dir}/figures").join(newest, ["order_date", "micro_batch"], "left_semi").drop("micro_batch")


def cumulative_order_stream(spark: SparkSession, data_dir: str, out_dir: str, listing_dir: str | None = None) -> DataFrame:
    """Cumulative daily order KPIs maintained as landed runs stream in.

    ``out_dir`` keeps in ``recomputed`` which dates each micro-batch computed again, and because of which run.
    ``listing_dir`` may hold the listing as a folder ``feed_files.parquet`` of several files, which then
    arrive one by one; a run's objects must arrive together, and runs in order.
    """
    pending = tables.pending_orders(spark, data_dir)

    def affected(c: Consumption) -> DataFrame:
        runs = c.files.select(F.col("consumed_by").alias("batch_id")).distinct()
        return inc.affected_dates(c.all["orders"], c.new["order_items"], pending).join(runs, "batch_id", "left_semi")

    def compute(c: Consumption, dates: DataFrame) -> DataFrame:
        dated = orders.orders_union(c.all["orders"], pending).withColumn("order_date", F.to_date("created_at")) \
            .join(dates, "order_date", "left_semi").drop("order_date")
        n = c.all["order_items"].count()
        wanted = kpis.in_small_parts(dated.select("order_id").distinct(), n, ["order_id"])
        items = c.all["order_items"].join(wanted, "order_id", "left_semi")
        return kpis.order_kpis(items, dated, n=n).where(F.col("order_date").isNotNull())

    k = _date_stream(spark, data_dir, out_dir, listing_dir, affected, compute)
    return serving.order_kpi_upsert(tables.prior_order_kpis(spark, data_dir), k)


def recomputed_dates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Which dates an order KPI stream recomputed in which micro-batch, and because of which run."""
    return spark.read.parquet(f"{out_dir}/recomputed").select(
        F.col("micro_batch").cast("bigint").alias("micro_batch"), "batch_id", "order_date")


def cumulative_category_stream(spark: SparkSession, data_dir: str, out_dir: str, listing_dir: str | None = None) -> DataFrame:
    """Cumulative daily category KPIs (exact distinct orders) as landed runs stream in.

    Affected are the dates of new items, and those of earlier items whose product is new or has a new version.
    """
    def affected(c: Consumption) -> DataFrame:
        items = c.all["order_items"].select("product_id", F.to_date("created_at").alias("order_date"))
        changed = c.new["products"].select(F.col("id").alias("product_id"), F.col("run").alias("batch_id")).distinct()
        return c.new["order_items"].select(F.col("run").alias("batch_id"), F.to_date("created_at").alias("order_date")) \
            .unionByName(items.distinct().join(changed, "product_id").select("batch_id", "order_date")) \
            .where(F.col("order_date").isNotNull()).distinct()

    def compute(c: Consumption, dates: DataFrame) -> DataFrame:
        items = c.all["order_items"].withColumn("order_date", F.to_date("created_at")) \
            .join(dates, "order_date", "left_semi").drop("order_date")
        joined = joins.items_products_join(items, dimension.dimension_upsert(c.all["products"]))
        return kpis.category_kpis(joined, n=c.all["order_items"].count()).where(F.col("order_date").isNotNull())

    k = _date_stream(spark, data_dir, out_dir, listing_dir, affected, compute)
    return serving.category_kpi_upsert(tables.prior_category_kpis(spark, data_dir), k)

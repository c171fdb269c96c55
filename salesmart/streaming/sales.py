"""Continuous jobs over the order header and order line feeds.

The feeds are folders of Parquet files that grow in arrival order.  Each job
reads them with Structured Streaming (file sources, checkpointed offsets,
availableNow triggers, so a job can be stopped and restarted at any point) and
handles every micro-batch in foreachBatch:

1. the batch's rows are appended to the job's change logs;
2. the outputs touched by the batch (its orders, or the days or months of those
   orders under any revision) are recomputed from the logs with the same batch
   queries used elsewhere in the library;
3. the recomputed rows are appended as a new version of those keys.

A batch replayed after a failure appends identical rows and recomputes the same
keys, so nothing is lost or counted twice.  Later revisions, resent copies and
lines arriving before their order are all absorbed by the recomputation.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import round_half_up
from salesmart.operators import first_seen, latest_revisions
from salesmart.plans import analyses, model
from salesmart.plans.base import order_totals
from salesmart.plans.quality import merge_current_orders
from salesmart.plans.trends import monthly_sales
from salesmart.sources import SCHEMAS, Sources
from salesmart.streaming.state import DELETED, ChangeLog, Progress, VersionedTable, ntz, touched_ranges

STATIC_TABLES = ("product", "sales_customer", "territory")


def feed(spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of one feed folder (files at any depth) with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class SalesState:
    """The change logs, output tables and progress marks of one continuous job."""

    def __init__(self, spark: SparkSession, state_dir: str):
        root = state_dir.rstrip("/")
        self.spark, self.root = spark, root
        self.orders = ChangeLog(spark, f"{root}/log/order_header", SCHEMAS["order_header"])
        self.lines = ChangeLog(spark, f"{root}/log/order_line", SCHEMAS["order_line"])
        self.progress = Progress(spark, f"{root}/progress")

    def output(self, name: str, keys) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/out/{name}", keys)

    def sources(self, static: Sources | None = None, order_ids: DataFrame | None = None,
                ranges: list[int] | None = None) -> Sources:
        """A Sources view over the logs (optionally only some orders) plus the static tables.

        With order_ids only the log partitions of their order-id ranges are read.  With ranges instead,
        the view has all orders of these ranges: a query that meets the orders it wants in a join of its
        own then shuffles the lines once.
        """
        if order_ids is None:
            orders, lines = self.orders.read(ranges), self.lines.read(ranges)
        else:
            ranges = touched_ranges(order_ids)
            orders = self.orders.read(ranges).join(order_ids, "order_id", "left_semi")
            lines = self.lines.read(ranges).join(order_ids, "order_id", "left_semi")
        frames = {"order_header": orders, "order_line": lines}
        if static is not None:
            frames.update({name: static.table(name) for name in STATIC_TABLES})
        return Sources(self.spark, frames=frames)


def _run(spark: SparkSession, streams, checkpoint_dir: str, handle, every: str | None = None):
    """Run the (name, streaming DataFrame) pairs of one job.

    By default each stream is taken to the end of its available input, one
    after the other (availableNow), which suits scheduled runs and restarts.
    With `every` (e.g. "1 minute") all streams run continuously on that
    processing-time trigger and the started queries are returned; their batch
    handlers take a lock, so batches of the two feeds never interleave.
    """
    lock = threading.Lock()

    def guarded(name, batch):
        with lock:
            handle(name, batch)

    started = []
    for name, stream in streams:
        writer = (stream.writeStream
                  .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
                  .foreachBatch(lambda batch, batch_id, _name=name: guarded(_name, batch)))
        if every:
            started.append(writer.trigger(processingTime=every).start())
        else:
            writer.trigger(availableNow=True).start().awaitTermination()
    return started


def _ingest(state: SalesState, name: str, batch: DataFrame):
    """Append a micro-batch to its log; return the new version, the batch's order ids and the arrival clock."""
    version = state.progress.begin()
    log = state.orders if name == "order_header" else state.lines
    log.append(batch.select(*SCHEMAS[name].fieldNames()), version)
    arrived = batch.agg(F.max("modified_date")).collect()[0][0]
    seen = state.progress.last("arrival_clock")
    clock = max([t for t in (arrived, seen) if t is not None], default=None)
    return version, batch.select("order_id").distinct(), clock


# ---------------------------------------------------------------- current orders

def run_current_orders(spark: SparkSession, feed_dir: str, state_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = 1, every: str | None = None):
    """Keep the current-orders table up to date from the order header feed."""
    state = SalesState(spark, state_dir)
    table = state.output("current_orders", ["order_id"])

    def handle(name, batch):
        version = state.progress.begin()
        changes = batch.select(*SCHEMAS["order_header"].fieldNames())
        touched = changes.select("order_id").distinct()
        known = table.current(only=touched)
        merged = merge_current_orders(known, changes).withColumn(DELETED, F.lit(False))
        table.append(merged, version)

    return _run(spark, [("order_header", feed(spark, "order_header", feed_dir, files_per_batch))],
                checkpoint_dir, handle, every)


def current_orders_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return SalesState(spark, state_dir).output("current_orders", ["order_id"]).current()


# ---------------------------------------------------------------- sales fact

def run_fact_sales(spark: SparkSession, order_feed: str, line_feed: str, static: Sources, state_dir: str,
                   checkpoint_dir: str, files_per_batch: int | None = 1, every: str | None = None):
    """Keep the sales fact current: each batch re-derives the fact rows of the orders it touched."""
    state = SalesState(spark, state_dir)
    table = state.output("fact_sales", ["sales_order_line_key"])

    def handle(name, batch):
        version, touched, clock = _ingest(state, name, batch)
        src = state.sources(static, touched)
        facts = model.fact_sales(src)
        lines = src.order_line.select(F.col("line_id").alias("sales_order_line_key")).distinct()
        rows = (lines.join(facts, "sales_order_line_key", "left")
                .withColumn(DELETED, F.col("product_key").isNull()))
        table.append(rows.select(*model.FACT_COLUMNS, DELETED), version)
        state.progress.record(version, "arrival_clock", clock)

    return _run(spark, [("order_header", feed(spark, "order_header", order_feed, files_per_batch)),
                        ("order_line", feed(spark, "order_line", line_feed, files_per_batch))],
                checkpoint_dir, handle, every)


def fact_sales_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return SalesState(spark, state_dir).output("fact_sales", ["sales_order_line_key"]).current()


# ---------------------------------------------------------------- channel totals

def run_channel_totals(spark: SparkSession, order_feed: str, line_feed: str, state_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = 1, every: str | None = None):
    """Keep per-order channel contributions current; totals are summed from them on read."""
    state = SalesState(spark, state_dir)
    table = state.output("order_channel", ["order_id"])

    def handle(name, batch):
        version, touched, clock = _ingest(state, name, batch)
        src = state.sources(ranges=touched_ranges(batch.select("order_id")))
        contrib = order_totals(src, ["online_order_flag"]).join(touched, "order_id", "left_semi")
        # logs only grow, so an order that has contributed once always does: there is nothing to delete
        table.append(contrib.select("order_id", "online_order_flag", "units", "sales", F.lit(False).alias(DELETED)), version)
        state.progress.record(version, "arrival_clock", clock)

    return _run(spark, [("order_header", feed(spark, "order_header", order_feed, files_per_batch)),
                        ("order_line", feed(spark, "order_line", line_feed, files_per_batch))],
                checkpoint_dir, handle, every)


def channel_totals_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Running sales and units per stored online flag, labelled as in sales_by_channel."""
    contrib = SalesState(spark, state_dir).output("order_channel", ["order_id"]).current()
    g = contrib.groupBy("online_order_flag").agg(F.sum("sales").alias("sales"),
                                                 F.sum("units").cast("long").alias("units"))
    label = (F.when(~F.col("online_order_flag"), F.lit(analyses.RESELLER_LABEL))
             .otherwise(F.lit(analyses.INTERNET_LABEL)))
    return g.select(label.alias("channel"), round_half_up("sales").alias("sales"), "units")


# ---------------------------------------------------------------- daily sales with a lateness allowance

def _orders_dated(state: SalesState, periods: DataFrame, period) -> DataFrame:
    """Ids of logged orders whose current revision falls in one of the given periods."""
    current = latest_revisions(state.orders.read(), ["order_id", "order_date"])
    return current.withColumn("_p", period(F.col("order_date"))).join(
        periods.withColumnRenamed(periods.columns[0], "_p"), "_p", "left_semi").select("order_id")


def _day(c):
    return F.to_date(c)


def _listed(days: DataFrame) -> DataFrame:
    """The distinct days, computed once: a calendar has few, and each use would read the log again."""
    found = [r[0].isoformat() for r in days.where(F.col("day").isNotNull()).distinct().collect()]
    listed = days.sparkSession.range(1 if found else 0).select(F.explode(F.split(F.lit(",".join(found) or "1970-01-01"), ",").cast("array<date>")).alias("day"))
    return F.broadcast(listed)


def _daily_for(src: Sources, days: DataFrame, allowance_hours: int) -> DataFrame:
    """Daily orders, units and sales over on-time orders, for the given days only (tombstones for empty ones)."""
    per_order = order_totals(src, ["order_date"]).join(first_seen(src.order_header), "order_id")
    on_time = per_order.where(
        F.col("first_seen") <= F.col("order_date") + F.make_dt_interval(hours=F.lit(allowance_hours)))
    g = (on_time.withColumn("day", F.to_date("order_date")).join(days, "day", "left_semi")
         .groupBy("day").agg(F.count(F.lit(1)).alias("orders"), F.sum("units").cast("long").alias("units"),
                             round_half_up(F.sum("sales")).alias("sales")))
    return days.join(g, "day", "left").withColumn(DELETED, F.col("orders").isNull())


def run_daily_sales(spark: SparkSession, order_feed: str, line_feed: str, state_dir: str, checkpoint_dir: str,
                    allowance_hours: int = 168, files_per_batch: int | None = 1, flush: bool = False,
                    every: str | None = None):
    """Keep daily sales of on-time orders, emitting a day only once its lateness allowance has passed.

    The arrival clock is the latest modified_date seen.  Day D closes when the
    clock passes the end of D plus the allowance; a batch emits the closed days
    it touched and the days that closed with it.  flush closes every day, for
    the end of the input.
    """
    state = SalesState(spark, state_dir)
    table = state.output("daily_sales", ["day"])
    allowance = dt.timedelta(hours=allowance_hours)

    def closed_before(clock):
        return None if clock is None else (clock - allowance - dt.timedelta(days=1)).date()

    def emit(version, days: DataFrame):
        days = _listed(days)
        src = state.sources(ranges=touched_ranges(_orders_dated(state, days, _day)))
        rows = _daily_for(src, days, allowance_hours)
        table.append(rows.select("day", "orders", "units", "sales", DELETED), version)

    def handle(name, batch):
        before = closed_before(state.progress.last("arrival_clock"))
        version, touched, clock = _ingest(state, name, batch)
        now = closed_before(clock)
        orders = state.orders.read(touched_ranges(batch.select("order_id"))).join(touched, "order_id", "left_semi")
        days = orders.select(F.to_date("order_date").alias("day"))
        all_days = state.orders.read().select(F.to_date("order_date").alias("day"))
        newly_closed = all_days.where(F.col("day") <= F.lit(now)) if now else all_days.limit(0)
        if before:
            newly_closed = newly_closed.where(F.col("day") > F.lit(before))
        closed_touched = days.where(F.col("day") <= F.lit(now)) if now else days.limit(0)
        emit(version, closed_touched.unionByName(newly_closed).distinct())
        state.progress.record(version, "arrival_clock", clock)

    started = _run(spark, [("order_header", feed(spark, "order_header", order_feed, files_per_batch)),
                           ("order_line", feed(spark, "order_line", line_feed, files_per_batch))],
                   checkpoint_dir, handle, every)
    if started:
        return started
    if flush:
        version = state.progress.begin()
        emit(version, state.orders.read().select(F.to_date("order_date").alias("day")).distinct())


def daily_sales_table(spark: SparkSession, state_dir: str) -> DataFrame:
    out = SalesState(spark, state_dir).output("daily_sales", ["day"]).current()
    return out.select("day", "orders", "units", "sales")


# ---------------------------------------------------------------- monthly sales, incremental batch runs

def refresh_monthly_sales(spark: SparkSession, order_header: DataFrame, order_line: DataFrame,
                          state_dir: str) -> DataFrame:
    """One incremental run: merge the months touched by rows newer than the last run's high-water marks.

    order_header and order_line are the source tables as they stand at this run.
    The marks are stored only after the run's rows and months are written, so a
    run that fails is simply repeated by the next one.  Returns the stored table.
    """
    state = SalesState(spark, state_dir)
    table = state.output("monthly_sales", ["year", "month"])
    version = state.progress.begin()
    marks = {name: state.progress.last(f"hwm_{name}") for name in ("order_header", "order_line")}
    fresh = {}
    for name, df in (("order_header", order_header), ("order_line", order_line)):
        rows = df.select(*SCHEMAS[name].fieldNames())
        if marks[name] is not None:
            rows = rows.where(F.col("modified_date") > ntz(marks[name]))
        fresh[name] = rows
    new_marks = {name: fresh[name].agg(F.max("modified_date")).collect()[0][0] for name in fresh}
    state.orders.append(fresh["order_header"], version)
    state.lines.append(fresh["order_line"], version)
    touched = fresh["order_header"].select("order_id").unionByName(fresh["order_line"].select("order_id")).distinct()
    months = (state.orders.read(touched_ranges(touched)).join(touched, "order_id", "left_semi")
              .select(F.year("order_date").cast("int").alias("year"),
                      F.month("order_date").cast("int").alias("month")).distinct())
    month_keys = months.select((F.col("year") * 100 + F.col("month")).alias("ym"))
    ids = _orders_dated(state, month_keys, lambda c: F.year(c) * 100 + F.month(c))
    recomputed = monthly_sales(state.sources(order_ids=ids)).join(months, ["year", "month"], "right")
    table.append(recomputed.withColumn(DELETED, F.col("orders").isNull()), version)
    for name, mark in new_marks.items():
        state.progress.record(version, f"hwm_{name}", mark if mark is not None else marks[name])
    return monthly_sales_table(spark, state_dir)


def monthly_sales_table(spark: SparkSession, state_dir: str) -> DataFrame:
    out = SalesState(spark, state_dir).output("monthly_sales", ["year", "month"]).current()
    return out.select("year", "month", "orders", "lines", "units", "sales")

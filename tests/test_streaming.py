"""Continuous jobs on a small made-up feed: out-of-order arrival, revisions, resends, restarts and replays."""

from __future__ import annotations

from functools import reduce

import fixtures as fx
import pytest
from pyspark.sql import DataFrame

from compare import assert_same
from salesmart.plans import analyses, model, quality, trends
from salesmart.sources import Sources
from salesmart.streaming import sales
from salesmart.streaming.state import ORDER_ID_RANGE, ChangeLog, Progress, VersionedTable


def _publish(spark, folder, table, rows, name):
    fx.frame(spark, table, rows).coalesce(1).write.parquet(f"{folder}/{table}/{name}")


def _feed_batches():
    o1 = fx.order(1, "2021-03-01", 1, online=True, modified="2021-03-01 01:00")
    o1_rev2 = fx.order(1, "2021-04-02", 1, rev=2, online=False, modified="2021-04-02 01:00")
    o2 = fx.order(2, "2021-03-05", 2, online=None, territory=2, modified="2021-03-20 01:00")
    o3 = fx.order(3, "2021-03-06", 1, territory=99, modified="2021-03-06 01:00")
    lines = [fx.line(10, 1, 1, 2, 50, 100, modified="2021-03-01 02:00"),
             fx.line(20, 2, 1, 1, 50, 50, modified="2021-03-02 02:00"),   # before its order
             fx.line(30, 3, 2, 4, 5, 20, modified="2021-03-06 02:00"),
             fx.line(40, 1, 2, 1, 5, 5, modified="2021-04-03 02:00")]
    return [
        ({"order_header": [o1], "order_line": [lines[0], lines[1]]}),
        ({"order_header": [o2, o3], "order_line": [lines[2]]}),
        ({"order_header": [o1_rev2], "order_line": [lines[3], dict(lines[0])]}),
        ({"order_header": [dict(o1)], "order_line": []}),   # an older revision resent late
    ]


def _static(spark):
    return fx.sources(
        spark,
        product=[fx.product(1, "Racer", "P-1", "Red", 30, 60, "Road", "Bikes"), fx.product(2, "Chain", "P-2", None, 1, 5)],
        sales_customer=[dict(customer_id=1, modified_date=fx.ts("2020-01-01")),
                        dict(customer_id=2, modified_date=fx.ts("2020-01-01"))],
        territory=[dict(territory_id=t, name=f"T{t}", country_code="XX", country_name="Land", territory_group="G",
                        modified_date=fx.ts("2020-01-01")) for t in (1, 2)])


def _whole(spark, static, batches) -> Sources:
    frames = {name: static.table(name) for name in ("product", "sales_customer", "territory")}
    for table in ("order_header", "order_line"):
        frames[table] = reduce(DataFrame.unionByName, [fx.frame(spark, table, b[table]) for b in batches])
    empty = {n: fx.frame(spark, n, []) for n in fx.SCHEMAS}
    return Sources(spark, frames={**empty, **frames})


def _run_all(spark, tmp_path, job, restart_after=2, replay=False):
    feed, state, ckpt = str(tmp_path / "feed"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    batches = _feed_batches()
    for i, b in enumerate(batches):
        for table, rows in b.items():
            if rows:
                _publish(spark, feed, table, rows, f"b{i}")
        if i + 1 in (restart_after, len(batches)):
            job(feed, state, ckpt)
    if replay:
        job(feed, state, str(tmp_path / "ckpt_lost"))
    return state, batches


def test_fact_stream_equals_batch_fact_after_restart_and_replay(spark, tmp_path):
    static = _static(spark)

    def job(feed, state, ckpt):
        sales.run_fact_sales(spark, f"{feed}/order_header", f"{feed}/order_line", static, state, ckpt)

    state, batches = _run_all(spark, tmp_path, job, replay=True)
    want = model.fact_sales(_whole(spark, static, batches))
    got = sales.fact_sales_table(spark, state)
    assert_same(got, [tuple(r) for r in want.collect()])
    assert sorted(r.sales_order_line_key for r in got.collect()) == [10, 20, 40]


def test_current_orders_stream_keeps_the_newest_revision(spark, tmp_path):
    def job(feed, state, ckpt):
        sales.run_current_orders(spark, f"{feed}/order_header", state, ckpt)

    state, batches = _run_all(spark, tmp_path, job, replay=True)
    got = sales.current_orders_table(spark, state)
    want = quality.current_orders(_whole(spark, _static(spark), batches))
    assert_same(got.select(*want.columns), [tuple(r) for r in want.collect()])
    assert {r.order_id: r.revision_number for r in got.collect()} == {1: 2, 2: 1, 3: 1}


def test_channel_totals_follow_a_revised_flag(spark, tmp_path):
    def job(feed, state, ckpt):
        sales.run_channel_totals(spark, f"{feed}/order_header", f"{feed}/order_line", state, ckpt)

    state, batches = _run_all(spark, tmp_path, job)
    want = analyses.sales_by_channel(_whole(spark, _static(spark), batches))
    assert_same(sales.channel_totals_table(spark, state), [tuple(r) for r in want.collect()])


def test_daily_sales_leave_out_late_orders(spark, tmp_path):
    def job(feed, state, ckpt):
        sales.run_daily_sales(spark, f"{feed}/order_header", f"{feed}/order_line", state, ckpt, flush=True)

    state, _ = _run_all(spark, tmp_path, job)
    got = {r.day.isoformat(): (r.orders, r.units) for r in sales.daily_sales_table(spark, state).collect()}
    # order 2 first arrived 15 days after its order date; order 1 moved to 2021-04-02
    assert got == {"2021-04-02": (1, 3), "2021-03-06": (1, 4)}


def test_continuous_mode_reaches_the_same_fact(spark, tmp_path):
    static = _static(spark)
    feed, state, ckpt = str(tmp_path / "feed"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    batches = _feed_batches()
    for i, b in enumerate(batches):
        for table, rows in b.items():
            if rows:
                _publish(spark, feed, table, rows, f"b{i}")
    started = sales.run_fact_sales(spark, f"{feed}/order_header", f"{feed}/order_line", static, state, ckpt,
                                   every="1 second")
    try:
        for q in started:
            q.processAllAvailable()
    finally:
        for q in started:
            q.stop()
    want = model.fact_sales(_whole(spark, static, batches))
    assert_same(sales.fact_sales_table(spark, state), [tuple(r) for r in want.collect()])


def test_incremental_monthly_sales_under_a_non_utc_session_zone(spark, tmp_path):
    import datetime as dt
    from pyspark.sql import functions as F
    from salesmart.plans import trends

    static = _static(spark)
    whole = _whole(spark, static, _feed_batches())
    header, lines = whole.order_header, whole.order_line
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        state = str(tmp_path / "monthly")
        for cut in (dt.datetime(2021, 3, 10), dt.datetime(2021, 3, 10), None):
            if cut is None:
                h, ln = header, lines
            else:
                h = header.where(F.col("modified_date") < F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"))
                ln = lines.where(F.col("modified_date") < F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"))
            got = sales.refresh_monthly_sales(spark, h, ln, state)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same(got, [tuple(r) for r in trends.monthly_sales(whole).collect()])


class _Stopped(Exception):
    """Stands for a crash of the job."""


def _stop_before(monkeypatch, mark):
    """Let the next run fail once it has written its rows, just before it stores `mark`."""
    record = Progress.record

    def failing(self, batch, name, value):
        if name.startswith(mark):
            raise _Stopped(name)
        record(self, batch, name, value)

    monkeypatch.setattr(Progress, "record", failing)


def test_monthly_refresh_is_right_after_a_run_that_failed_before_its_mark(spark, tmp_path, monkeypatch):
    static, batches, state = _static(spark), _feed_batches(), str(tmp_path / "state")

    def refresh(upto):
        src = _whole(spark, static, batches[:upto])
        return sales.refresh_monthly_sales(spark, src.order_header, src.order_line, state)

    refresh(1)
    _stop_before(monkeypatch, "hwm_")
    with pytest.raises(_Stopped):
        refresh(2)
    monkeypatch.undo()
    assert_same(refresh(4), [tuple(r) for r in trends.monthly_sales(_whole(spark, static, batches)).collect()])


@pytest.mark.parametrize("job", ["fact", "channels", "days"])
def test_streams_are_right_after_a_batch_that_failed_before_its_mark(spark, tmp_path, monkeypatch, job):
    static, batches = _static(spark), _feed_batches()
    feed, state, marks = str(tmp_path / "feed"), str(tmp_path / "state"), str(tmp_path / "marks")

    def publish(i):
        for table, rows in batches[i].items():
            if rows:
                _publish(spark, feed, table, rows, f"b{i}")

    def run():
        folders = f"{feed}/order_header", f"{feed}/order_line"
        if job == "fact":
            sales.run_fact_sales(spark, *folders, static, state, marks)
        elif job == "channels":
            sales.run_channel_totals(spark, *folders, state, marks)
        else:
            sales.run_daily_sales(spark, *folders, state, marks, allowance_hours=24 * 365, flush=True)

    publish(0)
    run()
    publish(1)
    _stop_before(monkeypatch, "arrival_clock")
    with pytest.raises(Exception, match="arrival_clock"):
        run()
    monkeypatch.undo()
    publish(2)
    publish(3)
    run()
    whole = _whole(spark, static, batches)
    if job == "fact":
        assert_same(sales.fact_sales_table(spark, state), [tuple(r) for r in model.fact_sales(whole).collect()])
    elif job == "channels":
        assert_same(sales.channel_totals_table(spark, state), [tuple(r) for r in analyses.sales_by_channel(whole).collect()])
    else:
        days = sales.daily_sales_table(spark, state).collect()
        months = trends.monthly_sales(whole).collect()
        assert sum(d.orders for d in days) == sum(m.orders for m in months)
        assert sum(d.sales for d in days) == sum(m.sales for m in months)


def test_a_batch_adds_few_files_to_a_log_however_many_tasks_bring_it(spark, tmp_path):
    """Orders of 20 id ranges come in 16 tasks, each with orders of every range."""
    rows = spark.range(0, 400, 1, 16).selectExpr(f"id % 20 * {ORDER_ID_RANGE} + id AS order_id", "'x' AS note")
    log = ChangeLog(spark, str(tmp_path / "log"), rows.schema)
    log.append(rows, 0)
    written = spark.read.parquet(log.path)
    assert written.count() == 400 and len(written.inputFiles()) <= 20 + 8


def test_a_large_table_is_read_by_more_tasks_than_the_session_has_partitions(spark, tmp_path, monkeypatch):
    from salesmart.operators import orders

    table = VersionedTable(spark, str(tmp_path / "table"), ["k"])
    for batch in (0, 1):
        table.append(spark.range(1000 - batch * 500).selectExpr("id AS k", f"{batch} AS v", "false AS _deleted"), batch)
    monkeypatch.setattr(orders, "TASK_BYTES", orders.estimated_bytes(spark.read.parquet(table.path)) // 20)
    current = table.current()
    assert current.rdd.getNumPartitions() >= 20
    assert sorted(map(tuple, current.collect())) == [(k, int(k < 500)) for k in range(1000)]


def test_orders_without_lines_add_nothing_to_the_channel_totals(spark, tmp_path):
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    _publish(spark, feed, "order_header", [fx.order(1, "2021-03-01", 1), fx.order(2, "2021-03-01", 1)], "b0")
    _publish(spark, feed, "order_line", [fx.line(10, 1, 1, 2, 50, 100)], "b0")
    sales.run_channel_totals(spark, f"{feed}/order_header", f"{feed}/order_line", state, str(tmp_path / "marks"))
    stored = spark.read.parquet(sales.SalesState(spark, state).output("order_channel", ["order_id"]).path)
    assert [(r.order_id, r.units) for r in stored.collect()] == [(1, 2)]


def test_the_days_of_a_batch_are_computed_once(spark, tmp_path):
    log = str(tmp_path / "log")
    spark.sql("SELECT explode(array(date'2021-03-01', date'2021-03-02', date'2021-03-01', null)) AS day").write.parquet(log)
    days = sales._listed(spark.read.parquet(log))
    assert days.inputFiles() == [] and sorted(r.day.isoformat() for r in days.collect()) == ["2021-03-01", "2021-03-02"]
    assert sales._listed(spark.read.parquet(log).limit(0)).count() == 0

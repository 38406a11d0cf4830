"""Running the daily job for several dates, in order.

Each day's run publishes its order file, and the next run reads the published lines as
history, as in daily operation: it suppresses what the days before it suggested. What doesn't
depend on published lines is prepared for several days at once. Lines
that the history feed has for the same order dates don't count, since these runs replace
them.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_advisor.config import RuleSet, RunConfig
from order_advisor.plans.daily import DailyRun
from order_advisor.sources import writers
from order_advisor.sources.feeds import Feeds
from order_advisor.sources.readers import as_batch, batches_between, order_file_name


#: Days whose sales are prepared together. One day's last tasks leave cores free for another.
DAYS_AT_ONCE = 3


def replay_days(spark: SparkSession, data_dir: str, dates: list[dt.date], rule_set: RuleSet) -> DataFrame:
    """Backfill: the order lines of past ``dates``.

    Each day reads the same sales snapshot, limited to the sales known on that day
    (``RunConfig.snapshot_date``).
    """
    feeds = Feeds(spark, data_dir)
    snapshot = feeds.run_date()
    return _run_in_order([(feeds, RunConfig(run_date=day, snapshot_date=snapshot)) for day in sorted(dates)], rule_set, "replay")


def order_days(spark: SparkSession, data_dir: str, days: int, rule_set: RuleSet) -> DataFrame:
    """The order lines of the run date and the days after it, ``days`` in all.

    Each day reads the snapshot of the run date and the sales delivered since.
    """
    feeds = Feeds(spark, data_dir)
    first = feeds.run_date()
    snapshot = batches_between(feeds["sales_feed"], first, first)
    runs = []
    for day in (first + dt.timedelta(days=n) for n in range(days)):
        since = batches_between(feeds["sales_updates"], first + dt.timedelta(days=1), day)
        sales = snapshot if day == first else as_batch(snapshot.unionByName(since), day)
        runs.append((feeds.with_table("sales_feed", sales), RunConfig(run_date=day)))
    return _run_in_order(runs, rule_set, "order_days")


def _run_in_order(runs: list[tuple[Feeds, RunConfig]], rule_set: RuleSet, label: str) -> DataFrame:
    feeds = runs[0][0]
    out = f"{writers.run_folder(feeds.spark, feeds.root)}/{label}"
    replaced = [order_file_name(config.order_date) for _, config in runs]
    given = feeds["order_history"].where(~F.col("source_file").isin(replaced))
    prepared = [DailyRun(day_feeds, config, rule_set) for day_feeds, config in runs]
    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        list(pool.map(lambda run: run.prepare(f"{out}/{run.config.run_date.isoformat()}"), prepared))
    history, results, done = given, [], []
    for run in prepared:
        config, day = run.config, run.config.run_date.isoformat()
        run.use_history(history)
        results.append(writers.stage_table(run.order_lines, f"{out}/lines/{day}"))
        done.append(config.order_date)
        published = writers.publish_order_file(results[-1], f"{out}/orders", config.order_date)
        history = given.unionByName(writers.as_history(published.where(F.col("Fecha").isin(done))))
    return reduce(DataFrame.unionByName, results)

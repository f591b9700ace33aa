"""Jobs that write several results from one dataset root.

A run writes every result under ``<output>/run-<id>/<report>`` and, only
after all of them succeeded, a ``_manifest`` table listing each report with
its row count. A run without a manifest is incomplete and is never read as
done; a rerun after a stop takes a new run id and writes a complete new
set. ``sinks.latest_complete_run`` finds the newest complete run.

Row counts come from ``DataFrame.observe`` during each write. Reports are
submitted from a few driver threads so that small reports share the
cluster with large ones; any failure fails the run, and reports not yet
started are cancelled.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from clickstream import schemas
from clickstream.plans import loading, reports
from clickstream.sources import delimited, storage, tables
from clickstream.sources.sinks import encode_lines, write_manifest, write_table

RESULT_SCHEMA = "report string, row_count bigint"


class DatasetTables:
    """Lazily loaded tables of one dataset root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @property
    def views(self) -> DataFrame:
        return tables.page_views(self.spark, self.root)

    @property
    def views_sorted(self) -> DataFrame:
        return tables.page_views_sorted(self.spark, self.root)

    def users_of(self, name: str) -> DataFrame:
        return tables.users(self.spark, self.root, name)

    @property
    def wide_names(self) -> DataFrame:
        return tables.widerow_names(self.spark, self.root)

    @property
    def wide(self) -> DataFrame:
        return tables.wide_page_views(self.spark, self.root)


class TextTables(DatasetTables):
    """Tables kept as folders of headerless U+0001-delimited lines, ``<root>/<name>``.

    Page views come from ``checked``, a written load of the raw log, whose
    rejected lines are set aside there.
    """

    def __init__(self, spark: SparkSession, root: str, checked: str):
        super().__init__(spark, root.rstrip("/"))
        self.checked = checked

    def fields(self, name: str, columns: list[str]) -> DataFrame:
        return delimited.scan_delimited(delimited.scan_text(self.spark, f"{self.root}/{name}"), columns)

    @property
    def views(self) -> DataFrame:
        return loading.read_loaded(self.spark, self.checked, decoded=False)

    @property
    def views_sorted(self) -> DataFrame:
        return self.fields(schemas.PAGE_VIEWS_SORTED, schemas.PAGE_VIEW_COLUMNS)

    def users_of(self, name: str) -> DataFrame:
        return self.fields(name, schemas.USER_COLUMNS)

    @property
    def wide_names(self) -> DataFrame:
        return delimited.load_first_column(delimited.scan_text(self.spark, f"{self.root}/{schemas.WIDEROW}"))

    @property
    def wide(self) -> DataFrame:
        return delimited.load_wide_page_views(self.fields(schemas.WIDEGROUPBYDATA, schemas.WIDE_COLUMNS))


def workload_reports(t: DatasetTables, split: DataFrame,
                     rollup: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The nineteen workload reports, by report name, as deferred plans.

    ``split`` is ``reports.split_aggregates`` of the page views without a
    user or a term, and ``rollup`` is ``reports.user_rollup`` of all; the
    reports built on them share their scan and shuffle.
    """
    users = t.users_of(schemas.USERS)
    return {
        "q01_links_per_user": lambda: reports.from_user_rollup(rollup, "links_per_user"),
        "q02_power_user_views": lambda: reports.power_user_views(t.views, t.users_of(schemas.POWER_USERS)),
        "q03_revenue_per_user": lambda: reports.from_user_rollup(rollup, "revenue_per_user", users),
        "q04_actions_per_user": lambda: reports.from_user_rollup(rollup, "actions_per_user"),
        "q05_unregistered_users": lambda: reports.from_user_rollup(rollup, "unregistered_users", users),
        "q06_time_per_visit": lambda: reports.time_per_visit(t.views),
        "q07_daypart_counts": lambda: reports.from_user_rollup(rollup, "daypart_counts"),
        "q08_global_totals": lambda: reports.from_user_rollup(rollup, "global_totals"),
        "q09_views_by_term": lambda: reports.views_by_term(t.views),
        "q10_views_by_term_revenue": lambda: reports.views_by_term_revenue(t.views),
        "q11_all_user_names": lambda: reports.from_user_rollup(rollup, "all_user_names",
                                                               wide_names=t.wide_names),
        "q12a_highest_value_page_per_user": lambda: reports.from_user_rollup(
            rollup, "highest_value_page_per_user"),
        "q12b_total_timespent_per_term": lambda: reports.split_report(split, reports.SPLIT_BY_TERM),
        "q12c_queries_per_action": lambda: reports.split_report(split, reports.SPLIT_BY_ACTION),
        "q13_views_with_phone": lambda: reports.views_with_phone(
            t.views, t.users_of(schemas.POWER_USERS_SAMPLES)),
        "q14_sorted_user_views": lambda: reports.sorted_user_views(
            t.views_sorted, t.users_of(schemas.USERS_SORTED)),
        "q15_distinct_stats": lambda: reports.distinct_stats(t.views_sorted),
        "q16_ordered_revenue": lambda: reports.ordered_revenue(t.views_sorted),
        "q17_wide_key_totals": lambda: reports.wide_key_totals(t.wide),
    }


def write_results(spark: SparkSession, output: str, results: dict[str, Callable[[], DataFrame]],
                  fmt: str = "parquet", parallelism: int = 4,
                  written: dict[str, tuple[int, str]] | None = None) -> DataFrame:
    """Write each deferred result under a new run folder, then its manifest.

    ``written`` adds results that already lie elsewhere, by name with row
    count and path. Returns one row per result: ``report`` and ``row_count``.
    """
    run = storage.run_id()
    folder = f"{output.rstrip('/')}/run-{run}"

    def write_one(name: str) -> tuple[str, tuple[int, str]]:
        df = results[name]()
        path = f"{folder}/{name}"
        if fmt == "text":
            n = write_table(encode_lines(df), path, fmt="text")
        else:
            n = write_table(df, path, fmt=fmt)
        return name, (n, path)

    done: dict[str, tuple[int, str]] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(write_one, name) for name in results]
        try:
            for future in as_completed(futures):
                name, count = future.result()
                done[name] = count
        except BaseException:
            for future in futures:
                future.cancel()
            raise
    counts = (written or {}) | {name: done[name] for name in results}
    write_manifest(spark, folder, run, counts)
    return spark.createDataFrame([(name, n) for name, (n, _) in counts.items()], RESULT_SCHEMA)


def run_reports(spark: SparkSession, root: str, output: str | None = None,
                fmt: str = "parquet", parallelism: int = 4) -> DataFrame:
    """Run the nineteen workload reports over ``root`` and write them all under ``output``."""
    return report_on(DatasetTables(spark, root), output or storage.new_folder(spark, "reports"), fmt, parallelism)


def run_reports_on_text(spark: SparkSession, root: str, output: str | None = None,
                        fmt: str = "parquet", parallelism: int = 4) -> DataFrame:
    """``run_reports`` over folders of delimited text, with the raw page-view log in ``page_views``.

    The log is checked once; its lines land under ``<output>/page-view-lines``,
    the rejected ones with the reason, and the reports run on the accepted ones.
    """
    target = (output or storage.new_folder(spark, "reports")).rstrip("/")
    checked = f"{target}/page-view-lines/{storage.run_id()}"
    log = delimited.scan_text(spark, f"{root.rstrip('/')}/{schemas.PAGE_VIEWS}")
    loading.write_view_line_outcomes(log, checked, decoded=False)
    return report_on(TextTables(spark, root, checked), target, fmt, parallelism)


def report_on(t: DatasetTables, output: str, fmt: str = "parquet", parallelism: int = 4) -> DataFrame:
    """Write the nineteen workload reports of the tables ``t`` under ``output``.

    Two of the split reports share one aggregation and eight other reports a
    per-user rollup (``reports.user_rollup``); both are persisted, computed
    once before the reports start, and released at the end. ``fmt`` is
    ``parquet`` (default, lossless) or ``text`` (the log's delimited format,
    nested values encoded; NULL is written blank).
    """
    split = reports.split_aggregates(t.views.where(~reports.known_user_with_term())).persist(StorageLevel.MEMORY_AND_DISK)
    rollup = reports.user_rollup(t.views).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=2) as pool:
            list(pool.map(lambda df: df.count(), [split, rollup]))
        return write_results(t.spark, output, workload_reports(t, split, rollup), fmt, parallelism)
    finally:
        split.unpersist()
        rollup.unpersist()


def run_reports_text(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """``run_reports`` writing every result as delimited text lines."""
    return run_reports(spark, root, output, fmt="text")


def split_reports(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the three split reports of the page views from one scan and one shuffle."""
    target = output or storage.new_folder(spark, "split-reports")
    split = reports.split_aggregates(tables.page_views(spark, root)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        results = {name: (lambda n=name: reports.split_report(split, n))
                    for name in (reports.SPLIT_BY_USER, reports.SPLIT_BY_TERM, reports.SPLIT_BY_ACTION)}
        return write_results(spark, target, results, parallelism=3)
    finally:
        split.unpersist()

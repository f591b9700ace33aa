"""Keep stored reports up to date as logs arrive and stored page views are corrected.

A store holds complete sets of the workload reports. Its newest manifest
names, for each report, where it lies, and also the page views behind the
reports and their partial totals. A refresh writes beside the old set and
adds its manifest last, so readers find the old or the new set and never a
mixture, and a refresh that was stopped leaves nothing that the next one
would count.

Partial totals are merged, not computed again: new views are totalled by
themselves and added. Only groups that lost a view are totalled afresh,
since a highest value cannot be taken back. Reports with a row per view are
written anew, and reports that don't read page views keep their files.
Run one refresh of a store at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream import schemas
from clickstream.plans import loading, reports, runs
from clickstream.sources import storage, tables
from clickstream.sources.sinks import latest_complete_run, read_manifests, write_table

RESULT_SCHEMA = "report string, rows_before bigint, row_count bigint"

#: Partial totals of page views: how to take them, and the keys of their groups.
TOTALS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "user_actions": (reports.user_actions, ["user_name", "action"]),
    "split_totals": (lambda views: reports.split_aggregates(views.where(~reports.known_user_with_term())), ["branch", "key"]),
    "q06_time_per_visit": (reports.time_per_visit, ["user_name", "query_term", "ip_addr", "day_second"]),
}
#: Reports that read other tables only.
UNAFFECTED = ("q14_sorted_user_views", "q15_distinct_stats", "q16_ordered_revenue", "q17_wide_key_totals")


@dataclass(frozen=True)
class Correction:
    """Gives columns of the page views that are ``wrong`` new ``values``; both are SQL expressions."""

    wrong: str = "false"
    values: dict[str, str] = field(default_factory=dict)

    def apply(self, views: DataFrame) -> DataFrame:
        wrong = F.coalesce(F.expr(self.wrong), F.lit(False))
        fixed = {name: F.when(wrong, F.expr(value)).otherwise(F.col(name)) for name, value in self.values.items()}
        return views.select(*[fixed.get(c, F.col(c)).alias(c) for c in schemas.PAGE_VIEW_COLUMNS])


class StoredTables(runs.DatasetTables):
    """The tables of ``root`` with page views kept at ``path``."""

    def __init__(self, spark: SparkSession, root: str, path: str):
        super().__init__(spark, root)
        self.path = path

    @property
    def views(self) -> DataFrame:
        return tables.blank_text_columns(self.spark.read.parquet(self.path), schemas.PAGE_VIEW_COLUMNS)


def merged_totals(stored: DataFrame, measure: Callable[[DataFrame], DataFrame], keys: list[str],
                  added: DataFrame, removed: DataFrame, views: DataFrame) -> DataFrame:
    """The totals ``measure(views)``, from those ``stored`` before views were ``added`` and ``removed``."""
    lost = measure(removed).select(*keys)
    parts = stored.unionByName(measure(added)).join(lost, keys, "left_anti")
    sums = [(F.max(c) if "max_" in c else F.sum(c)).alias(c) for c in stored.columns if c not in keys]
    return parts.groupBy(*keys).agg(*sums).unionByName(measure(views).join(lost, keys, "left_semi"))


def publish(t: StoredTables, store: str, totals: dict[str, DataFrame], written: dict[str, tuple[int, str]]) -> None:
    """Write ``totals`` and all reports not yet ``written``, then the manifest of the new set."""
    folder = f"{store}/totals/{storage.run_id()}"
    written = dict(written)
    for name, rows in totals.items():
        written[name] = (write_table(rows, f"{folder}/{name}"), f"{folder}/{name}")
    split, actions = (t.spark.read.parquet(written[name][1]) for name in ("split_totals", "user_actions"))
    results = runs.workload_reports(t, split, reports.user_totals(actions))
    runs.write_results(t.spark, store, {name: plan for name, plan in results.items() if name not in written}, written=written)


def store_reports(spark: SparkSession, root: str, store: str) -> None:
    """Start a store with the reports of the tables in ``root``, whose page views stay where they are."""
    path = tables.table_path(root, schemas.PAGE_VIEWS)
    t = StoredTables(spark, root, path)
    publish(t, store, {name: measure(t.views) for name, (measure, _) in TOTALS.items()}, {schemas.PAGE_VIEWS: (t.views.count(), path)})


def refresh_reports(spark: SparkSession, root: str, store: str, batch: str, lines: DataFrame,
                    correction: Correction = Correction()) -> DataFrame:
    """Add the raw log ``lines`` to the page views of ``store``, correct them all, and update every report.

    ``batch`` names the delivery: one that the store already holds is not
    counted again. Rejected lines and their reasons stay readable with
    ``rejected_lines``. Returns ``report, rows_before, row_count``.
    """
    held = {r.report: (r.row_count, r.path) for r in latest_complete_run(spark, store).collect()}
    if f"lines/{batch}" not in held:
        run = storage.run_id()
        checked, path = f"{store}/page-view-lines/{run}", f"{store}/page-views/{run}"
        count = loading.write_view_line_outcomes(lines, checked, decoded=False)
        before, new = StoredTables(spark, root, held[schemas.PAGE_VIEWS][1]), loading.read_loaded(spark, checked, decoded=False)
        removed = before.views.where(correction.wrong)
        added = correction.apply(removed.unionByName(new))
        after = StoredTables(spark, root, path)
        views = write_table(correction.apply(before.views.unionByName(new)), path)
        totals = {name: merged_totals(spark.read.parquet(held[name][1]), measure, keys, added, removed, after.views)
                  for name, (measure, keys) in TOTALS.items()}
        kept = {name: place for name, place in held.items() if name in UNAFFECTED or name.startswith("lines/")}
        publish(after, store, totals, kept | {schemas.PAGE_VIEWS: (views, path), f"lines/{batch}": (count, checked)})
    return changed_counts(spark, store, batch)


def changed_counts(spark: SparkSession, store: str, batch: str) -> DataFrame:
    """Rows of each report before and after ``batch`` came in."""
    manifests = read_manifests(spark, store)
    after = manifests.where(F.col("report") == f"lines/{batch}").agg(F.min("run")).scalar()
    before = manifests.where(F.col("run") < after).agg(F.max("run")).scalar()
    of = lambda run, name: manifests.where(F.col("run") == run).select("report", F.col("row_count").alias(name))
    rows = of(before, "rows_before").join(of(after, "row_count"), "report")
    return rows.where(F.col("report").rlike("^q[0-9]")).to(spark.createDataFrame([], RESULT_SCHEMA).schema)


def rejected_lines(spark: SparkSession, store: str, batch: str) -> DataFrame:
    """The lines of ``batch`` that were set aside, as ``value, reason``."""
    path = latest_complete_run(spark, store).where(F.col("report") == f"lines/{batch}").first().path
    return loading.read_quarantined(spark, path)


def refresh_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the reports of ``root``, then bring in its raw log and write action ``01`` as ``1``."""
    store = storage.new_folder(spark, "report-store")
    store_reports(spark, root, store)
    correction = Correction("action = '01'", {"action": "'1'"})
    return refresh_reports(spark, root, store, "page-view-log", tables.view_lines(spark, root), correction)

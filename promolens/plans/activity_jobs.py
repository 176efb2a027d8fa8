"""Jobs over the offer activity table (raw export rows stored as Parquet).

Each job reads `<data_dir>/offer_activity.parquet` with its declared text
schema and returns a lazy DataFrame.  Jobs that take a period default to the
whole data span (earliest to latest valid date), the default reporting period
of the dashboard this library replaces; its previous window is then empty.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from promolens import config
from promolens.functions.cleaning import clean_attribute
from promolens.operators import display as display_ops
from promolens.operators import facts as facts_ops
from promolens.operators import insights as insight_ops
from promolens.operators import kpis as kpi_ops
from promolens.operators import periods as period_ops
from promolens.operators import quality as quality_ops
from promolens.operators import selection as selection_ops
from promolens.operators import series as series_ops
from promolens.operators import summary as summary_ops
from promolens.operators import trend as trend_ops
from promolens.operators.periods import Period
from promolens.session import materialize, new_output_folder
from promolens.sinks.csv_report import write_report_csv
from promolens.sinks.tables import store, write_fact_table
from promolens.sources.activity import activity_rows, canonical_rows, read_offer_activity


def resolve_period(rows: DataFrame, start=None, end=None) -> Period:
    """The given period, or the whole valid-date span of `rows` when not given.

    Only the two bounds reach the driver.  With no valid date at all there is
    nothing to compare, which is an error.
    """
    if start is not None and end is not None:
        return Period(start, end)
    bounds = facts_ops.date_bounds(rows).first()
    lo, hi = bounds["min_date"], bounds["max_date"]
    if lo is None:
        raise ValueError("the input has no valid activity date, so no default period exists")
    return Period(start if start is not None else lo, end if end is not None else hi)


def period_and_rollup(rows: DataFrame, start=None, end=None, extra_keys=()):
    """The daily rollup of `rows` and the reporting period.

    When the period has to be derived from the data, the rollup is
    checkpointed first and the bounds are read from it, so the raw input is
    scanned and parsed once rather than once for the bounds and again for the
    report.
    """
    rollup = facts_ops.daily_rollup(rows, extra_keys=extra_keys)
    if start is None or end is None:
        rollup = materialize(rollup)
    return resolve_period(rollup, start, end), rollup


def ingest_activity_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Daily fact table (one row per offer and day, first attributes attached).

    Rows whose date is invalid are dropped; see `invalid_date_quarantine` for
    them.  The table is written to `output`, by default a new folder under the
    checkpoint folder, and the stored table is returned.
    """
    return write_fact_table(_daily_facts(spark, data_dir), output or new_output_folder(spark, "daily-facts"))


def _daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts_ops.daily_facts(facts_ops.daily_rollup(activity_rows(spark, data_dir)))


def offer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer with its first non-empty name and provider (invalid dates included)."""
    return facts_ops.offer_catalog(activity_rows(spark, data_dir))


def first_offer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer: first non-null name, provider and categories over valid-date rows."""
    return facts_ops.first_attributes(facts_ops.daily_rollup(activity_rows(spark, data_dir)))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: earliest and latest valid activity date."""
    return facts_ops.date_bounds(activity_rows(spark, data_dir))


def offer_period_summary(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per-offer comparison of [start, end] with the equally long period before it."""
    period, rollup = period_and_rollup(activity_rows(spark, data_dir), start, end)
    return summary_ops.offer_period_summary(rollup, period)


def kpi_summary(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Five headline rows: each metric and conversion, current against previous."""
    period, rollup = period_and_rollup(activity_rows(spark, data_dir), start, end)
    return kpi_ops.kpi_summary(facts_ops.daily_metrics(rollup), period)


def period_split_facts(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Daily facts of both windows tagged 'current' or 'previous'."""
    period, rollup = period_and_rollup(activity_rows(spark, data_dir), start, end)
    return period_ops.split_periods(facts_ops.daily_metrics(rollup), period)


def offer_period_totals(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per offer and window with facts: metric sums and the number of daily facts."""
    return period_ops.period_totals(period_split_facts(spark, data_dir, start, end))


def active_offers(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Offers with a fact in either window, flagged by window."""
    return period_ops.active_offers(period_split_facts(spark, data_dir, start, end))


def _summary(spark: SparkSession, data_dir: str, start=None, end=None):
    period, rollup = period_and_rollup(activity_rows(spark, data_dir), start, end)
    return summary_ops.offer_period_summary(rollup, period), period


def growth_breadth(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """How many compared offers grew in views, leads and purchases (one row)."""
    return insight_ops.growth_breadth(_summary(spark, data_dir, start, end)[0])


def top_movers(spark: SparkSession, data_dir: str, start=None, end=None, n: int = config.DEFAULT_TOP_N) -> DataFrame:
    """Per metric, the top offers by absolute gain and by growth rate."""
    return insight_ops.top_movers(_summary(spark, data_dir, start, end)[0], n)


def insight_feed(spark: SparkSession, data_dir: str, start=None, end=None, n: int = config.DEFAULT_TOP_N) -> DataFrame:
    """The ordered insight cards as display rows.

    The summary (one row per offer) feeds both the mover cards and the
    breadth card, so it is checkpointed once instead of computed twice.
    """
    return insight_ops.insight_feed(materialize(_summary(spark, data_dir, start, end)[0]), n)


def offer_labels(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Display label of every compared offer."""
    return insight_ops.offer_labels(_summary(spark, data_dir, start, end)[0])


def summary_display(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The period summary as formatted text, in report order."""
    return display_ops.summary_display(_summary(spark, data_dir, start, end)[0])


def kpi_display(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Text of the headline tiles."""
    return display_ops.kpi_display(kpi_summary(spark, data_dir, start, end))


def export_summary_csv(spark: SparkSession, data_dir: str, start=None, end=None, output: str | None = None) -> DataFrame:
    """Write the unformatted summary as a CSV report and return its rows.

    Without `output` the report goes to a new folder under the session's
    checkpoint folder.
    """
    summary = materialize(_summary(spark, data_dir, start, end)[0])
    target = output or new_output_folder(spark, "summary-csv")
    write_report_csv(summary, target)
    return summary


def daily_leads_trend(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Current-period leads per day with data, numbered from the first such day."""
    return daily_metric_trend(spark, data_dir, start, end, metric="leads", window="current", value_name="leads")


def daily_metric_trend(
    spark: SparkSession, data_dir: str, start=None, end=None, metric: str = "leads", window: str = "current",
    value_name: str = "value",
) -> DataFrame:
    """Daily series of one metric for the current or the previous window."""
    if metric not in config.REPORT_METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    period, rollup = period_and_rollup(activity_rows(spark, data_dir), start, end)
    if window == "current":
        in_window, label = period.in_current(), config.CURRENT_PERIOD_LABEL
    elif window == "previous":
        in_window, label = period.in_previous(), config.PREVIOUS_PERIOD_LABEL
    else:
        raise ValueError(f"window must be 'current' or 'previous', not {window!r}")
    return trend_ops.daily_trend(facts_ops.daily_metrics(rollup), in_window, metric, label, value_name)


def catalog_listing(spark: SparkSession, data_dir: str, limit: int = config.CATALOG_LISTING_ROWS) -> DataFrame:
    """The first offers of the catalog by display name then key, numbered."""
    return selection_ops.catalog_listing(offer_catalog(spark, data_dir), limit)


def offer_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (offer_id, offer_name) pair over all rows."""
    return selection_ops.offer_name_pairs(activity_rows(spark, data_dir))


def facts_preview(spark: SparkSession, data_dir: str, limit: int = config.PREVIEW_ROWS) -> DataFrame:
    """The earliest daily facts with attributes, numbered."""
    return selection_ops.facts_preview(_daily_facts(spark, data_dir), limit)


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned key and attribute text of every raw row."""
    return quality_ops.clean_text_columns(read_offer_activity(spark, data_dir))


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and parsed activity date of every raw row."""
    return quality_ops.parse_date_columns(read_offer_activity(spark, data_dir))


def coerce_metric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric cells of every raw row as exact decimals."""
    return quality_ops.coerce_metric_columns(read_offer_activity(spark, data_dir))


def invalid_date_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rows dropped from daily facts for an invalid date, stored apart from the facts at `output`."""
    quarantined = quality_ops.invalid_date_rows(read_offer_activity(spark, data_dir))
    return store(quarantined, output or new_output_folder(spark, "invalid-dates"))


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file, counts of the dirty cells cleaning repairs or drops."""
    return quality_ops.export_quality_report(read_offer_activity(spark, data_dir))


def repeated_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines present in more than one row."""
    return quality_ops.repeated_delivery_lines(read_offer_activity(spark, data_dir))


def _daily_and_bounds(spark: SparkSession, data_dir: str):
    """Daily facts with their first and last day; without a valid date, any day does for an empty series."""
    daily = materialize(facts_ops.daily_metrics(facts_ops.daily_rollup(activity_rows(spark, data_dir))))
    bounds = facts_ops.date_bounds(daily).first()
    return daily, bounds["min_date"], bounds["max_date"]


def weekly_offer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week comparison of every offer for every Monday-started week."""
    daily, lo, hi = _daily_and_bounds(spark, data_dir)
    return series_ops.weekly_offer_changes(daily, lo, hi)


def monthly_kpi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI rows per calendar month against the equally long stretch before it."""
    daily, lo, hi = _daily_and_bounds(spark, data_dir)
    return series_ops.monthly_kpi_series(spark, daily, lo, hi)


def approx_daily_active_offers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Estimated number of distinct active offers per day, within about 1 percent.

    The daily sketches behind the numbers are stored at `output`; later exports' sketches can be
    merged into them, and those of several days into one number, without reading exports again.
    """
    sketches = series_ops.daily_offer_sketches(activity_rows(spark, data_dir))
    return series_ops.offers_in_sketches(store(sketches, output or new_output_folder(spark, "offer-sketches")))


def load_named_facts(rows: DataFrame, output: str) -> DataFrame:
    """Store daily facts with catalog names, partitioned by day, for `report_stored_facts`."""
    return write_fact_table(facts_ops.named_daily_facts(facts_ops.daily_rollup(rows)), output)


def report_stored_facts(facts: DataFrame, start, end, output: str, n: int = config.DEFAULT_TOP_N) -> DataFrame:
    """Every report of one period from stored facts alone; returns the per-offer summary.

    Below `output`: `summary`, `kpis`, `insight_feed` and `daily_leads_trend` as Parquet, and the
    summary as `summary_csv`.  Only the days of the period and of the one before it are read.
    """
    period = Period(start, end)
    summary = store(summary_ops.stored_period_summary(facts, period), f"{output}/summary")
    trend = trend_ops.daily_trend(facts, period.in_current(), "leads", config.CURRENT_PERIOD_LABEL, "leads")
    for name, report in (
        ("kpis", kpi_ops.kpi_summary(facts, period)), ("insight_feed", insight_ops.insight_feed(summary, n)), ("daily_leads_trend", trend),
    ):
        store(report, f"{output}/{name}")
    # Reading a stored table loses the report's order.
    write_report_csv(summary_ops.sort_summary(summary), f"{output}/summary_csv")
    return summary


def stored_facts_report(
    spark: SparkSession, data_dir: str, start=config.SAMPLE_PERIOD[0], end=config.SAMPLE_PERIOD[1], output: str | None = None
) -> DataFrame:
    """Load the export once into stored facts, then build a period's reports from those facts.

    Facts go to `facts` below `output` and serve any further period through `report_stored_facts`.
    """
    Period(start, end)
    target = output or new_output_folder(spark, "stored-facts")
    facts = load_named_facts(activity_rows(spark, data_dir), f"{target}/facts")
    return report_stored_facts(facts, start, end, f"{target}/reports")


def select_offers(
    spark: SparkSession, data_dir: str, offer_ids: Iterable[str] = config.SAMPLE_OFFERS, start=config.SAMPLE_PERIOD[0],
    end=config.SAMPLE_PERIOD[1], output: str | None = None,
) -> DataFrame:
    """Period comparison of the listed offers only; their daily facts, on all dates, are stored at `output`."""
    period = Period(start, end)
    rows = selection_ops.select_offers(activity_rows(spark, data_dir), offer_ids)
    facts = load_named_facts(rows, output or new_output_folder(spark, "selected-facts"))
    return summary_ops.stored_period_summary(facts, period)


def provider_period_summary(
    spark: SparkSession, data_dir: str, start=config.SAMPLE_PERIOD[0], end=config.SAMPLE_PERIOD[1]
) -> DataFrame:
    """Period comparison per provider over all its offers."""
    period = Period(start, end)
    rows = canonical_rows(read_offer_activity(spark, data_dir), keep=["provider_id"])
    return summary_ops.provider_period_summary(rows.withColumn("provider_id", clean_attribute("provider_id")), period)


def offer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name an offer carried, with where it first and last appeared, to audit renamed offers."""
    return selection_ops.offer_name_history(activity_rows(spark, data_dir))

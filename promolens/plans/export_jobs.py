"""Jobs over delivered CSV export files (the `export_lines` table).

Files are parsed once into records and cells (see `promolens.sources.exports`);
the cleaned rows then feed the same fact, catalog and comparison operators as
the activity table.  Periods default to the whole valid-date span of the
profilable files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens import config
from promolens.config import ACTIVITY_DATE, CANONICAL_ORDER, OFFER_ID
from promolens.functions.cleaning import clean_attribute, clean_key
from promolens.functions.dates import with_parsed_date
from promolens.operators import facts as facts_ops
from promolens.operators import kpis as kpi_ops
from promolens.operators import summary as summary_ops
from promolens.operators import trend as trend_ops
from promolens.plans.activity_jobs import resolve_period
from promolens.session import materialize, new_output_folder, table_path
from promolens.sinks.tables import store, write_fact_table
from promolens.sources import exports as ex
from promolens.sources.csv_files import csv_file_lines

SCAN_COLUMNS = ("file_name", "record_no", *CANONICAL_ORDER)
PREAMBLE_SCAN_COLUMNS = ("file_name", "record_no", OFFER_ID, ACTIVITY_DATE, "views", "leads", "offer_name", "provider_name")


def _parsed(spark: SparkSession, data_dir: str, loading: bool = True):
    return parse_lines(ex.read_export_lines(spark, data_dir), loading)


def parse_lines(lines: DataFrame, loading: bool = True):
    """Layouts and record cells of an export-lines DataFrame (stored or read from CSV files)."""
    files = ex.export_layouts(lines, loading)
    return lines, files, ex.record_cells(ex.records(lines, files), files)


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Daily facts with first attributes from an export-lines DataFrame."""
    rows = ex.canonical_export_rows(parse_lines(lines)[2]).where(F.col("loadable")).drop("loadable")
    return facts_ops.daily_facts(facts_ops.daily_rollup(rows))


def export_rows(spark: SparkSession, data_dir: str, loading: bool = True) -> DataFrame:
    """Cleaned canonical rows of every profilable file, with `loadable`."""
    return ex.canonical_export_rows(_parsed(spark, data_dir, loading)[2])


def report_rows(lines: DataFrame) -> DataFrame:
    """Cleaned rows for reports: `loadable` ones give facts, and all may name offers in the catalog.

    A file whose line 1 has a key and a date, but whose facts stand under the full header on
    line 4, is read both ways, as its profile and its facts are.
    """
    _, files, cells = parse_lines(lines)
    rows = ex.canonical_export_rows(cells)
    two_headers = files.where("loadable and layout <> profile_layout").select("file_name")
    if two_headers.isEmpty():
        return rows
    again = parse_lines(lines.join(two_headers, "file_name", "left_semi"), loading=False)[2]
    return rows.unionByName(ex.canonical_export_rows(again).withColumn("loadable", F.lit(False)))


def ingest_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None, unresolved_output: str | None = None
) -> DataFrame:
    """Daily facts with first attributes from every loadable export file.

    Facts are written to `output`, partitioned by day, and the stored table is
    returned.  Files that resolve no loadable layout contribute nothing; they are
    listed with the required columns they miss at `unresolved_output`.  Both default
    to new folders under the checkpoint folder.
    """
    return _store_facts(ex.read_export_lines(spark, data_dir), output, unresolved_output)


def ingest_csv_folder(
    spark: SparkSession, folder: str, output: str | None = None, unresolved_output: str | None = None
) -> DataFrame:
    """Daily facts from the CSV files in `folder` and its subfolders, stored like those of `ingest_export_files`.

    Every file counts by itself, whatever its name: first attributes follow the order of folders,
    then of files and records.  The lines are stored once in the checkpoint folder with their numbers, as
    parsing reads them more than once.
    """
    lines = store(csv_file_lines(spark, folder), new_output_folder(spark, "csv-lines"))
    return _store_facts(lines, output, unresolved_output)


def _store_facts(lines: DataFrame, output: str | None, unresolved_output: str | None) -> DataFrame:
    spark = lines.sparkSession
    _, files, cells = parse_lines(lines)
    rows = ex.canonical_export_rows(cells).where(F.col("loadable"))
    facts = facts_ops.daily_facts(facts_ops.daily_rollup(rows))
    unresolved = files.where(~F.col("loadable")).select("file_name", "layout", "missing_columns")
    store(unresolved, unresolved_output or new_output_folder(spark, "unresolved-files"))
    return write_fact_table(facts, output or new_output_folder(spark, "export-facts"))


def scan_standard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw canonical cells of every record of standard-layout loadable files."""
    cells = _parsed(spark, data_dir)[2]
    chosen = cells.where((F.col("layout") == ex.STANDARD) & F.col("loadable"))
    return chosen.select(
        "file_name", "record_no", *[ex.missing_to_null(F.col(f"raw_{c}")).alias(c) for c in CANONICAL_ORDER]
    )


def scan_preamble_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw key, date, views, leads, name and provider cells of loadable preamble files."""
    cells = _parsed(spark, data_dir)[2]
    chosen = cells.where((F.col("layout") == ex.PREAMBLE) & F.col("loadable"))
    return chosen.select(
        "file_name", "record_no", *[ex.missing_to_null(F.col(f"raw_{c}")).alias(c) for c in PREAMBLE_SCAN_COLUMNS[2:]]
    )


def conform_columns_strict(spark: SparkSession, data_dir: str, refused_output: str | None = None) -> DataFrame:
    """Records of every loadable file with the required columns renamed and all other columns kept.

    Files that lack a required column are refused: `refused_output` (by default a new folder
    under the checkpoint folder) gets one message for each, naming all columns it lacks.
    """
    lines = ex.read_export_lines(spark, data_dir)
    files = ex.export_layouts(lines)
    message = F.concat("file_name", F.lit(" lacks required columns: "), F.array_join("missing_columns", ", "))
    refused = files.where(~F.col("loadable")).select("file_name", message.alias("message"))
    store(refused, refused_output or new_output_folder(spark, "refused-files"))
    return ex.conform_columns(ex.records(lines, files.where("loadable")), files)


def union_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard-layout records of all loadable files aligned by canonical name, cleaned text."""
    cells = _parsed(spark, data_dir)[2]
    chosen = cells.where((F.col("layout") == ex.STANDARD) & F.col("loadable"))
    return chosen.select(
        "file_name", "record_no",
        clean_key(F.col(f"raw_{OFFER_ID}")).alias(OFFER_ID),
        *[clean_attribute(F.col(f"raw_{c}")).alias(c) for c in CANONICAL_ORDER[1:]],
    )


def scan_meta_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, name, parsed date and provider of every record of every profilable file.

    Provider is left null for preamble files.  Rows with invalid dates stay.
    """
    cells = _parsed(spark, data_dir, loading=False)[2]
    provider = F.when(F.col("layout") == ex.STANDARD, clean_attribute(F.col("raw_provider_name")))
    dated = with_parsed_date(cells, f"raw_{ACTIVITY_DATE}", "parsed_date")
    return dated.select(
        "file_name", "record_no",
        clean_key(F.col(f"raw_{OFFER_ID}")).alias(OFFER_ID),
        clean_attribute(F.col("raw_offer_name")).alias("offer_name"),
        F.col("parsed_date").alias(ACTIVITY_DATE),
        provider.alias("provider_name"),
    )


def resolve_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file with a layout and canonical column: the bound header text and its position."""
    files = _parsed(spark, data_dir, loading=False)[1].where(F.col("layout").isNotNull())
    header = F.when(F.col("layout") == ex.STANDARD, F.col("h1")).otherwise(F.col("h4"))
    items = F.array(*[
        F.struct(F.lit(c).alias("canonical"), F.col(f"pos_{c}").alias("position")) for c in CANONICAL_ORDER
    ])
    exploded = files.select("file_name", "layout", header.alias("cells"), F.inline(items))
    return exploded.select(
        "file_name", "canonical", "layout",
        F.try_element_at(F.col("cells"), F.col("position")).alias("header"),
        F.col("position").cast("int").alias("position"),
    )


def profile_export_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per delivered file: layout, loadability, missing columns, record and date profile; stored at `output`."""
    _, files, cells = _parsed(spark, data_dir, loading=False)
    date = F.col("parsed_date")
    per_file = with_parsed_date(cells, f"raw_{ACTIVITY_DATE}", "parsed_date").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_records"),
        F.count(date).alias("valid_date_records"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
        F.count_distinct(clean_key(F.col(f"raw_{OFFER_ID}"))).alias("offer_count"),
    )
    profile = files.select("file_name", "layout", "loadable", "missing_columns").join(per_file, "file_name", "left")
    profile = profile.fillna(0, subset=["data_records", "valid_date_records", "offer_count"])
    return store(profile, output or new_output_folder(spark, "file-profile"))


def export_offer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers of every profilable file with first name and provider (both layouts)."""
    return facts_ops.offer_catalog(export_rows(spark, data_dir, loading=False))


def export_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest valid date over the records of profilable files."""
    return facts_ops.date_bounds(export_rows(spark, data_dir, loading=False))


def _report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = report_rows(ex.read_export_lines(spark, data_dir))
    return facts_ops.daily_rollup(rows, ("loadable",), (*config.ATTRIBUTES, "catalog_name"))


def _export_rollup(spark: SparkSession, data_dir: str, start=None, end=None):
    """Period and daily rollup (keyed also on `loadable`) of the export rows."""
    rollup = _report_rollup(spark, data_dir)
    if start is None or end is None:
        rollup = materialize(rollup)
    return resolve_period(rollup, start, end), rollup


def export_offer_summary(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per-offer period comparison from delivered exports.

    Facts and attributes come from loadable files; names from every
    profilable file (the catalog).
    """
    period, rollup = _export_rollup(spark, data_dir, start, end)
    return summary_ops.offer_period_summary(rollup, period, F.col("loadable"), "catalog_name")


def promotion_offer_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None, refused_output: str | None = None
) -> DataFrame:
    """Per promotion, the comparison of its offers during its run with the equally long period before.

    Each promotion counts only its own export files, names and attributes included.  The summaries are
    stored as one table at `output`, sorted by promotion; promotions whose start is after their
    end get no report and are listed at `refused_output`.  Both default to new folders under
    the checkpoint folder.
    """
    promotions = spark.read.parquet(table_path(data_dir, "promotions")).select("promotion_id", "title", "start_date", "end_date")
    files = spark.read.parquet(table_path(data_dir, "promotion_files")).select("file_name", "promotion_id")
    refused = promotions.where("start_date > end_date")
    store(refused, refused_output or new_output_folder(spark, "refused-promotions"))
    listed = materialize(files.join(promotions.where("start_date <= end_date"), "promotion_id"))
    # Files of no promotion are left out before they are parsed.
    lines = ex.read_export_lines(spark, data_dir).join(listed.select("file_name"), "file_name", "left_semi")
    summaries = summary_ops.promotion_summaries(report_rows(lines), listed)
    in_order = summaries.repartitionByRange("promotion_id", OFFER_ID).sortWithinPartitions("promotion_id", OFFER_ID)
    return store(in_order, output or new_output_folder(spark, "promotion-summaries"))


def export_kpi_summary(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Five headline rows from delivered exports."""
    period, rollup = _export_rollup(spark, data_dir, start, end)
    loaded = rollup.where(F.col("loadable")).drop("loadable")
    return kpi_ops.kpi_summary(facts_ops.daily_metrics(loaded), period)


def export_daily_leads_trend(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Current-period leads per day from delivered exports."""
    period, rollup = _export_rollup(spark, data_dir, start, end)
    daily = facts_ops.daily_metrics(rollup.where(F.col("loadable")).drop("loadable"))
    return trend_ops.daily_trend(daily, period.in_current(), "leads", config.CURRENT_PERIOD_LABEL, "leads")


def full_period_report(
    spark: SparkSession, data_dir: str, start=None, end=None, output: str | None = None, top_n: int = config.DEFAULT_TOP_N
) -> DataFrame:
    """The whole run for one period: load the exports once, then write every report.

    The daily rollup is checkpointed to the shared checkpoint folder, which
    cuts its lineage: the reports below read the stored rollup, and a lost
    executor does not force the files to be parsed again.  Outputs go to
    `output` (by default a new folder under the checkpoint folder); the
    returned DataFrame lists each report with its row count and location.
    """
    from promolens.operators import display as display_ops
    from promolens.operators import insights as insight_ops
    from promolens.operators import selection as selection_ops
    from promolens.session import checkpoint_dir
    from promolens.sinks.csv_report import write_report_csv

    checkpoint_dir(spark)
    target = output or new_output_folder(spark, "period-report")
    rollup = materialize(_report_rollup(spark, data_dir))
    period = resolve_period(rollup, start, end)
    loaded = rollup.where(F.col("loadable")).drop("loadable")
    summary = summary_ops.offer_period_summary(rollup, period, F.col("loadable"), "catalog_name").checkpoint(eager=True)
    daily = facts_ops.daily_metrics(loaded)
    kpis = kpi_ops.kpi_summary(daily, period)
    reports = {
        "summary": summary,
        "summary_display": display_ops.summary_display(summary),
        "kpis": kpis,
        "kpi_display": display_ops.kpi_display(kpis),
        "insight_feed": insight_ops.insight_feed(summary, top_n),
        "daily_leads_trend": trend_ops.daily_trend(
            daily, period.in_current(), "leads", config.CURRENT_PERIOD_LABEL, "leads"
        ),
        "facts_preview": selection_ops.facts_preview(facts_ops.daily_facts(loaded)),
    }
    manifest = []
    for name, df in reports.items():
        path = f"{target}/{name}"
        df.write.mode("overwrite").parquet(path)
        manifest.append((name, spark.read.parquet(path).count(), path))
    csv_path = f"{target}/summary_csv"
    write_report_csv(summary, csv_path)
    manifest.append(("summary_csv", manifest[0][1], csv_path))
    return spark.createDataFrame(manifest, "report string, rows bigint, path string")

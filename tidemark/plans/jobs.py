"""Ready-to-run jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

They read the raw tables of ``data_dir`` lazily and compose the operators, so Catalyst sees one
plan per job and pushes filters and column pruning into the Parquet scans.  Jobs that store
tables write under the session's warehouse folder; see :mod:`tidemark.plans.warehouse`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import presets
from tidemark.operators import analytics, checks, distributions, forecast, merge, reporting, star, successors
from tidemark.operators import sheets as sh
from tidemark.plans import adjusted, ingest, releases, repair, warehouse
from tidemark.sources import fetch
from tidemark.sources import pages as pg
from tidemark.sources import workbooks as wb
from tidemark.sources.tables import new_run_dir, read_table, table_files
from tidemark.streaming import releases as release_stream
from tidemark.streaming import submissions as subs
from tidemark.streaming import workbooks as wb_stream


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def merged_measures(rows: DataFrame) -> DataFrame:
    """The four sheets left-joined in order: one row per UPT service-month."""
    return merge.merge_sheets(rows)


# Listing pages, fetching and landing.


def release_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "release_pages")


def page_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.page_anchors(release_pages(spark, data_dir))


def release_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.release_links(release_pages(spark, data_dir))


def pages_without_release_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.pages_without_release_link(release_pages(spark, data_dir))


def latest_release_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.latest_release_per_url(release_pages(spark, data_dir))


def fetch_pages(spark: SparkSession, data_dir: str, timeout: float = 10.0) -> DataFrame:
    """Refetch every listing URL; unreachable URLs come back as rows with an error."""
    return fetch.fetch_pages(release_pages(spark, data_dir).select("url"), timeout=timeout)


def land_workbooks(spark: SparkSession, data_dir: str, landing_path: str | None = None) -> DataFrame:
    """Download the workbook link of every page into a landing table under the shared folder."""
    links = pg.release_links(release_pages(spark, data_dir))
    return fetch.land_workbooks(links, landing_path or new_run_dir(spark, prefix="landing"))


def discover_and_land(spark: SparkSession, data_dir: str, landing_path: str | None = None) -> DataFrame:
    return fetch.discover_and_land(release_pages(spark, data_dir), landing_path or new_run_dir(spark, prefix="landing"))


# Landed workbook files.


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files")


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return wb.scan_workbooks(workbook_files(spark, data_dir))


def workbook_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return wb.workbook_quarantine(workbook_files(spark, data_dir))


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return wb.duplicate_workbooks(workbook_files(spark, data_dir))


def workbook_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.workbook_to_warehouse(spark, workbook_files(spark, data_dir))


def listing_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest link of every listing, its file taken from the offline copy ``linked_files``, to a stored star."""
    links = pg.latest_release_per_url(release_pages(spark, data_dir))
    copies = read_table(spark, data_dir, "linked_files")
    return ingest.listing_to_warehouse(spark, links, copies.select(pg.absolute_url(F.col("href")).alias("url"), "content"))


def sheet_rows_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "release_files")
    return ingest.rows_against_sheets(files, sheet_rows(spark, data_dir), new_run_dir(spark, prefix="quarantine"))


def incremental_workbook_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the file stream over the landed table until it is caught up; the newest release's facts."""
    query, state = wb_stream.incremental_workbook_ingest(
        spark,
        table_files(data_dir, "workbook_files"),
        state_dir or new_run_dir(spark, prefix="workbook-ingest"),
        file_glob="*",
    )
    query.awaitTermination()
    return state.current_fact()


def load_changed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.load_changed_years(spark, read_table(spark, data_dir, "release_files"), database="tidemark_releases")


def release_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every figure of all landed releases, with the runs of releases that show the same value."""
    state_dir = state_dir or new_run_dir(spark, prefix="release-history")
    return release_stream.release_history(spark, table_files(data_dir, "release_files"), state_dir, file_glob="*").history()


# Sheet reading, cleaning and checks.


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.clean_names(sheet_rows(spark, data_dir))


def sheet_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.sheet_header_check(sheet_rows(spark, data_dir))


def sheet_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.sheet_alignment_check(sheet_rows(spark, data_dir))


def wide_sheet(spark: SparkSession, data_dir: str, sheet: str = "UPT") -> DataFrame:
    return sh.wide_sheet(sheet_rows(spark, data_dir), sheet)


def rows_without_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.rows_without_keys(sheet_rows(spark, data_dir))


def invalid_measure_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.invalid_measure_cells(sheet_rows(spark, data_dir))


def transform_sheet(spark: SparkSession, data_dir: str, sheet: str = "UPT") -> DataFrame:
    return sh.transform_sheet(sheet_rows(spark, data_dir), sheet)


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.decode_codes(sheet_rows(spark, data_dir))


def duplicate_service_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.duplicate_service_rows(sheet_rows(spark, data_dir))


def footer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.footer_totals(sheet_rows(spark, data_dir))


def key_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.key_fanout_report(sheet_rows(spark, data_dir))


def merge_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_measures(sheet_rows(spark, data_dir))


# The star schema.


def _first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.first_rows(sheet_rows(spark, data_dir))


def dim_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_agency(_first_rows(spark, data_dir))


def dim_urbanized_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_urbanized_area(_first_rows(spark, data_dir))


def dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_status(_first_rows(spark, data_dir))


def dim_reporter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_reporter_type(_first_rows(spark, data_dir))


def dim_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_mode(_first_rows(spark, data_dir))


def dim_type_of_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_type_of_service(_first_rows(spark, data_dir))


def _star(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    rows = sheet_rows(spark, data_dir)
    dims = star.dimensions(star.first_rows(rows))
    fact = merge.merge_sheets(rows, before_months=lambda services: star.with_keys(services, dims))
    return star.fact_rows(fact), dims


def fact_agency_mode_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir)[0]


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sheet_rows(spark, data_dir)
    dims = star.dimensions(star.first_rows(rows))
    named = merge.merge_sheets(rows, before_months=lambda services: star.with_labels(star.with_keys(services, dims), dims))
    return star.fact_rows(named, list(star.DIMENSION_LABELS.values()))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, dims = _star(spark, data_dir)
    return checks.check_primary_key({**dims, star.FACT_TABLE: fact})


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, dims = _star(spark, data_dir)
    return checks.check_foreign_keys(fact, dims)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_domains(merged_measures(sheet_rows(spark, data_dir)))


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sheet_rows(spark, data_dir)
    summary, _ = warehouse.build_star(spark, merged_measures(rows), star.first_rows(rows))
    return summary


def sheets_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.sheets_to_warehouse(spark, sheet_rows(spark, data_dir))


def repair_and_load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.repair_and_load_star(spark, sheet_rows(spark, data_dir), database="tidemark_repaired")


# Questions asked of the merged measures.


def _analytic(fn, by_service: bool = False):
    """``by_service``: gather services before their months are expanded, so that grouping by them moves no months."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        rows = sheet_rows(spark, data_dir)
        return fn(merge.merge_sheets(rows, before_months=analytics.gather_services) if by_service else merged_measures(rows))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


service_coverage = _analytic(analytics.service_coverage)
calendar_year_totals = _analytic(analytics.calendar_year_totals, by_service=True)
industry_totals_rollup = _analytic(analytics.industry_totals_rollup)
rolling_12_month_upt = _analytic(analytics.rolling_12_month_upt, by_service=True)
yoy_change_by_mode = _analytic(analytics.yoy_change_by_mode)
top_agencies_by_upt = _analytic(analytics.top_agencies_by_upt)
uza_upt_share = _analytic(analytics.uza_upt_share)
service_productivity = _analytic(analytics.service_productivity)
peak_vehicles_by_agency_year = _analytic(analytics.peak_vehicles_by_agency_year)
recovery_vs_baseline_year = _analytic(analytics.recovery_vs_baseline_year)
seasonal_profile_by_mode = _analytic(analytics.seasonal_profile_by_mode)
reporting_completeness = _analytic(analytics.reporting_completeness)


def inactive_agencies_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sheet_rows(spark, data_dir)
    return analytics.inactive_agencies_reporting(merged_measures(rows), sh.last_period(rows))


# Side files: yearly forms, adjustment factors, recodes, mergers and the master file.


def _upt_with_codes(rows: DataFrame) -> DataFrame:
    return sh.transform_sheet(rows, presets.SHEETS[0], keep=["mode_code", "tos_code"])


def merged_with_codes(rows: DataFrame) -> DataFrame:
    """The merged measures with the UPT row's raw ``mode_code`` and ``tos_code`` carried along."""
    return merge.merge_sheets(rows, keep=["mode_code", "tos_code"])


def reduced_reporter_monthly_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.reduced_reporter_monthly_estimates(read_table(spark, data_dir, "reduced_reporters"))


def national_totals_with_reduced_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.national_totals(sheet_rows(spark, data_dir), read_table(spark, data_dir, "reduced_reporters"))


def annual_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.annual_report_reconciliation(sheet_rows(spark, data_dir), read_table(spark, data_dir, "master_file"))


def apply_adjustment_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = merged_with_codes(sheet_rows(spark, data_dir)).drop("tos_code")
    return reporting.apply_adjustment_factors(merged, read_table(spark, data_dir, "adjustment_factors"))


def recode_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.recode_modes(_upt_with_codes(sheet_rows(spark, data_dir)))


def final_successor(spark: SparkSession, data_dir: str) -> DataFrame:
    return successors.final_successor(read_table(spark, data_dir, "agency_successors"))


def successor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    links = read_table(spark, data_dir, "agency_successors")
    moves = successors.agency_moves(links, successors.final_successor(links))
    merged = merge.merge_sheets(sheet_rows(spark, data_dir), before_months=lambda services: successors.gather_families(services, moves))
    return successors.credited_trips(merged)


def comparable_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    factors = read_table(spark, data_dir, "adjustment_factors")
    return successors.comparable_history(sheet_rows(spark, data_dir), factors, final_successor(spark, data_dir))


def ridership_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.ridership_forecast(sheet_rows(spark, data_dir))


def trip_length_and_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.trip_length_and_unit_costs(read_table(spark, data_dir, "master_file"))


def services_missing_master(spark: SparkSession, data_dir: str) -> DataFrame:
    services = sh.kept_rows(sheet_rows(spark, data_dir), ["UPT"])
    return reporting.services_missing_master(services, read_table(spark, data_dir, "master_file"))


def upt_per_capita_by_uza(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.upt_per_capita_by_uza(
        merged_measures(sheet_rows(spark, data_dir)), read_table(spark, data_dir, "master_file")
    )


# Distributions.

approx_distinct_services_by_uza = _analytic(distributions.approx_distinct_services_by_uza)
upt_quantiles_by_mode = _analytic(distributions.upt_quantiles_by_mode)
ridership_outliers = _analytic(distributions.ridership_outliers)
gap_fill_estimates = _analytic(distributions.gap_fill_estimates, by_service=True)


# Agency submissions, read as a stream.  Each job runs its stream until it has caught up with
# the submissions landed so far, with its state and tables in a fresh folder of the shared
# checkpoint location, and returns the stored result.


def _submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.submissions_stream(spark, table_files(data_dir, "submissions"), "*")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, prefix="submission-cells")
    query = subs.start_cell_table(_submissions(spark, data_dir), f"{run}/cells", f"{run}/checkpoint", f"{run}/work")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/cells")


def _appended(spark: SparkSession, rows: DataFrame, prefix: str) -> DataFrame:
    run = new_run_dir(spark, prefix=prefix)
    subs.start_append(rows, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/table")


def latest_submitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.latest_submitted_values(_cells(spark, data_dir))


def withdrawn_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.withdrawn_values(_cells(spark, data_dir))


def revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.revision_stats(_cells(spark, data_dir))


def submission_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.submission_lag_by_month(_cells(spark, data_dir))


def submission_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appended(spark, subs.distinct_submissions(_submissions(spark, data_dir)), "submission-dedup")


def late_submissions(spark: SparkSession, data_dir: str, days: int = 60) -> DataFrame:
    return _appended(spark, subs.late_submissions(_submissions(spark, data_dir), days), "late-submissions")


def daily_submission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, prefix="daily-counts")
    query = subs.start_daily_counts(_submissions(spark, data_dir), f"{run}/counts", f"{run}/checkpoint", f"{run}/work")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/counts").select("day", "measure", "rows")


def adjusted_release(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = latest_submitted_values(spark, data_dir)
    return adjusted.adjusted_release(spark, sheet_rows(spark, data_dir), cells, read_table(spark, data_dir, "adjustment_factors"))


def stored_measures(rows: DataFrame, path: str) -> DataFrame:
    """The merged measures keyed by agency number and raw codes, stored partitioned by year."""
    merged = merged_with_codes(rows).select(
        F.col("ntd_id").cast("long").alias("ntd_id"),
        "mode_code",
        "tos_code",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        *presets.MEASURES,
    )
    merged.write.mode("overwrite").partitionBy("year").parquet(path)
    return rows.sparkSession.read.parquet(path)


def fact_upsert_from_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, prefix="measures-upsert")
    stored_measures(sheet_rows(spark, data_dir), f"{run}/measures")
    cells = _cells(spark, data_dir)
    out = subs.upsert_cells_into_measures(f"{run}/measures", cells, f"{run}/work")
    return out.select("ntd_id", "mode_code", "tos_code", "year", "month", *presets.MEASURES)

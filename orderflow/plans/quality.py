"""Plans for data quality checks on the landed files and the raw and clean tables."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.columns import CLEAN_KEY, RAW_KEY
from orderflow.jobs import quarantine, sketches
from orderflow.jobs.monitoring import Run
from orderflow.operators.cleaning import PRODUCTION_CLEANING
from orderflow.plans.trial import create_sandbox_warehouse
from orderflow.reports import clean_quality, deliveries, files, lifecycle, raw_quality
from orderflow.sources.dataset import RAW_TABLE, Dataset
from orderflow.sources.landing import CsvFiles


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed file from all of its values."""
    return files.infer_column_types(_read_landing_files(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in each landed file's column names, order and types."""
    return files.detect_schema_drift(_read_landing_files(spark, data_dir))


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate files by mapping each landed file to the earliest file with the same records."""
    return files.find_duplicate_files(_read_landing_files(spark, data_dir))


def csv_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed records from the landed files and return them with their rejection reasons."""
    with Run(create_sandbox_warehouse(spark, data_dir)) as run:
        quarantine_table = quarantine.quarantine_records(
            run, _read_landing_files(spark, data_dir)
        )
    return quarantine_table.read().select(
        "file_id", "record_no", "reason", "bad_column", "record_text"
    )


def raw_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw rows and return their keys and rejection reasons."""
    with Run(create_sandbox_warehouse(spark, data_dir, RAW_TABLE)) as run:
        quarantine_table = quarantine.quarantine_raw_rows(run)
    return quarantine_table.read().select("ingest_id", "file_id", *RAW_KEY, "reasons")


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows whose reported amount differs from quantity times price by more than one cent."""
    return raw_quality.amount_mismatches(Dataset(spark, data_dir).raw())


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order line keys in the raw table and whether their values conflict."""
    return raw_quality.repeated_keys(Dataset(spark, data_dir).raw())


def dedup_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and extra rows per month under notebook deduplication compared with production."""
    return raw_quality.compare_dedup_rules(Dataset(spark, data_dir).raw())


def calendar_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and incorrect source year, quarter and month fields by arrival month and date format."""
    return raw_quality.calendar_faults(Dataset(spark, data_dir).raw())


def date_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely date for each raw row with a missing or unparseable date."""
    return raw_quality.date_repairs(Dataset(spark, data_dir).raw())


def status_vocabulary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each distinct status value in the raw table against the known statuses."""
    return raw_quality.status_spellings(Dataset(spark, data_dir).raw())


def approx_heavy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: orders that account for at least 1% of a month's delivered rows."""
    return raw_quality.heavy_orders(Dataset(spark, data_dir).raw())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of the raw rows that includes every status."""
    return raw_quality.sample_for_audit(Dataset(spark, data_dir).raw())


def delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed, duplicate and null-key rows in each delivery."""
    return lifecycle.delivery_effects(Dataset(spark, data_dir).raw())


def overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of deliveries whose record sets have a Jaccard similarity of at least 0.5."""
    return deliveries.overlapping_pairs(Dataset(spark, data_dir).raw())


def delivery_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery to its connected component of overlapping re-exports."""
    return deliveries.overlap_groups(Dataset(spark, data_dir).raw())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the clean table against the cleaned raw table and return the mismatched order lines."""
    dataset = Dataset(spark, data_dir)
    return clean_quality.reconcile(
        PRODUCTION_CLEANING.apply(dataset.raw()), dataset.clean()
    )


def line_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing line numbers for each order in the clean table."""
    return clean_quality.missing_line_numbers(Dataset(spark, data_dir).clean())


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders duplicated under different order numbers in the clean table."""
    return clean_quality.orders_keyed_twice(Dataset(spark, data_dir).clean())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean order lines whose unit price is an outlier for their month."""
    return clean_quality.unusual_prices(Dataset(spark, data_dir).clean())


def reported_amount_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ratios of reported to computed amounts to identify discounts and surcharges."""
    return clean_quality.amount_factors(Dataset(spark, data_dir).clean())


def approx_new_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the clean table's keys and use it to identify staged rows that are definitely new."""
    dataset = Dataset(spark, data_dir)
    filter_table = create_sandbox_warehouse(spark, data_dir).table(
        "silver", "key_filter"
    )
    sketches.store_key_filter(dataset.clean(), filter_table)
    return sketches.flag_maybe_stored(
        dataset.staged().select("change_id", *CLEAN_KEY), filter_table
    )


def _read_landing_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles.from_uploads(Dataset(spark, data_dir).uploads())

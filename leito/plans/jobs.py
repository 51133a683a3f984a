"""One entry point per named query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder of tables stored as ``<name>.parquet``
(``admission_records``, ``landing_files``, ``cid10_chapters``). Each job reads
the tables it needs and composes operators from ``leito.operators``; jobs that
write (landing, marts, quarantine, streams) write under a fresh folder in the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leito import functions as FN
from leito.functions.measures import month_index
from leito.operators import audits as A
from leito.operators import distribution as D
from leito.operators import hospital_care as H
from leito.operators import marts as M
from leito.operators import privacy, regions, risk, sketches
from leito.operators import quality as Q
from leito.operators import staging as S
from leito.operators import summaries as U
from leito.plans import history
from leito.plans import ingest as I
from leito.plans import refresh as R
from leito.schemas import ADMISSION_COLUMNS, ENRICHED_COLUMNS, MANIFEST_COLUMNS, MART_KEYS, STAGED_COLUMNS
from leito.session import scratch_dir, shared_dir, size_for_input
from leito.sources import catalog, landing, tables
from leito.sources.chapters import ChapterLookup
from leito.sources.chapters import load_chapter_seed as _load_seed
from leito.sources.native import read_native
from leito.streaming import alerts
from leito.streaming import landing as SL
from leito.streaming import marts as SM

BACKFILL_MIN_YEAR = 2019
SCAN_MIN_YEAR = 2024
DASHBOARD_THRESHOLDS = (10, 100, 1000)


def _lookup(spark: SparkSession, data_dir: str) -> ChapterLookup:
    return ChapterLookup.from_dataframe(catalog.chapters(spark, data_dir))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    size_for_input(spark, catalog.table_path(data_dir, catalog.ADMISSIONS))
    return catalog.admissions(spark, data_dir)


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.with_typed_measures(_raw(spark, data_dir))


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stage_admissions(_raw(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.enrich_admissions(_staged(spark, data_dir), _lookup(spark, data_dir))


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mart_stats(_staged(spark, data_dir), _lookup(spark, data_dir))


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.landing_listing(spark, data_dir)


# Staging and enrichment


def stage_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records narrowed to nine typed columns, no row dropped."""
    return _staged(spark, data_dir)


def enrich_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged admissions plus cost per day, stay category and chapter description."""
    return _enriched(spark, data_dir)


def chapter_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged admissions with the chapter whose range holds the code prefix."""
    return S.chapter_range_join(_staged(spark, data_dir), _lookup(spark, data_dir))


def load_chapter_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chapter table, refused when a range is inverted or two overlap."""
    return _load_seed(catalog.chapters(spark, data_dir))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stg_sih_rd and int_internacoes as views and select the latter by name."""
    staged = _staged(spark, data_dir)
    S.register_views(staged, S.enrich_admissions(staged, _lookup(spark, data_dir)))
    return spark.sql("SELECT * FROM int_internacoes")


# Marts and rankings


def mart_avg_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mart_avg_length_of_stay(_stats(spark, data_dir))


def mart_total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mart_total_cost(_stats(spark, data_dir))


def mart_mortality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mart_mortality_rate(_stats(spark, data_dir))


def filter_min_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.filter_min_cases(M.mart_mortality_rate(_stats(spark, data_dir)), M.DEFAULT_MIN_CASES)


def top_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.top_length_of_stay(M.mart_avg_length_of_stay(_stats(spark, data_dir)))


def top_total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.top_total_cost(M.mart_total_cost(_stats(spark, data_dir)))


def top_mortality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest mortality rates among groups with at least 100 cases."""
    return M.top_mortality_rate(M.mart_mortality_rate(_stats(spark, data_dir)), M.DEFAULT_MIN_CASES)


def dashboard_top_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three ranked lists from one aggregate of the admissions.

    The three marts side by side (one row per group) are written to the shared
    folder once; each list is a top-k over that copy, so the admissions are
    scanned and shuffled a single time instead of once per chart.
    """
    shared_dir(spark)
    marts = M.combined_marts(_stats(spark, data_dir)).checkpoint(eager=True)
    return M.dashboard_top_charts(marts, marts, marts)


def sort_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mortality-mart row numbered by its place in the ranking order."""
    mortality = M.mart_mortality_rate(_stats(spark, data_dir))
    ranked = D.with_global_position(mortality, M.ranking_order("avg_morte"))
    return ranked.select("position", *MART_KEYS, "avg_morte", "count_cases")


def mortality_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mortality_yoy_change(M.mart_mortality_rate(_stats(spark, data_dir)))


def materialize_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three marts as tables (replaced in full) and read them back together."""
    root = scratch_dir(spark, "marts")
    R.materialize_marts(_raw(spark, data_dir), _lookup(spark, data_dir), root)
    return tables.read_marts_combined(spark, root)


def load_marts_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the mortality ranking for several thresholds from one cached read of the marts."""
    root = scratch_dir(spark, "marts")
    R.materialize_marts(_raw(spark, data_dir), _lookup(spark, data_dir), root)
    cache = tables.MartCache.open(spark, root)
    mortality = cache.get("mart_mortality_rate")
    answers = [
        M.top_mortality_rate(mortality, t).select(F.lit(t).cast("int").alias("min_cases"), "*")
        for t in DASHBOARD_THRESHOLDS
    ]
    out = answers[0]
    for a in answers[1:]:
        out = out.unionByName(a)
    return out


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts over the landed table, land new files, refresh only touched partitions."""
    lookup = _lookup(spark, data_dir)
    base = _raw(spark, data_dir)
    mart_root = scratch_dir(spark, "marts")
    R.materialize_marts(base, lookup, mart_root)
    return R.incremental_mart_refresh(
        spark, _listing(spark, data_dir), base, scratch_dir(spark, "admissions"), lookup, mart_root
    )


def dashboard_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's three lists before and after new files land."""
    return R.dashboard_refresh_changes(
        spark, _listing(spark, data_dir), _raw(spark, data_dir), scratch_dir(spark, "admissions"),
        _lookup(spark, data_dir), scratch_dir(spark, "marts"),
    )


# Column functions applied to whole tables


def file_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """State, year and month digits parsed from every monthly-form file name."""
    listing = _listing(spark, data_dir)
    return listing.where(FN.is_monthly_file("file_name")).select(
        "path", "file_name",
        FN.file_state("file_name").alias("state"),
        FN.file_year("file_name").alias("year"),
        FN.file_month("file_name").alias("month"),
    )


def expand_two_digit_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-digit year of every monthly-form file name and its four-digit year."""
    listing = _listing(spark, data_dir).where(FN.is_monthly_file("file_name"))
    yy = F.substring("file_name", 5, 2).try_cast("long")
    return listing.select("file_name", yy.alias("yy"), FN.expand_two_digit_year(yy).alias("year"))


def source_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed file with the identity it lands under (null for other names)."""
    return _listing(spark, data_dir).select("path", "file_name", FN.source_key("file_name").alias("source_key"))


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measures of every landed record converted strictly to numbers."""
    raw = _raw(spark, data_dir)
    return raw.select(
        "source_key",
        FN.strict_long("DIAS_PERM", "DIAS_PERM").alias("dias_perm"),
        FN.strict_double("VAL_TOT", "VAL_TOT").alias("val_tot"),
        FN.strict_long("MORTE", "MORTE").alias("morte"),
        FN.strict_long("IDADE", "IDADE").alias("idade"),
    )


def diagnosis_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed principal diagnosis with the three-character prefix the chapters use."""
    raw = _raw(spark, data_dir)
    return raw.select(F.col("DIAG_PRINC").alias("diag_princ"), FN.diagnosis_prefix("DIAG_PRINC").alias("prefix"))


def cost_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per day of every staged admission."""
    staged = _staged(spark, data_dir)
    return staged.select(
        "year", "state", "diag_princ", "val_tot", "dias_perm",
        FN.cost_per_day("val_tot", "dias_perm").alias("cost_per_day"),
    )


def round_two_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost over days of every staged admission with a non-zero stay, before and after rounding."""
    staged = _staged(spark, data_dir).where(F.col("dias_perm") != 0)
    ratio = F.col("val_tot") / F.col("dias_perm")
    return staged.select(
        "val_tot", "dias_perm", ratio.alias("ratio"), FN.round_half_away(ratio).alias("rounded")
    )


def length_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stay category of every staged admission."""
    staged = _staged(spark, data_dir)
    return staged.select("dias_perm", FN.length_category("dias_perm").alias("length_category"))


# Summaries


def state_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.state_year_summary(_typed(spark, data_dir))


def chapter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.chapter_summary(_staged(spark, data_dir), _lookup(spark, data_dir))


def monthly_admissions_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.monthly_admissions_trend(_typed(spark, data_dir))


def mortality_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.mortality_by_age_band(_typed(spark, data_dir))


def age_sex_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.age_sex_profile(_typed(spark, data_dir))


def admissions_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.admissions_by_race(_typed(spark, data_dir))


def top_municipalities_by_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.top_municipalities_by_admissions(_typed(spark, data_dir))


def out_of_area_care(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.out_of_area_care(_raw(spark, data_dir))


def procedure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.procedure_summary(_typed(spark, data_dir))


def hospital_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.hospital_summary(_typed(spark, data_dir))


def specialty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.specialty_summary(_typed(spark, data_dir))


def continuation_record_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.continuation_record_share(_raw(spark, data_dir))


def icu_usage_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.icu_usage_by_diagnosis(_typed(spark, data_dir))


def icu_mortality_by_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.icu_mortality_by_chapter(_typed(spark, data_dir), _lookup(spark, data_dir))


def chapter_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.chapter_seasonality(_typed(spark, data_dir), _lookup(spark, data_dir))


def hospital_volume_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.hospital_volume_outcome(_typed(spark, data_dir))


def complexity_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.complexity_cost_profile(_typed(spark, data_dir))


def admission_character_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.admission_character_split(_typed(spark, data_dir))


def length_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.length_category_distribution(_enriched(spark, data_dir))


def principal_secondary_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.principal_secondary_pairs(_raw(spark, data_dir))


def cause_of_death_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.cause_of_death_agreement(_typed(spark, data_dir), _lookup(spark, data_dir))


def top_diagnoses_per_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.top_diagnoses_per_state_year(_staged(spark, data_dir), _lookup(spark, data_dir))


def diagnosis_totals_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.diagnosis_totals_all_years(_staged(spark, data_dir), _lookup(spark, data_dir))


def admissions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subtotal by year, state, diagnosis chapter and sex."""
    return U.admissions_cube(_staged(spark, data_dir), _lookup(spark, data_dir))


def preventable_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions that good primary care could have avoided, per year and municipality."""
    return regions.preventable_admissions(_raw(spark, data_dir))


def catchment_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities grouped into regions that treat most of their residents."""
    return regions.catchment_regions(H.patient_flows(_typed(spark, data_dir)))


def deidentified_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single records for researchers, with places coarse enough that nobody stands out."""
    return privacy.deidentified_extract(_raw(spark, data_dir))


# Stays and hospitals


def whole_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of each split stay joined into one row."""
    return H.whole_stays(_raw(spark, data_dir))


def stay_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of still being in hospital by day of stay, with death and discharge apart."""
    return H.stay_survival_curves(_raw(spark, data_dir), _lookup(spark, data_dir))


def patient_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the residents of each municipality are treated."""
    return H.patient_flows(_typed(spark, data_dir))


def hospital_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient-days and the fullest day of every hospital and month."""
    return H.hospital_peak_occupancy(_raw(spark, data_dir))


def hospital_standardized_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hospital's deaths against those expected from its patients."""
    return H.hospital_standardized_mortality(_typed(spark, data_dir), _lookup(spark, data_dir))


def hospital_mortality_cusum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month in which a hospital's deaths drift above what its patients' risks explain."""
    return H.hospital_mortality_cusum(_typed(spark, data_dir), _lookup(spark, data_dir))


def death_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of dying in hospital of the latest year's admissions, learned from earlier years."""
    return risk.death_risk_scores(_raw(spark, data_dir))


def diagnosis_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a diagnosis takes an unusual share of all discharges."""
    return H.diagnosis_surge_alerts(_raw(spark, data_dir))


# Data quality


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_not_null(_staged(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_accepted_values(_staged(spark, data_dir), "morte", (0, 1))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_non_negative(_enriched(spark, data_dir), "cost_per_day").select(*ENRICHED_COLUMNS)


def check_strictly_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_strictly_positive(_staged(spark, data_dir), "dias_perm").select(*STAGED_COLUMNS)


def unmatched_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.unmatched_diagnosis_codes(_staged(spark, data_dir), _lookup(spark, data_dir))


def malformed_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.malformed_diagnosis_codes(_raw(spark, data_dir))


def unparseable_measure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unparseable_measure_report(_raw(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen checks over staging, enrichment and the three marts."""
    stats = _stats(spark, data_dir)
    enriched = _enriched(spark, data_dir)
    relations = {
        "stg_sih_rd": enriched,
        "int_internacoes": enriched,
        "mart_avg_length_of_stay": M.mart_avg_length_of_stay(stats),
        "mart_mortality_rate": M.mart_mortality_rate(stats),
        "mart_total_cost": M.mart_total_cost(stats),
    }
    # The marts are projections of one aggregate: check them in one pass.
    combined = M.combined_marts(stats)
    for name in ("mart_avg_length_of_stay", "mart_mortality_rate", "mart_total_cost"):
        relations[name] = combined
    return Q.quality_report(relations)


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write passing rows and the quarantine as two tables; return the quarantine."""
    root = scratch_dir(spark, "quarantine")
    Q.write_quarantine_split(_enriched(spark, data_dir), root)
    return Q.read_quarantine(spark, root)


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, rebuild and publish the models, then report the checks (raising off)."""
    return R.refresh_models(
        spark,
        _listing(spark, data_dir),
        _raw(spark, data_dir),
        scratch_dir(spark, "admissions"),
        _lookup(spark, data_dir),
        scratch_dir(spark, "marts"),
        raise_on_failure=False,
    )


# Audits of landed files


def cost_component_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cost_component_mismatch(_raw(spark, data_dir))


def stay_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.stay_date_mismatch(_raw(spark, data_dir))


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.file_row_counts(_raw(spark, data_dir))


def duplicate_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_records_report(_raw(spark, data_dir))


def repeated_aih_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.repeated_aih_numbers(_raw(spark, data_dir))


def missing_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.missing_monthly_files(_raw(spark, data_dir))


def state_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.state_month_completeness(_raw(spark, data_dir))


def late_presented_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_presented_records(_raw(spark, data_dir))


# Distribution statistics


def cost_per_day_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.exact_percentiles(_enriched(spark, data_dir), ["description"], "cost_per_day")


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.approx_percentiles(_enriched(spark, data_dir), ["description"], "cost_per_day")


def approx_distinct_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.approx_distinct(_raw(spark, data_dir), ["year", "state"], "DIAG_PRINC", "est_codes")


def approx_distinct_authorizations(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.approx_distinct(_raw(spark, data_dir), ["year", "state"], "N_AIH", "est_aih")


def distinct_authorizations_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authorizations over the last 1, 3 and 12 months, merged from stored monthly sketches."""
    root = scratch_dir(spark, "authorization-sketches")
    sketches.add_sketches(_raw(spark, data_dir), root)
    return sketches.trailing_distinct(spark, root)


def heavy_hitter_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.heavy_hitters(_raw(spark, data_dir), "DIAG_PRINC", "diag_princ", 0.01)


def cost_outlier_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.outliers_above_percentile(_enriched(spark, data_dir), ["description"], "cost_per_day", 0.99, "p99")


# Landing directory and ingestion


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.manifest(_listing(spark, data_dir))


def filter_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.filter_file_names(_listing(spark, data_dir))


def filter_min_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.filter_min_year(landing.manifest(_listing(spark, data_dir)), landing.DEFAULT_MIN_YEAR)


def count_eligible_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.count_eligible_files(_listing(spark, data_dir), landing.DEFAULT_MIN_YEAR)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    eligible = landing.eligible_files(_listing(spark, data_dir), landing.DEFAULT_MIN_YEAR)
    keys = landing.landed_keys(_raw(spark, data_dir), landing.DEFAULT_MIN_YEAR)
    return landing.pending_files(eligible, keys).select(*MANIFEST_COLUMNS)


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_reconciliation(_listing(spark, data_dir), _raw(spark, data_dir), landing.DEFAULT_MIN_YEAR)


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.validate_archives(_listing(spark, data_dir), _raw(spark, data_dir))


def convert_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every pending monthly file, decoded on the executors."""
    return I.convert_archives(_listing(spark, data_dir), _raw(spark, data_dir), landing.DEFAULT_MIN_YEAR)


def convert_real_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every pending monthly file in the source's native format."""
    return I.convert_archives(
        catalog.native_listing(spark, data_dir), _raw(spark, data_dir), landing.DEFAULT_MIN_YEAR, read_native
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every pending file (year 2025 on) into a new table; return the rows added."""
    return I.incremental_ingest(
        spark, _listing(spark, data_dir), _raw(spark, data_dir), scratch_dir(spark, "admissions"),
        landing.DEFAULT_MIN_YEAR,
    )


def backfill_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same landing with an earlier minimum year (2019)."""
    return I.incremental_ingest(
        spark, _listing(spark, data_dir), _raw(spark, data_dir), scratch_dir(spark, "admissions"),
        BACKFILL_MIN_YEAR,
    )


def incremental_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the listing read as a stream; return every row landed once it is drained."""
    target = scratch_dir(spark, "admissions")
    stream = SL.stream_stored_listing(spark, catalog.table_path(data_dir, catalog.LANDING))
    query = SL.start_landing_stream(
        stream, _raw(spark, data_dir), target, scratch_dir(spark, "landing-checkpoint")
    )
    query.awaitTermination()
    if not tables.table_exists(spark, target):
        return spark.createDataFrame([], catalog.ADMISSION_SCHEMA)
    return tables.scan_partitioned(spark, target)


def late_file_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """States' months from 2025 on whose file wasn't there by its due date, from the listing as a stream."""
    month = month_index("year", FN.key_month("source_key"))
    recent = _raw(spark, data_dir).where(F.col("year") >= landing.DEFAULT_MIN_YEAR)
    months = recent.groupBy(F.upper("state").alias("state")).agg(F.collect_set(month).alias("months"))
    output = scratch_dir(spark, "late-files")
    query = alerts.start_late_file_alerts(
        SL.stream_stored_listing(spark, catalog.table_path(data_dir, catalog.LANDING)),
        {r["state"]: r["months"] for r in months.collect()},
        output, scratch_dir(spark, "late-files-checkpoint"), first_month=12 * landing.DEFAULT_MIN_YEAR,
    )
    query.awaitTermination()
    return spark.read.schema(alerts.ALERT_SCHEMA).parquet(output)


def admissions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the corrected files' records, with its period of validity."""
    landed, root = _raw(spark, data_dir), scratch_dir(spark, "history")
    history.record_corrections(spark, landed, _listing(spark, data_dir), root)
    return history.admissions_history(spark, landed, root)


def scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission rows of 2024 and later; the year filter reaches the scan."""
    return tables.filter_partitions(_raw(spark, data_dir), min_year=SCAN_MIN_YEAR).select(*ADMISSION_COLUMNS)


# Streams over landed records


def stream_mortality_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mortality mart maintained by a stream over the landed records."""
    output = scratch_dir(spark, "mortality-sums")
    records = SM.stream_admissions(spark, catalog.table_path(data_dir, catalog.ADMISSIONS))
    query = SM.start_mortality_mart_stream(records, output, scratch_dir(spark, "mortality-checkpoint"))
    query.awaitTermination()
    return SM.mortality_mart_from_sums(spark.read.parquet(output), _lookup(spark, data_dir))


def stream_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running record and file counts per (year, state) from a stream of landed records."""
    output = scratch_dir(spark, "partition-counts")
    records = SM.stream_admissions(spark, catalog.table_path(data_dir, catalog.ADMISSIONS))
    query = SM.start_partition_count_stream(records, output, scratch_dir(spark, "partition-checkpoint"))
    query.awaitTermination()
    return SM.partition_counts_from_files(spark.read.parquet(output))

"""Grouped summaries of admissions: headline tables, breakdowns and rankings.

Every summary is a single ``groupBy`` over the admissions with partial
aggregation before the shuffle, so a hot group (one state, one diagnosis or
one hospital holding a large share of rows) is pre-combined on every task.
Rankings within a group use ``row_number`` over the already aggregated rows
and a ``rank <= k`` filter, which Spark turns into a per-task group limit
before the window's shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leito.functions.measures import age_band, from_cents, parse_long, to_cents, trimmed
from leito.operators.marts import avg_days, measure_aggregates, mean_of, mortality_pct, total_cost
from leito.sources.chapters import ChapterLookup

HEADLINE = ["cases", "deaths", "mortality_pct", "avg_days", "total_cost"]


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = HEADLINE,
    extra: dict[str, Column] | None = None,
    cost_scale: int = 2,
) -> DataFrame:
    """Group typed admissions by ``keys`` and derive the requested headline measures.

    ``df`` must carry ``dias_perm``, ``val_tot`` and ``morte`` as typed
    columns; sums behind measures that are not requested are pruned from the
    plan. ``extra`` adds further named aggregates after the measures.
    """
    extra = extra or {}
    grouped = df.groupBy(*keys).agg(
        *measure_aggregates(cost_scale), *[agg.alias(name) for name, agg in extra.items()]
    )
    derived = {
        "cases": F.col("cases"),
        "deaths": F.col("deaths"),
        "mortality_pct": mortality_pct(),
        "avg_days": avg_days(),
        "total_cost": total_cost(cost_scale),
    }
    return grouped.select(*keys, *[derived[m].alias(m) for m in measures], *extra.keys())


def upper_state(c: str = "state") -> Column:
    return F.upper(F.col(c)).alias("state")


def state_year_summary(typed: DataFrame) -> DataFrame:
    """Headline measures per (year, state as written), plus zero-day stays."""
    return summarize(typed, ["year", "state"], extra={"zero_day_stays": F.count_if(F.col("dias_perm") == 0)})


def chapter_summary(staged: DataFrame, lookup: ChapterLookup) -> DataFrame:
    """Headline measures per (year, chapter); unmatched codes form the null chapter."""
    m = lookup.match("diag_princ")
    with_chapter = staged.select(
        "year", "dias_perm", "val_tot", "morte",
        m.getField("chapter").alias("chapter"), m.getField("description").alias("description"),
    )
    return summarize(with_chapter, ["year", "chapter", "description"])


def discharge_month(dt_saida: str = "DT_SAIDA") -> Column:
    """'YYYYMM' of a trimmed eight-digit discharge date; null otherwise."""
    t = trimmed(dt_saida)
    return F.when(t.rlike(r"^[0-9]{8}\z"), F.substring(t, 1, 6))


def monthly_admissions_trend(typed: DataFrame) -> DataFrame:
    """Discharges, deaths and cost per (upper-cased state, discharge month)."""
    rows = typed.select(upper_state(), discharge_month().alias("month"), "dias_perm", "val_tot", "morte")
    return summarize(rows, ["state", "month"], measures=["cases", "deaths", "total_cost"])


def mortality_by_age_band(typed: DataFrame) -> DataFrame:
    rows = typed.select(age_band("idade").alias("age_band"), "dias_perm", "val_tot", "morte")
    return summarize(rows, ["age_band"])


def age_sex_profile(typed: DataFrame) -> DataFrame:
    rows = typed.select(
        "year", age_band("idade").alias("age_band"), F.col("SEXO").alias("sexo"), "dias_perm", "val_tot", "morte"
    )
    return summarize(rows, ["year", "age_band", "sexo"], measures=["cases", "deaths"])


def admissions_by_race(typed: DataFrame) -> DataFrame:
    rows = typed.select("year", F.col("RACA_COR").alias("raca_cor"), "dias_perm", "val_tot", "morte")
    return summarize(rows, ["year", "raca_cor"])


def procedure_summary(typed: DataFrame) -> DataFrame:
    rows = typed.select(F.col("PROC_REA").alias("proc_rea"), "dias_perm", "val_tot", "morte")
    return summarize(rows, ["proc_rea"])


def hospital_summary(typed: DataFrame) -> DataFrame:
    """Headline measures and intensive-care admissions per (year, state, hospital)."""
    rows = typed.select(
        "year", upper_state(), F.col("CNES").alias("cnes"), "dias_perm", "val_tot", "morte",
        parse_long("UTI_MES_TO").alias("icu_days"),
    )
    return summarize(rows, ["year", "state", "cnes"], extra={"icu_cases": F.count_if(F.col("icu_days") > 0)})


def admission_character_split(typed: DataFrame) -> DataFrame:
    rows = typed.select("year", upper_state(), F.col("CAR_INT").alias("car_int"), "dias_perm", "val_tot", "morte")
    return summarize(rows, ["year", "state", "car_int"], measures=["cases", "deaths", "mortality_pct"])


def specialty_summary(typed: DataFrame) -> DataFrame:
    """Headline measures per (year, upper-cased state, bed specialty code)."""
    rows = typed.select("year", upper_state(), F.col("ESPEC").alias("espec"), "dias_perm", "val_tot", "morte")
    return summarize(rows, ["year", "state", "espec"])


# Record kinds: a main record opens a stay, a continuation record extends a
# long stay under a further authorization.
MAIN_RECORD = "1"
CONTINUATION_RECORD = "5"


def continuation_record_share(raw: DataFrame) -> DataFrame:
    """Main and continuation records per (year, upper-cased state), and the continuation share."""
    kind = trimmed("IDENT")
    g = raw.groupBy("year", upper_state()).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(kind == MAIN_RECORD).alias("main_records"),
        F.count_if(kind == CONTINUATION_RECORD).alias("continuation_records"),
    )
    return g.select(
        "year", "state", "records", "main_records", "continuation_records",
        (F.col("continuation_records") / F.col("records")).alias("continuation_share"),
    )


def icu_usage_by_diagnosis(raw: DataFrame) -> DataFrame:
    """Admissions with intensive care per principal diagnosis, and their mean ICU days."""
    rows = raw.select(F.col("DIAG_PRINC").alias("diag_princ"), parse_long("UTI_MES_TO").alias("icu_days"))
    icu = F.col("icu_days") > 0
    g = rows.groupBy("diag_princ").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(icu).alias("icu_cases"),
        F.sum(F.when(icu, F.col("icu_days"))).alias("icu_days_sum"),
    )
    return g.select(
        "diag_princ",
        "cases",
        "icu_cases",
        (F.col("icu_cases") / F.col("cases")).alias("icu_share"),
        mean_of("icu_days_sum", "icu_cases").alias("avg_icu_days"),
    )


def icu_flag(uti_mes_to: str = "UTI_MES_TO") -> Column:
    """True when the intensive-care day count parses to a positive number, else false."""
    return F.coalesce(parse_long(uti_mes_to) > 0, F.lit(False))


def icu_mortality_by_chapter(typed: DataFrame, lookup: ChapterLookup) -> DataFrame:
    """Mortality and mean stay with and without intensive care per (year, diagnosis chapter).

    An admission counts as intensive care when its ICU day count is a positive
    number; a zero, missing or unreadable count counts as without. Codes in no
    chapter range form the null chapter. One partially aggregated shuffle.
    """
    m = lookup.match("DIAG_PRINC")
    rows = typed.select(
        "year", m.getField("chapter").alias("chapter"), m.getField("description").alias("description"),
        icu_flag().alias("icu"), "dias_perm", "val_tot", "morte",
    )
    return summarize(
        rows, ["year", "chapter", "description", "icu"], measures=["cases", "deaths", "mortality_pct", "avg_days"]
    )


def complexity_cost_profile(typed: DataFrame, cost_scale: int = 2) -> DataFrame:
    """Cases, mean stay, total cost and cost per patient-day per (year, state, complexity level).

    Cost per patient-day is the cost of stays of at least one day with a known
    cost, over the days of those same stays, summed as exact cents.
    """
    billed = (F.col("dias_perm") > 0) & F.col("val_tot").isNotNull()
    rows = typed.select("year", upper_state(), F.col("COMPLEX").alias("complex"), "dias_perm", "val_tot", "morte")
    s = summarize(
        rows, ["year", "state", "complex"], measures=["cases", "deaths", "mortality_pct", "avg_days", "total_cost"],
        extra={
            "billed_days": F.sum(F.when(billed, F.col("dias_perm"))),
            "billed_cents": F.sum(F.when(billed, to_cents("val_tot", cost_scale))),
        },
        cost_scale=cost_scale,
    )
    per_day = F.when(F.col("billed_days") > 0, from_cents("billed_cents", cost_scale) / F.col("billed_days"))
    return s.select(
        "year", "state", "complex", "cases", "deaths", "mortality_pct", "avg_days", "total_cost",
        per_day.alias("cost_per_patient_day"),
    )


def discharge_calendar_month(dt_saida: str = "DT_SAIDA") -> Column:
    """Calendar month (1-12) of a trimmed eight-digit discharge date; null otherwise."""
    m = F.substring(discharge_month(dt_saida), 5, 2).cast("int")
    return F.when(m.between(1, 12), m)


def chapter_seasonality(typed: DataFrame, lookup: ChapterLookup) -> DataFrame:
    """Cases, deaths and mortality per (year, diagnosis chapter, discharge calendar month).

    Each month's share of its chapter's cases in that year shows seasonal
    peaks (respiratory admissions in winter, for example). Unreadable
    discharge dates form the null month and codes in no range the null
    chapter, so the shares of a chapter-year add up to one. The share is a
    window over the aggregate, whose partitions hold at most 13 rows.
    """
    m = lookup.match("DIAG_PRINC")
    rows = typed.select(
        "year", m.getField("chapter").alias("chapter"), m.getField("description").alias("description"),
        discharge_calendar_month().alias("month"), "dias_perm", "val_tot", "morte",
    )
    s = summarize(rows, ["year", "chapter", "description", "month"], measures=["cases", "deaths", "mortality_pct"])
    total = F.sum("cases").over(Window.partitionBy("year", "chapter"))
    return s.select(
        "year", "chapter", "description", "month", "cases", "deaths", "mortality_pct",
        (F.col("cases") / total).alias("share_of_chapter_year"),
    )


# Yearly admissions at which each hospital volume band starts, smallest first;
# a hospital below the first start falls in the band that starts at 0.
VOLUME_BAND_STARTS = (100, 500, 2000)


def volume_band_bounds(cases: Column, starts: Sequence[int] = VOLUME_BAND_STARTS) -> tuple[Column, Column]:
    """Smallest and largest yearly case count of the band holding ``cases`` (largest null for the top band)."""
    low, high = F.lit(0), F.lit(starts[0] - 1)
    for i, start in enumerate(starts):
        top = F.lit(starts[i + 1] - 1) if i + 1 < len(starts) else F.lit(None).cast("int")
        low, high = F.when(cases >= start, F.lit(start)).otherwise(low), F.when(cases >= start, top).otherwise(high)
    return low, high


def hospital_volume_outcome(typed: DataFrame, starts: Sequence[int] = VOLUME_BAND_STARTS) -> DataFrame:
    """Hospitals, cases, deaths, mortality and mean stay per (year, hospital volume band).

    Each hospital's yearly admissions place it in a band of fixed bounds, so
    outcomes of small and large hospitals can be compared. Two partially
    aggregated steps: per (year, hospital) sums, then per (year, band) sums
    of those; a hospital holding a third of the rows still moves one partial
    row per task. Rows without a hospital code keep their own null band with
    no hospitals counted.
    """
    per_hospital = typed.select("year", F.col("CNES").alias("cnes"), "dias_perm", "val_tot", "morte").groupBy(
        "year", "cnes"
    ).agg(*measure_aggregates())
    low, high = volume_band_bounds(F.col("cases"), starts)
    known = F.col("cnes").isNotNull()
    banded = per_hospital.select(
        "year", F.when(known, low).alias("band_min_cases"), F.when(known, high).alias("band_max_cases"),
        "cnes", "cases", "deaths", "days_sum", "days_n", "morte_sum", "morte_n",
    )
    g = banded.groupBy("year", "band_min_cases", "band_max_cases").agg(
        F.count("cnes").alias("hospitals"),
        *[F.sum(c).alias(c) for c in ("cases", "deaths", "days_sum", "days_n", "morte_sum", "morte_n")],
    )
    return g.select(
        "year", "band_min_cases", "band_max_cases", "hospitals", "cases", "deaths",
        mortality_pct().alias("mortality_pct"), avg_days().alias("avg_days"),
    )


def out_of_area_care(raw: DataFrame) -> DataFrame:
    """Share of admissions treated outside the municipality of residence."""
    both = F.col("MUNIC_RES").isNotNull() & F.col("MUNIC_MOV").isNotNull()
    differs = both & (trimmed("MUNIC_RES") != trimmed("MUNIC_MOV"))
    g = raw.groupBy("year", upper_state()).agg(
        F.count_if(both).alias("checked"), F.count_if(differs).alias("elsewhere")
    )
    return g.select(
        "year", "state", "checked", "elsewhere",
        F.when(F.col("checked") > 0, F.col("elsewhere") / F.col("checked")).alias("elsewhere_share"),
    )


def top_within(
    counts: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each partition in ``order``, numbered from 1."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_municipalities_by_admissions(typed: DataFrame, k: int = 10) -> DataFrame:
    rows = typed.where(F.col("MUNIC_RES").isNotNull()).select(
        "year", upper_state(), F.col("MUNIC_RES").alias("munic_res"), "morte"
    )
    counts = rows.groupBy("year", "state", "munic_res").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.col("morte") == 1).alias("deaths")
    )
    ranked = top_within(counts, ["year", "state"], [F.desc("cases"), F.asc("munic_res")], k)
    return ranked.select("year", "state", "rank", "munic_res", "cases", "deaths")


def top_diagnoses_per_state_year(staged: DataFrame, lookup: ChapterLookup, k: int = 10) -> DataFrame:
    """Ten most frequent codes per (year, state), described after aggregation."""
    counts = (
        staged.where(F.col("diag_princ").isNotNull())
        .groupBy("year", "state", "diag_princ")
        .agg(F.count(F.lit(1)).alias("cases"), F.count_if(F.col("morte") == 1).alias("deaths"))
    )
    ranked = top_within(counts, ["year", "state"], [F.desc("cases"), F.asc("diag_princ")], k)
    return ranked.select(
        "year", "state", "rank", "diag_princ", lookup.description("diag_princ").alias("description"),
        "cases", "deaths",
    )


def diagnosis_totals_all_years(staged: DataFrame, lookup: ChapterLookup) -> DataFrame:
    """National headline measures per code, described after aggregation."""
    s = summarize(staged, ["diag_princ"])
    return s.select("diag_princ", lookup.description("diag_princ").alias("description"), *HEADLINE)


def length_category_distribution(enriched: DataFrame) -> DataFrame:
    """Cases per stay category and their share within each (year, state)."""
    counts = enriched.groupBy("year", "state", "length_category").agg(F.count(F.lit(1)).alias("cases"))
    total = F.sum("cases").over(Window.partitionBy("year", "state"))
    return counts.select("year", "state", "length_category", "cases", (F.col("cases") / total).alias("share"))


def principal_secondary_pairs(raw: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent (principal, secondary) code pairs."""
    pairs = raw.where(
        F.col("DIAG_PRINC").isNotNull() & F.col("DIAG_SECUN").isNotNull() & (F.col("DIAG_SECUN") != "0000")
    ).groupBy(F.col("DIAG_PRINC").alias("diag_princ"), F.col("DIAG_SECUN").alias("diag_secun")).agg(
        F.count(F.lit(1)).alias("cases")
    )
    order = [F.desc("cases"), F.asc("diag_princ"), F.asc("diag_secun")]
    best = pairs.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "diag_princ", "diag_secun", "cases"
    )


def cause_of_death_agreement(typed: DataFrame, lookup: ChapterLookup) -> DataFrame:
    """Per chapter: deaths, deaths with a recorded cause, and how often it equals the diagnosis."""
    deaths = typed.where(F.col("morte") == 1)
    has_cause = F.col("CID_MORTE").isNotNull() & (F.col("CID_MORTE") != "0000")
    agree = has_cause & (F.upper(trimmed("CID_MORTE")) == F.upper(trimmed("DIAG_PRINC")))
    per_code = deaths.groupBy("DIAG_PRINC").agg(
        F.count(F.lit(1)).alias("deaths"), F.count_if(has_cause).alias("with_cause"), F.count_if(agree).alias("agree")
    )
    per_chapter = per_code.groupBy(lookup.chapter("DIAG_PRINC").alias("chapter")).agg(
        F.sum("deaths").alias("deaths"), F.sum("with_cause").alias("with_cause"), F.sum("agree").alias("agree")
    )
    return per_chapter.select(
        "chapter", "deaths", "with_cause", "agree",
        F.when(F.col("with_cause") > 0, F.col("agree") / F.col("with_cause")).alias("agree_share"),
    )


def unmatched_diagnosis_codes(staged: DataFrame, lookup: ChapterLookup) -> DataFrame:
    """Distinct codes in no chapter range with their row counts (lookup after counting)."""
    counts = (
        staged.where(F.col("diag_princ").isNotNull())
        .groupBy("diag_princ")
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    return counts.where(lookup.description("diag_princ").isNull()).select(
        "diag_princ", F.substring("diag_princ", 1, 3).alias("prefix"), "cases"
    )


# One upper-case letter, two digits and an optional third digit.
WELL_FORMED_CODE = r"^[A-Z][0-9]{2}[0-9]?\z"


def malformed_diagnosis_codes(raw: DataFrame) -> DataFrame:
    """Codes not in the plain form, with counts and the cleaned form when one exists."""
    code = F.col("DIAG_PRINC")
    counts = (
        raw.where(code.isNotNull() & ~code.rlike(WELL_FORMED_CODE))
        .groupBy(code.alias("diag_princ"))
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    cleaned = F.upper(trimmed("diag_princ"))
    return counts.select("diag_princ", "cases", F.when(cleaned.rlike(WELL_FORMED_CODE), cleaned).alias("cleaned"))


CUBE_COLUMNS = ("year", "state", "description", "sexo")


def admissions_cube(staged: DataFrame, lookup: ChapterLookup) -> DataFrame:
    """Subtotals by every combination of year, state, chapter description and sex.

    ``split_by`` names the columns that a row is split by, and is empty for the grand
    total; the other columns are null. All 16 combinations are worked out from one
    aggregate of the admissions, which has a row per code, state, year and sex at most.
    """
    finest = staged.groupBy("year", upper_state(), "diag_princ", "sexo").agg(*measure_aggregates())
    sums = [c for c in finest.columns if c not in ("year", "state", "diag_princ", "sexo")]
    described = finest.withColumn("description", lookup.description("diag_princ"))
    used = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_COLUMNS))
    cube = described.cube(*CUBE_COLUMNS).agg(used.alias("split_by"), *(F.sum(c).alias(c) for c in sums))
    return cube.select(
        "split_by", *CUBE_COLUMNS, "cases", "deaths", mortality_pct().alias("mortality_pct"), avg_days().alias("avg_days"),
        total_cost().alias("total_cost"),
    )

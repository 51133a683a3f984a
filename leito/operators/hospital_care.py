"""Reports on stays, bed use and outcomes across hospitals, and on unusual diagnoses.

Each report aggregates the admissions first, with partial sums before the shuffle,
so a hospital, municipality or diagnosis with a large share of the rows moves a few
partial rows per task. Windows only see the aggregated rows.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leito.functions.digests import record_digest
from leito.functions.measures import age_band, to_cents, trimmed, yyyymmdd_date
from leito.operators.marts import total_cost
from leito.operators.staging import with_typed_measures
from leito.operators.summaries import CONTINUATION_RECORD, summarize, upper_state
from leito.schemas import ADMISSION_COLUMNS
from leito.sources.chapters import ChapterLookup

# A month raises an alert from this many cases on, above the mean of earlier years
# by this many standard deviations.
ALERT_CASES = 100
ALERT_DEVIATIONS = 1.96
# Evidence of doubled odds of death from which a hospital's month is an alert.
CUSUM_LIMIT = 4.5


def _distinct_records(raw: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the records with an authorization number, exact repeats once, measures as numbers."""
    record = record_digest(ADMISSION_COLUMNS).alias("record")
    return with_typed_measures(raw.where(F.col("N_AIH").isNotNull()).select(record, "N_AIH", *columns).distinct())


def whole_stays(raw: DataFrame) -> DataFrame:
    """One row per authorization number: the length, cost and outcome of the whole stay.

    Long stays are billed in several records under one number. Exact repeats of a
    record count once. A stay ends in death if any of its records does.
    """
    records = _distinct_records(raw, "IDENT", "DT_INTER", "DT_SAIDA", "DIAS_PERM", "VAL_TOT", "MORTE")
    stays = records.groupBy(F.col("N_AIH").alias("n_aih")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("IDENT") == CONTINUATION_RECORD).alias("continuations"),
        F.min(yyyymmdd_date("DT_INTER")).alias("admitted"),
        F.max(yyyymmdd_date("DT_SAIDA")).alias("discharged"),
        F.sum("dias_perm").alias("days"),
        F.sum(to_cents("val_tot")).alias("cost_cents"),
        (F.count_if(F.col("morte") == 1) > 0).alias("died"),
    )
    return stays.select(
        "n_aih", "records", "continuations", "admitted", "discharged", "days", total_cost().alias("total_cost"), "died"
    )


def stay_survival_curves(raw: DataFrame, lookup: ChapterLookup) -> DataFrame:
    """Chance of still being in hospital after each day of a stay, per diagnosis chapter.

    A stay ends in death or in discharge. ``in_hospital`` is the product, over the days
    so far, of the share of patients at risk who stay on; ``died`` and ``went_home`` are
    the chances of either end by that day, and the three add up to 1. Patients without a
    known outcome count as at risk until their last day and say nothing about later
    ones. The records of a split stay are joined first; its chapter is that of its
    earliest record. Days on which no stay ends have no row; stays without a length, or
    with a negative one, are left out.
    """
    earliest = F.min(F.struct(yyyymmdd_date("DT_INTER"), lookup.description("DIAG_PRINC").alias("description")))
    stays = _distinct_records(raw, "DT_INTER", "DIAG_PRINC", "DIAS_PERM", "MORTE").groupBy("N_AIH").agg(
        earliest["description"].alias("description"),
        F.sum("dias_perm").alias("day"),
        (F.count_if(F.col("morte") == 1) > 0).alias("death"),
        (F.count_if(F.col("morte").isin(0, 1)) > 0).alias("known"),
    )
    days = stays.where("day >= 0").groupBy("description", "day").agg(
        F.count(F.lit(1)).alias("last_days"),
        F.count_if("death").alias("deaths"),
        F.count_if(F.col("known") & ~F.col("death")).alias("discharges"),
    )
    by_day = Window.partitionBy("description").orderBy("day")
    up_to_day = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = F.sum("last_days").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    curves = days.withColumn("at_risk", at_risk).withColumn(
        "in_hospital", F.product(1 - (F.col("deaths") + F.col("discharges")) / F.col("at_risk")).over(up_to_day)
    )
    before = curves.withColumn("before", F.lag("in_hospital", 1, 1.0).over(by_day))
    ended = {
        name: F.sum(F.col("before") * F.col(count) / F.col("at_risk")).over(up_to_day).alias(name)
        for name, count in (("died", "deaths"), ("went_home", "discharges"))
    }
    return before.select("description", "day", "at_risk", "deaths", "discharges", "in_hospital", *ended.values())


def patient_flows(typed: DataFrame) -> DataFrame:
    """Cases, deaths and cost per (year, home municipality, hospital municipality).

    ``share`` is the part of the home municipality's cases of that year. Records
    without either municipality are left out.
    """
    rows = typed.select(
        "year", trimmed("MUNIC_RES").alias("munic_res"), trimmed("MUNIC_MOV").alias("munic_mov"),
        "dias_perm", "val_tot", "morte",
    ).dropna(subset=["munic_res", "munic_mov"])
    flows = summarize(rows, ["year", "munic_res", "munic_mov"], measures=["cases", "deaths", "total_cost"])
    residents = F.sum("cases").over(Window.partitionBy("year", "munic_res"))
    return flows.withColumn("share", F.col("cases") / residents)


def hospital_peak_occupancy(raw: DataFrame) -> DataFrame:
    """Patient-days, the most beds in use on one day, and that day, per hospital and month.

    A stay uses a bed from its admission to the day before its discharge. Stays
    aren't spread out into days: arrivals less departures are added up per hospital
    and day, and their running sum is the number of beds in use until the next change.
    """
    stays = raw.select(
        F.col("CNES").alias("cnes"), yyyymmdd_date("DT_INTER").alias("first"), yyyymmdd_date("DT_SAIDA").alias("end")
    ).where(F.col("cnes").isNotNull() & (F.col("end") > F.col("first")))
    moves = F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("change")),
    )
    changes = (
        stays.select("cnes", F.explode(moves).alias("move"))
        .groupBy("cnes", F.col("move.day").alias("day"))
        .agg(F.sum("move.change").alias("change"))
    )
    by_day = Window.partitionBy("cnes").orderBy("day")
    level = changes.select(
        "cnes", "day", F.sum("change").over(by_day).alias("beds"), F.lead("day").over(by_day).alias("until")
    ).where("beds > 0")
    months = F.sequence(F.trunc("day", "month"), F.date_sub("until", 1), F.expr("interval 1 month"))
    parts = level.select("cnes", "day", "until", "beds", F.explode(months).alias("month")).select(
        "cnes", "month", "beds",
        F.greatest("day", "month").alias("day"),
        F.least(F.col("until"), F.add_months("month", 1)).alias("until"),
    )
    fullest = F.min(F.struct((-F.col("beds")).alias("free"), "day"))
    return (
        parts.groupBy("cnes", "month")
        .agg(F.sum(F.col("beds") * F.date_diff("until", "day")).alias("patient_days"), fullest.alias("fullest"))
        .select(
            "cnes", F.date_format("month", "yyyyMM").alias("month"), "patient_days",
            (-F.col("fullest.free")).alias("peak_patients"), F.col("fullest.day").alias("peak_day"),
        )
    )


def counts_with_risk(typed: DataFrame, lookup: ChapterLookup, keys: list[Column]) -> DataFrame:
    """Cases and deaths per ``keys`` and group of like patients, with the group's ``risk``.

    Patients are alike by year, age band, sex and diagnosis chapter; their risk is the
    mortality of all of them, wherever treated. Records without a hospital or a 0 or 1
    for death are left out.
    """
    group = ["year", "age_band", "sexo", "description"]
    known = typed.where(F.col("morte").isin(0, 1) & F.col("CNES").isNotNull()).select(
        "year", age_band("idade").alias("age_band"), F.col("SEXO").alias("sexo"),
        lookup.description("DIAG_PRINC").alias("description"), "morte", F.struct(*keys).alias("keys"),
    )
    counts = known.groupBy(*group, "keys").agg(F.count(F.lit(1)).alias("cases"), F.sum("morte").alias("deaths"))
    alike = Window.partitionBy(*group)
    risk = F.sum("deaths").over(alike) / F.sum("cases").over(alike)
    return counts.select("year", "keys.*", "cases", "deaths", risk.alias("risk"))


def hospital_standardized_mortality(typed: DataFrame, lookup: ChapterLookup) -> DataFrame:
    """Deaths of each hospital and year against those expected from its patients' risks.

    ``smr`` is deaths over expected deaths, null where none are expected.
    """
    counts = counts_with_risk(typed, lookup, [upper_state(), F.col("CNES").alias("cnes")])
    hospitals = counts.withColumn("expected", F.col("cases") * F.col("risk")).groupBy("year", "state", "cnes").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"), F.sum("expected").alias("expected_deaths")
    )
    ratio = F.when(F.col("expected_deaths") > 0, F.col("deaths") / F.col("expected_deaths"))
    return hospitals.withColumn("smr", ratio)


def hospital_mortality_cusum(typed: DataFrame, lookup: ChapterLookup, limit: float = CUSUM_LIMIT) -> DataFrame:
    """Monthly evidence that a hospital's patients die more often than their risks explain.

    A month's ``score`` weighs doubled odds of death against the expected ones. ``cusum``
    adds the scores up and never falls below 0, so that good months can't hide a later
    drift; from ``limit`` on it is an alert. A month belongs to the discharge, and months
    without records are passed over. The running sum needs no loop: it is the total so
    far less the lowest total before, if that is below 0.
    """
    month = F.date_format(yyyymmdd_date("DT_SAIDA"), "yyyyMM").alias("month")
    counts = counts_with_risk(typed, lookup, [F.col("CNES").alias("cnes"), month]).where("month is not null")
    months = counts.groupBy("cnes", "month").agg(
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
        F.sum(F.col("cases") * F.col("risk")).alias("expected_deaths"),
        (F.sum("deaths") * log(2) - F.sum(F.col("cases") * F.log1p("risk"))).alias("score"),
    )
    so_far = Window.partitionBy("cnes").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = months.withColumn("total", F.sum("score").over(so_far))
    cusum = F.col("total") - F.least(F.lit(0.0), F.min("total").over(so_far))
    return totals.withColumn("cusum", cusum).select(*months.columns, "cusum", (F.col("cusum") >= limit).alias("alert"))


def diagnosis_surge_alerts(raw: DataFrame, min_cases: int = ALERT_CASES) -> DataFrame:
    """Diagnoses that take an unusual share of a month's discharges for the season.

    A three-character code's share is compared with its shares in the same calendar
    month of all earlier years that have discharges; at least two are needed. A year
    without the code counts with share 0.
    """
    discharged, code = yyyymmdd_date("DT_SAIDA"), F.upper(trimmed("DIAG_PRINC"))
    counts = (
        raw.select(F.trunc(discharged, "month").alias("month"), code.alias("code"))
        .where(F.col("month").isNotNull() & (F.length("code") >= 3))
        .groupBy(F.substring("code", 1, 3).alias("code"), "month")
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    shares = counts.select(
        "code", "month", F.month("month").alias("season"), "cases",
        (F.col("cases") / F.sum("cases").over(Window.partitionBy("month"))).alias("share"),
    )
    earlier = Window.partitionBy("code", "season").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = shares.select(
        "*",
        (F.dense_rank().over(Window.partitionBy("season").orderBy("month")) - 1).alias("years"),
        F.count("share").over(earlier).alias("present"),
        F.coalesce(F.avg("share").over(earlier), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop("share").over(earlier), F.lit(0.0)).alias("spread"),
    ).where("years >= 2")
    # Years without the code are added to mean and variance as so many zeros.
    part = F.col("present") / F.col("years")
    squares = F.col("present") * (F.col("spread") + F.col("mean") * F.col("mean") * (1 - part))
    limits = known.withColumn("expected", F.col("mean") * part).withColumn(
        "upper_limit", F.col("expected") + ALERT_DEVIATIONS * F.sqrt(squares / (F.col("years") - 1))
    )
    alert = (F.col("cases") >= min_cases) & (F.col("share") > F.col("upper_limit") + 1e-9)
    return limits.select(
        "code", F.date_format("month", "yyyyMM").alias("month"), "cases", "share", "expected", "upper_limit",
        alert.alias("alert"),
    )

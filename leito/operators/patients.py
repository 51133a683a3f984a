"""Stays of the same person, found without a person number.

Records carry a birth date, sex, postal code and municipality, which identify a person
closely enough, typing errors aside. Stays are matched on the birth date together with
the other values, so that even a postal code with a third of all records is spread over
many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leito.functions.digests import record_digest
from leito.functions.measures import trimmed, yyyymmdd_date

DIED = "1"
READMISSION_DAYS = 30
EIGHT_DIGITS = r"^[0-9]{8}\z"


def _without_each_digit(c: str) -> list[Column]:
    """The eight-digit value with one digit blanked, for each place in turn."""
    return [F.concat(F.substring(c, 1, i), F.lit("?"), F.substring(c, i + 2, 8)) for i in range(8)]


def patient_readmissions(raw: DataFrame, max_days: int = READMISSION_DAYS) -> DataFrame:
    """Stays that begin 1 to ``max_days`` days after an earlier stay of the same person ended.

    Two records are of one person when sex and municipality agree, and birth date and
    postal code do but for one digit at most. One row per stay: n_aih, previous_aih (the
    stay that ended last before it) and the days between. Records that lack one of the
    four values, or valid dates in order, are left out; after a death no stay follows.

    With one wrong digit, one half of the digits is still right: stays are dealt out twice,
    by either half. There, the other half is equal once the wrong digit is blanked. Stays
    alike in such a form are put in order of time, and each admission looks back to the last
    discharge, so that the work grows with the stays and not with the pairs of them.
    """
    first, last = yyyymmdd_date("DT_INTER"), yyyymmdd_date("DT_SAIDA")
    one, two = (F.concat(F.substring("NASC", i, 4), F.substring("CEP", i, 4)) for i in (1, 5))
    halves = F.array(
        F.struct(F.lit(1).alias("half"), one.alias("right"), two.alias("rest")),
        F.struct(F.lit(2).alias("half"), two.alias("right"), one.alias("rest")),
    )
    alike = ["sex", "home", "half", "right"]
    stays = raw.where(
        F.col("NASC").rlike(EIGHT_DIGITS) & F.col("CEP").rlike(EIGHT_DIGITS) & F.col("SEXO").isNotNull()
        & F.col("MUNIC_RES").isNotNull() & F.col("N_AIH").isNotNull() & (first <= last)
    ).select(
        F.col("SEXO").alias("sex"), F.col("MUNIC_RES").alias("home"), F.inline(halves), F.col("N_AIH").alias("n_aih"),
        F.unix_date(first).alias("admitted"), F.unix_date(last).alias("discharged"),
        F.coalesce(trimmed("MORTE") == DIED, F.lit(False)).alias("died"),
    ).repartition(*alike)
    # Each stay is an admission and, unless the patient died, a discharge that others can follow.
    days = F.when(F.col("died"), F.array("admitted")).otherwise(F.array("admitted", "discharged"))
    events = stays.select(*alike, "rest", "n_aih", "admitted", F.posexplode(days).alias("ends", "day"))
    ends = F.col("ends") == 1
    earlier = Window.partitionBy(*alike).orderBy("day", "ends").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*alike).orderBy(F.desc("day"), F.desc("ends")).rowsBetween(Window.unboundedPreceding, -1)
    near = events.select(
        "*",
        F.last(F.when(ends, F.col("day")), ignorenulls=True).over(earlier).alias("last_discharge"),
        F.last(F.when(~ends, F.col("day")), ignorenulls=True).over(later).alias("next_admission"),
    ).where(F.when(ends, F.col("next_admission") - F.col("day")).otherwise(F.col("day") - F.col("last_discharge")) <= max_days)

    persons = near.select(
        *alike, F.explode(F.array(*_without_each_digit("rest"))).alias("form"), "n_aih", "admitted", "ends", "day"
    )
    so_far = Window.partitionBy(*alike, "form").orderBy("day", "ends", "admitted", F.desc("n_aih")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    discharge = F.struct(F.col("day").alias("discharged"), (-F.col("admitted")).alias("order"), F.col("n_aih").alias("previous_aih"))
    found = persons.withColumn("before", F.last(F.when(ends, discharge), ignorenulls=True).over(so_far))
    # Where the last discharge has the stay's own number, the last one with another number counts.
    other = F.col("before.previous_aih") != F.col("n_aih")
    found = found.withColumn("before_that", F.last(F.when(ends & other, F.col("before")), ignorenulls=True).over(so_far))
    previous = found.where(~ends).select("n_aih", "admitted", F.when(other, F.col("before")).otherwise(F.col("before_that")).alias("b"))
    gap = F.col("admitted") - F.col("b.discharged")
    nearest = F.min(F.struct(gap.alias("days"), "b.order", "b.previous_aih")).alias("nearest")
    return previous.where(gap <= max_days).groupBy("n_aih").agg(nearest).select(
        "n_aih", "nearest.previous_aih", F.col("nearest.days").cast("long").alias("days")
    )


def hospital_transfers(raw: DataFrame) -> DataFrame:
    """How many patients each hospital passes on to each other one per year, and how many die there.

    A stay is a transfer when the same person (birth date, sex and postal code as
    written) was discharged alive from another hospital, under another authorization
    number, on the day of admission or the day before, from a stay that began
    earlier. Of several such stays the one that ended last counts, then the one that
    began last, then the smallest hospital code. Exact repeats of a record count once;
    records that lack one of these values, or valid dates in order, are left out.
    """
    first, last = yyyymmdd_date("DT_INTER"), yyyymmdd_date("DT_SAIDA")
    person = ["NASC", "SEXO", "CEP"]
    stays = (
        raw.dropna(subset=["N_AIH", "CNES", *person])
        .where(first <= last)
        .select(
            *person, "N_AIH", "CNES", first.alias("admitted"), last.alias("discharged"), trimmed("MORTE").alias("outcome"),
            record_digest(raw.columns).alias("record"),
        )
    )
    # Repeats of an earlier stay change nothing but the work; those of a transfer are found among the transfers.
    before = stays.where("outcome = '0'").select(
        *person, F.col("N_AIH").alias("from_aih"), F.col("CNES").alias("from_cnes"), F.col("admitted").alias("from_admitted"),
        F.col("discharged").alias("from_discharged"),
    ).distinct()
    days = F.explode(F.array("from_discharged", F.date_add("from_discharged", 1)))
    pairs = stays.join(before.withColumn("admitted", days), [*person, "admitted"]).where(
        "N_AIH <> from_aih and CNES <> from_cnes and from_admitted < admitted"
    )
    latest = F.min(
        F.struct((-F.unix_date("from_discharged")).alias("a"), (-F.unix_date("from_admitted")).alias("b"), "from_cnes")
    )
    transfers = pairs.groupBy("record", "CNES", "admitted", "outcome").agg(latest.alias("latest"))
    return transfers.groupBy(
        F.year("admitted").cast("long").alias("year"), F.col("latest.from_cnes").alias("from_cnes"), F.col("CNES").alias("to_cnes")
    ).agg(F.count(F.lit(1)).alias("transfers"), F.count_if(F.col("outcome") == DIED).alias("deaths"))

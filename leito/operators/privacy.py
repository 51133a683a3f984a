"""Extracts of single records that don't single anybody out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leito.functions.digests import record_digest
from leito.functions.measures import age_band
from leito.operators.distribution import null_safe_join
from leito.operators.staging import staged_columns

# Fewest records that may share year, sex, age band and place.
MIN_GROUP = 5
# Groups whose place is sent to every task; more are joined with a shuffle.
MAX_BROADCAST_PLACES = 200_000


def deidentified_extract(raw: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Records with year, sex, age band and a place that at least ``min_group`` of them share.

    The place is the municipality of residence where enough records share all four
    values. The rest get the municipality's state code, and are grouped anew among
    themselves; those still in too small a group get no place, and what is too small
    even then is left out. Exact repeats of a record count once. Which place a group
    gets is worked out from the sizes of the groups, not from single records.
    """
    records = raw.select(*staged_columns(), record_digest(raw.columns).alias("record")).select(
        "year", "sexo", age_band("idade").alias("age_band"), "munic_res", "diag_princ", "dias_perm", "morte", "record"
    ).distinct()
    person = ["year", "sexo", "age_band"]
    sizes = records.groupBy(*person, "munic_res").agg(F.count(F.lit(1)).alias("size"))
    state = F.substring("munic_res", 1, 2)
    small = F.col("size") < min_group
    of_state = F.sum(F.when(small, F.col("size"))).over(Window.partitionBy(*person, small, state))
    sizes = sizes.withColumn("state_size", of_state)
    smaller = small & (F.col("state_size") < min_group)
    of_rest = F.sum(F.when(smaller, F.col("size"))).over(Window.partitionBy(*person, smaller))
    places = (
        sizes.withColumn("rest_size", of_rest)
        .where(~smaller | (F.col("rest_size") >= min_group))
        .select(*person, "munic_res", F.when(~small, F.col("munic_res")).when(~smaller, state).alias("place"))
        .checkpoint(eager=True)
    )
    few = places.count() <= MAX_BROADCAST_PLACES
    placed = null_safe_join(records, places, [*person, "munic_res"], broadcast_right=few)
    return placed.select(*person, "place", "diag_princ", "dias_perm", "morte")

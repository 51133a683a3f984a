"""Municipalities: regions of care, admissions that primary care could have avoided."""

from __future__ import annotations

from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leito.functions.measures import trimmed

# A region must treat this percentage of its residents' cases itself.
KEPT_PERCENT = 80

# Diagnoses whose admissions good primary care avoids: ranges of three-character
# codes, bounds included, and single four-character codes.
PREVENTABLE_RANGES = (
    "A00-A09 A15-A19 A33-A37 A46 A50-A53 A95 B05-B06 B16 B26 B50-B54 B77 D50 E10-E14 E40-E46 E50-E64 E86 "
    "G40-G41 G45-G46 H66 I00-I02 I10-I11 I20 I50 I63-I67 I69 J00-J03 J06 J13-J14 J20-J21 J31 J40-J47 J81 "
    "K25-K28 L01-L04 L08 N10-N12 N30 N34 N70-N73 N75-N76 O23"
).split()
PREVENTABLE_CODES = "G000 J153 J154 J158 J159 J181 K920 K921 K922 N390 P350".split()


def is_preventable(diagnosis: Column) -> Column:
    """Whether a diagnosis, spaces and letter case aside, is one that primary care avoids; false for null."""
    code = F.upper(trimmed(diagnosis))
    prefix = F.substring(code, 1, 3)
    ranges = [prefix.between(bounds[:3], bounds[-3:]) for bounds in PREVENTABLE_RANGES]
    return F.coalesce(reduce(or_, ranges, code.isin(PREVENTABLE_CODES)), F.lit(False))


def preventable_admissions(raw: DataFrame) -> DataFrame:
    """Cases per year and municipality of residence, and the share that primary care could have avoided."""
    counts = raw.groupBy("year", trimmed("MUNIC_RES").alias("munic_res")).agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(is_preventable(F.col("DIAG_PRINC"))).alias("preventable")
    )
    return counts.withColumn("share", F.col("preventable") / F.col("cases"))


def catchment_regions(flows: DataFrame, kept_percent: int = KEPT_PERCENT) -> DataFrame:
    """Group municipalities until every region treats most of its residents' cases itself.

    ``flows`` has munic_res, munic_mov and cases. Every municipality starts as a region of
    its own. In each round, every region that treats too few of its residents' cases joins
    the other region that treats most of them, the one with the smaller name on a tie; all
    joins of a round are made together. A region is named after its smallest code.
    One row per municipality: munic, region, region_cases (of its residents) and
    kept_share (null without cases).

    The cases are counted on the executors. The driver only keeps each municipality's
    region: municipality codes have six digits, and a country has some thousands.
    """
    spark = flows.sparkSession
    flows = flows.groupBy("munic_res", "munic_mov").agg(F.sum("cases").alias("cases")).checkpoint(eager=True)
    codes = flows.select(F.explode(F.array("munic_res", "munic_mov")).alias("munic")).distinct()
    region = {row["munic"]: row["munic"] for row in codes.toLocalIterator()}
    while True:
        totals = _region_totals(flows, _as_table(spark, region)).checkpoint(eager=True)
        joins = totals.where(F.col("kept") * 100 < F.col("region_cases") * kept_percent).select("region", "largest").collect()
        if not joins:
            break
        region = _joined(region, [(row["region"], row["largest"]) for row in joins])
    share = F.when(F.col("region_cases") > 0, F.col("kept") / F.col("region_cases"))
    return _as_table(spark, region).join(F.broadcast(totals), "region", "left").select(
        "munic", "region", F.coalesce("region_cases", F.lit(0)).alias("region_cases"), share.alias("kept_share")
    )


def _as_table(spark: SparkSession, region: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"munic": pa.array(region, pa.string()), "region": pa.array(region.values(), pa.string())}))


def _region_totals(flows: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region with cases: its residents' cases, those it keeps, and the other region that treats most."""
    home = F.broadcast(regions.select(F.col("munic").alias("munic_res"), "region"))
    care = F.broadcast(regions.select(F.col("munic").alias("munic_mov"), F.col("region").alias("treated_in")))
    between = flows.join(home, "munic_res").join(care, "munic_mov").groupBy("region", "treated_in").agg(F.sum("cases").alias("cases"))
    inside = F.col("region") == F.col("treated_in")
    largest = F.min(F.when(~inside, F.struct((-F.col("cases")).alias("less"), "treated_in")))
    return between.groupBy("region").agg(
        F.sum("cases").alias("region_cases"),
        F.sum(F.when(inside, F.col("cases")).otherwise(0)).alias("kept"),
        largest.getField("treated_in").alias("largest"),
    )


def _joined(region: dict[str, str], joins: list[tuple[str, str]]) -> dict[str, str]:
    """Regions after all ``joins``; chains and circles of them become one region."""
    name = {r: r for r in region.values()}

    def find(r: str) -> str:
        while name[r] != r:
            name[r] = name[name[r]]
            r = name[r]
        return r

    for a, b in joins:
        low, high = sorted((find(a), find(b)))
        name[high] = low
    return {munic: find(r) for munic, r in region.items()}

"""The risk of dying in hospital, estimated from what is known on arrival."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leito.functions.measures import age_band, parse_long, trimmed

# Buckets that feature values are hashed to.
BUCKETS = 1 << 16
# How strongly a value's effect is drawn towards none: one known from few records stays small.
PRIOR_RECORDS = 4.0
# Risks are kept this far from 0 and 1.
MARGIN = 1e-6


def arrival_features() -> list[Column]:
    """What is known of a patient on arrival, as categories; null where unknown."""
    diagnosis = F.upper(trimmed("DIAG_PRINC"))
    return [
        F.substring(diagnosis, 1, 1).alias("diagnosis_letter"),
        F.substring(diagnosis, 1, 3).alias("diagnosis"),
        age_band(parse_long("IDADE")).cast("string").alias("age_band"),
        trimmed("SEXO").alias("sex"),
        trimmed("RACA_COR").alias("race"),
        F.substring(trimmed("MUNIC_RES"), 1, 2).alias("home_state"),
        trimmed("CAR_INT").alias("character"),
        trimmed("ESPEC").alias("specialty"),
        F.substring(trimmed("DT_INTER"), 5, 2).alias("month"),
    ]


def death_risk_scores(raw: DataFrame) -> DataFrame:
    """Estimated risk of death of every admission of the latest year, learned from the years before.

    A logistic regression over hashed categories. Admissions that are alike in all of them
    are counted first and enter the training as one row with a weight. Gives
    source_key, n_aih, morte and risk; records without a 0 or 1 for death are left out.
    Without earlier years, or with one outcome only, everybody gets the earlier share
    of deaths, smoothed by one record of each outcome.
    """
    known = raw.withColumn("morte", trimmed("MORTE")).where(F.col("morte").isin("0", "1"))
    latest = known.agg(F.max("year")).first()[0]
    features = arrival_features()
    names = known.select(*features).columns
    columns = [F.col("morte").cast("long").alias("died"), *features]
    learnt = known.where(F.col("year") < latest).select(*columns).groupBy("died", *names).agg(F.count(F.lit(1)).cast("double").alias("records"))
    learnt = learnt.checkpoint(eager=True)
    total, deaths = learnt.agg(F.coalesce(F.sum("records"), F.lit(0.0)), F.coalesce(F.sum(F.col("records") * F.col("died")), F.lit(0.0))).first()
    scored = known.where(F.col("year") == latest).select("source_key", F.col("N_AIH").alias("n_aih"), *columns)
    if 0 < deaths < total:
        hasher = FeatureHasher(inputCols=names, outputCol="features", numFeatures=BUCKETS)
        model = LogisticRegression(
            labelCol="died", weightCol="records", regParam=PRIOR_RECORDS / total, standardization=False, maxIter=50
        ).fit(hasher.transform(learnt))
        scored = model.transform(hasher.transform(scored))
        risk = vector_to_array("probability")[1]
    else:
        risk = F.lit((deaths + 1) / (total + 2))
    bounded = F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), risk))
    return scored.select("source_key", "n_aih", F.col("died").alias("morte"), bounded.alias("risk"))

"""Fatality risk: the chance that a person in a crash is killed.

A logistic regression over person attributes (type, age, gender, restraint
and helmet use, alcohol result) and attributes of the person's own unit (unit
type, body style, model year, contributing factor).  Labels are free text, so
they are hashed into a feature vector of fixed width: the model does not grow
with the vocabulary, and no label travels through the driver.

Persons are deduplicated on their key first, since re-sent copies would
otherwise weigh twice.  A deterministic hash of the person key holds out one
person in five; the held-out AUC is reported with the scores so that a
retrained model can be compared with the last one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import normalize_label
from crashlens.operators.joins import UNIT_KEY
from crashlens.storage import ensure_checkpoint_dir, fresh_shared_path

PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
PERSON_CATEGORIES = ("PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID")
UNIT_CATEGORIES = ("UNIT_DESC_ID", "VEH_BODY_STYL_ID", "CONTRIB_FACTR_1_ID")
CATEGORIES = PERSON_CATEGORIES + UNIT_CATEGORIES
NUMERIC = ("age", "age_unknown", "model_year", "model_year_unknown")
HOLDOUT_BUCKETS = 5
#: Width of the hashed feature vector.
FEATURES = 1 << 13


@dataclass
class RiskModel:
    """The fitted stages and the area under the ROC curve on held-out persons."""

    stages: PipelineModel
    holdout_auc: float


def person_features(persons: DataFrame, units: DataFrame) -> DataFrame:
    """One row per person with the label, model inputs and a hold-out flag."""
    people = persons.dropDuplicates(list(PERSON_KEY)).select(
        *PERSON_KEY, "PRSN_INJRY_SEV_ID", "PRSN_AGE", *PERSON_CATEGORIES
    )
    vehicles = units.dropDuplicates(list(UNIT_KEY)).select(*UNIT_KEY, "VEH_MOD_YEAR", *UNIT_CATEGORIES)
    joined = people.join(vehicles, list(UNIT_KEY), "left")
    age_known = F.col("PRSN_AGE") >= 1
    year_known = F.col("VEH_MOD_YEAR").between(1900, 2100)
    return joined.select(
        *PERSON_KEY,
        (F.col("PRSN_INJRY_SEV_ID") == "KILLED").cast("double").alias("label"),
        F.when(age_known, F.col("PRSN_AGE")).otherwise(0).cast("double").alias("age"),
        (~F.coalesce(age_known, F.lit(False))).cast("double").alias("age_unknown"),
        F.when(year_known, F.col("VEH_MOD_YEAR") - 2000).otherwise(0).cast("double").alias("model_year"),
        (~F.coalesce(year_known, F.lit(False))).cast("double").alias("model_year_unknown"),
        *[F.coalesce(normalize_label(c), F.lit("(missing)")).alias(c) for c in CATEGORIES],
        (F.pmod(F.xxhash64(*PERSON_KEY), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"),
    )


def train_fatality_model(features: DataFrame) -> RiskModel:
    """Fit on the training persons and measure AUC on the held-out ones.

    The model is saved to the shared folder and read back: a model fresh from
    training still holds its session, which tasks cannot be sent.
    """
    hasher = FeatureHasher(inputCols=[*NUMERIC, *CATEGORIES], outputCol="features", numFeatures=FEATURES)
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    path = fresh_shared_path(features.sparkSession, "fatality-model")
    Pipeline(stages=[hasher, regression]).fit(features.where(~F.col("held_out"))).save(path)
    stages = PipelineModel.load(path)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    return RiskModel(stages, float(auc.evaluate(stages.transform(features.where("held_out")))))


def score_persons(model: RiskModel, features: DataFrame) -> DataFrame:
    """Every person's predicted probability of being killed."""
    return model.stages.transform(features).select(
        *PERSON_KEY,
        F.col("label").cast("int").alias("killed"),
        vector_to_array("probability")[1].alias("kill_probability"),
        "held_out",
        F.lit(model.holdout_auc).alias("holdout_auc"),
    )


def fatality_risk_model(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Train the model and score every distinct person.

    The feature table feeds every training pass, evaluation and
    scoring, so it is checkpointed once to the shared folder instead of
    re-running its deduplication and join each time.
    """
    ensure_checkpoint_dir(persons.sparkSession)
    features = person_features(persons, units).checkpoint()
    return score_persons(train_fatality_model(features), features)

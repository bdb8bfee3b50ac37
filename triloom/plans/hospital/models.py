"""Readmission risk and claim cost models that train on data before a cutoff year and score the rest.

Both are generalized linear models with a few dozen features, which MLlib fits in a few passes over the data.
"""

from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.numbers import is_finite
from triloom.functions.times import SECONDS_PER_DAY
from triloom.operators.filters import filter_without_pushdown
from triloom.operators.joins import lookup_join
from triloom.plans.hospital.common import ids, start_year
from triloom.plans.hospital.readmissions import (
    TIMELINE_WINDOW,
    label_discharges,
    is_readmission_gap,
    build_timelines,
    with_gaps,
)
from triloom.sources.storage import checkpoint

CUTOFF_YEAR = 2022
ENCOUNTER_CLASSES = (
    "ambulatory",
    "outpatient",
    "wellness",
    "urgentcare",
    "emergency",
    "inpatient",
)
# Training usually converges within ten iterations. Reaching this limit is treated as a failure to converge.
HOPELESS_ITERATIONS = 200

_DAYS_PER_YEAR = 365.25
# exp(x) is a finite, positive double as long as abs(x) is within this bound.
_LARGEST_LOG = 700.0


def _class_index() -> Column:
    """Return the 1-based index of the class in ``ENCOUNTER_CLASSES``, ignoring case and spaces, or 0 if unknown."""
    normalized = F.lower(F.replace("encounterclass", F.lit(" ")))
    return F.coalesce(
        F.array_position(F.lit(list(ENCOUNTER_CLASSES)), normalized), F.lit(0)
    ).alias("class_no")


def _one_hot_encode_class() -> list[Column]:
    return [
        (F.col("class_no") == index).cast("int")
        for index in range(1, len(ENCOUNTER_CLASSES) + 1)
    ]


def _assemble_features(features: list[Column]) -> Column:
    values = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    return array_to_vector(F.array(*values)).alias("features")


def _log_days(seconds: Column) -> Column:
    return F.log1p(F.greatest(seconds, F.lit(0)) / SECONDS_PER_DAY)


def fit_risk_model(train: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression of ``readmitted`` on ``features``; raise ``ArithmeticError`` on non-convergence."""
    estimator = GeneralizedLinearRegression(
        family="binomial",
        regParam=0.01,
        maxIter=HOPELESS_ITERATIONS,
        predictionCol="risk",
    )
    model = estimator.fit(train.withColumn("label", F.col("readmitted").cast("double")))
    if model.summary.numIterations >= HOPELESS_ITERATIONS:
        raise ArithmeticError(
            f"The risk model did not converge in {HOPELESS_ITERATIONS} iterations"
        )
    return model


def score_readmission_risk(
    encounters: DataFrame, patients: DataFrame, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Return the readmission label and predicted risk for each discharge from the cutoff year onward.

    Fits a logistic regression on features known at discharge: encounter details, patient age, and the frequency
    and recency of earlier visits. If the training data does not contain both labels, no model is fitted and
    every risk is the Laplace-smoothed readmission rate (0.5 when there is no training data).
    """
    timelines = build_timelines(
        encounters, _class_index(), (F.col("reasoncode") != "").alias("has_reason")
    )
    readmission_flag = is_readmission_gap(F.col("gap_sec")).cast("int")
    history = with_gaps(timelines).withColumns(
        {"visit": F.lit(1), "comeback": readmission_flag}
    )
    running_counts = TIMELINE_WINDOW.with_sums(
        history, {"visits": "visit", "comebacks": "comeback"}
    )
    birth_epoch_day = F.unix_date(F.col("birthdate").try_cast("date")).alias("born_day")
    birthdates = patients.select(F.col("id").alias("patient_id"), birth_epoch_day)
    labeled = lookup_join(
        label_discharges(running_counts), birthdates, "patient_id", keys_from=timelines
    )

    age = (F.col("start_sec") / SECONDS_PER_DAY - F.col("born_day")) / _DAYS_PER_YEAR
    has_valid_age = age.between(0, 120)
    features = [
        *_one_hot_encode_class(),
        F.col("has_reason"),
        _log_days(F.col("stop_sec") - F.col("start_sec")),
        has_valid_age,
        F.when(has_valid_age, age),
        F.col("gap_sec").isNotNull(),
        _log_days(F.col("gap_sec")),
        F.log("visits"),
        F.col("comebacks") / (F.col("visits") + 2),
    ]
    cutoff_sec = int(datetime(cutoff_year, 1, 1, tzinfo=UTC).timestamp())
    is_before_cutoff = (F.col("stop_sec") < cutoff_sec).alias("is_past")
    dataset = checkpoint(
        labeled.select(
            "encounter_id", "readmitted", is_before_cutoff, _assemble_features(features)
        )
    )

    train = dataset.filter("is_past")
    test = dataset.filter("NOT is_past")
    n_train, n_readmitted = train.agg(F.count("*"), F.count_if("readmitted")).first()
    if n_readmitted in (0, n_train):
        return test.select(
            "encounter_id",
            "readmitted",
            F.lit((n_readmitted + 1) / (n_train + 2)).alias("risk"),
        )
    return (
        fit_risk_model(train)
        .transform(test)
        .select("encounter_id", "readmitted", "risk")
    )


def predict_claim_costs(
    encounters: DataFrame, procedures: DataFrame, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Predict the cost of each positive claim from the cutoff year onward, using its class and procedure count.

    Fits a ridge regression on log claim cost, with interactions between encounter class and procedure count.
    Unknown classes use only the terms shared by all classes.
    """
    claims = encounters.filter(
        is_finite("total_claim_cost") & (F.col("total_claim_cost") > 0)
    ).select(
        F.col("id").alias("encounter_id"),
        start_year(),
        _class_index(),
        "total_claim_cost",
    )
    procedure_counts = procedures.groupBy(*ids("encounter")).agg(
        F.count("*").alias("procedure_count")
    )
    dataset = checkpoint(
        filter_without_pushdown(claims, claims.start_year.isNotNull())
        .dropDuplicates(["encounter_id"])
        .join(procedure_counts, "encounter_id", "left")
        .fillna(0, "procedure_count")
    )

    shared_terms = [F.sign("procedure_count"), F.log1p("procedure_count")]
    interaction_terms = [
        flag * term
        for flag in _one_hot_encode_class()
        for term in (F.lit(1), *shared_terms)
    ]
    dataset = dataset.select(
        "*", _assemble_features([*shared_terms, *interaction_terms])
    )
    train = dataset.filter(F.col("start_year") < cutoff_year)
    test = dataset.filter(F.col("start_year") >= cutoff_year)
    output_cols = ["encounter_id", "procedure_count", "total_claim_cost"]
    if train.isEmpty():
        return train.select(*output_cols, F.lit(1.0).alias("predicted_cost"))
    model = GeneralizedLinearRegression(regParam=1e-3).fit(
        train.withColumn("label", F.log("total_claim_cost"))
    )
    clipped_log_cost = F.greatest(
        F.least("prediction", F.lit(_LARGEST_LOG)), F.lit(-_LARGEST_LOG)
    )
    return model.transform(test).select(
        *output_cols, F.exp(clipped_log_cost).alias("predicted_cost")
    )

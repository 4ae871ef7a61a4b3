"""Passenger summary statistics and feature encoding for the survival models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.coding import recode
from tabwright.functions.numbers import bucketize, truncate
from tabwright.operators.aggregates import target_rate
from tabwright.operators.distribution import Distribution
from tabwright.operators.imputation import impute_group_median, impute_mode
from tabwright.operators.profiles import describe
from tabwright.operators.reshape import union_all
from tabwright.operators.windows import forward_fill
from tabwright.runtime import run_concurrently
from tabwright.sources.tables import load_table

# Category encodings and bucket upper bounds that the survival models depend on.
SEX_CODES = {"male": 0, "female": 1}
PORT_CODES = {"S": 1, "C": 2, "Q": 3}
AGE_BAND_EDGES = (16, 32, 48, 64)
FARE_BAND_EDGES = (7.91, 14.454, 31, 99, 250)

FEATURES = ("pclass", "sex", "age_band", "embarked", "fare_band")


def encode_passengers(passengers: DataFrame) -> DataFrame:
    """Return ``passenger_id``, ``survived`` if present, and the encoded ``FEATURES``, imputed from this table only.

    Port is imputed with the mode and age with the median by sex and class. The fare band is forward-filled
    in ``passenger_id`` order. Values that cannot be imputed or encoded are null.
    """
    df = passengers.withColumn("sex", recode("sex", SEX_CODES))
    label_cols = ["survived"] if "survived" in df.columns else []
    bucketed = df.select(
        "passenger_id",
        *label_cols,
        "pclass",
        "sex",
        "age",
        "embarked",
        bucketize("fare", FARE_BAND_EDGES).alias("fare_band"),
    )
    fare_filled, impute_port, impute_age = run_concurrently(
        df.sparkSession,
        lambda: forward_fill(bucketed, "fare_band", "passenger_id"),
        lambda: impute_mode(df, "embarked"),
        lambda: impute_group_median(df, "age", ["sex", "pclass"]),
    )
    encoded_cols = {
        "age_band": bucketize(truncate("age"), AGE_BAND_EDGES),
        "embarked": recode("embarked", PORT_CODES),
    }
    return (
        impute_port(impute_age(fare_filled))
        .withColumns(encoded_cols)
        .select("passenger_id", *label_cols, *FEATURES)
    )


def encode_both_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the encoded training and test passengers, keyed by table name."""
    table_names = ("passengers", "passengers_test")
    tasks = [
        lambda name=name: encode_passengers(load_table(spark, data_dir, name))
        for name in table_names
    ]
    return dict(zip(table_names, run_concurrently(spark, *tasks)))


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five encoded features for training and test passengers: class, sex, age band, port and fare band."""
    return union_all(encode_both_tables(spark, data_dir))


def passenger_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric columns of the training passengers before imputation."""
    return describe(
        load_table(spark, data_dir, "passengers").drop("passenger_id")
    ).drop("ordinal", "data_type")


def passenger_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and outlier counts for age and fare."""
    return Distribution(
        load_table(spark, data_dir, "passengers"), ["age", "fare"]
    ).box_stats()


def passenger_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival counts, rates and ranks by sex, class, port and number of relatives aboard."""
    passengers = load_table(spark, data_dir, "passengers")
    return target_rate(
        passengers, ["sex", "pclass", "embarked", "parch", "sibsp"], "survived"
    ).selectExpr(
        "feature",
        "value",
        "n_positive AS n_survived",
        "n_negative AS n_died",
        "rate AS survival_rate",
        "int(rank)",
    )


JOBS = (
    passenger_features,
    passenger_summary_statistics,
    passenger_box_stats,
    passenger_survival_rates,
)

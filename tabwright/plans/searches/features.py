"""Feature engineering for the search ranking models."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.functions.coding import label_by_rules
from tabwright.functions.dates import parse_timestamp
from tabwright.functions.expressions import quoted
from tabwright.functions.numbers import clip_log10
from tabwright.models.scorer import Step
from tabwright.operators.distribution import Distribution
from tabwright.operators.encoding import one_hot
from tabwright.operators.imputation import (
    Fill,
    fill_constant,
    impute_hot_deck,
    impute_mean,
    impute_median,
)
from tabwright.operators.joins import align_columns
from tabwright.operators.reshape import (
    assemble_features,
    derive_columns,
    apply_steps,
    project,
    union_all,
)
from tabwright.operators.scaling import Rescale, min_max_scale, standard_scale
from tabwright.operators.windows import (
    entity_rate_features,
    group_argsort,
    group_mean_features,
    monthly_count_feature,
)
from tabwright.plans.searches.common import (
    NUMERIC_COLUMNS,
    ROW_KEYS,
    load_search_log,
    load_new_searches,
    priced,
)
from tabwright.runtime import run_concurrently
from tabwright.sources.storage import OutputFolder
from tabwright.sources.tables import COMPETITOR_COLUMNS, SEARCH_OUTCOMES

SPARSE_COLUMNS = (
    *COMPETITOR_COLUMNS,
    "visitor_hist_starrating",
    "visitor_hist_adr_usd",
    "gross_bookings_usd",
    "srch_query_affinity_score",
    "prop_location_score2",
    "orig_destination_distance",
)

# The click ranker uses the mean of each of these columns per search, hotel and destination.
AVERAGED_COLUMNS = (
    "prop_review_score",
    "prop_location_score1",
    "prop_location_score2",
    "prop_log_historical_price",
    "price_usd",
    "srch_query_affinity_score",
    "orig_destination_distance",
)
MEAN_GROUPS = {
    "mean_srch_": "srch_id",
    "mean_prop_": "prop_id",
    "mean_dest_": "srch_destination_id",
}
GROUP_MEANS = tuple(
    prefix + name for name in AVERAGED_COLUMNS for prefix in MEAN_GROUPS
)
CLICK_FEATURES = (
    *(name for name in NUMERIC_COLUMNS if name not in (*ROW_KEYS, *SEARCH_OUTCOMES)),
    "price_diff_from_recent",
    "price_order",
    *GROUP_MEANS,
)

# The booking ranker uses only three continuous columns and two one-hot encoded ratings.
MEASURED_COLUMNS = ("price_usd", "prop_location_score1", "prop_location_score2")
RATING_COLUMNS = ("prop_starrating", "prop_review_score")


def _cleaning_steps(table: DataFrame) -> list[Callable[[DataFrame], DataFrame]]:
    """Fit imputers for review score (hot deck), location score (mean) and distance (median), and a distance scaler."""
    location_col = "prop_location_score2"
    distance_col = "orig_destination_distance"
    hot_deck_imputer, summary = run_concurrently(
        table.sparkSession,
        lambda: impute_hot_deck(table, "prop_review_score", "row_id"),
        lambda: Distribution(table, [location_col, distance_col])
        .summary.filter("n_values > 0")
        .collect(),
    )
    imputer = Fill(
        {
            row.column_name: row.mean if row.column_name == location_col else row.median
            for row in summary
        }
    )
    ranges = [row for row in summary if row.column_name == distance_col]
    scalers = [
        Rescale(
            {distance_col: row.min_value}, {distance_col: row.max_value - row.min_value}
        )
        for row in ranges
    ]
    return [hot_deck_imputer, imputer, *scalers]


def click_features(table: DataFrame) -> DataFrame:
    """Compute ``CLICK_FEATURES`` for historical or new searches, using only the rows in ``table``.

    Group means and the price order are computed after imputation.
    """
    clean_df = fill_constant(
        apply_steps(table.drop("date_time"), _cleaning_steps(table))
    )
    clean_df = clean_df.withColumn("price_usd", clip_log10("price_usd"))
    clean_df = derive_columns(
        clean_df, {"price_diff_from_recent": ("price_usd", "prop_log_historical_price")}
    )
    # Build group features on the key columns alone, so the wide rows are shuffled only once. Joining by hotel scatters
    # a search's rows, so that join is kept separate from the search-level means, which then compress well.
    by_hotel = {prefix: key for prefix, key in MEAN_GROUPS.items() if key == "prop_id"}
    by_search = {
        prefix: key for prefix, key in MEAN_GROUPS.items() if prefix not in by_hotel
    }
    ordered_df = group_argsort(
        clean_df,
        "srch_id",
        "price_usd",
        "row_id",
        "price_order",
        keep=by_search.values(),
    )

    def add_means(keys_df: DataFrame, groups: dict[str, str]) -> DataFrame:
        return group_mean_features(
            keys_df, groups, AVERAGED_COLUMNS, "row_id", values_in=clean_df
        ).drop(*groups.values())

    hotel_keys_df = clean_df.select("row_id", *by_hotel.values())
    feature_dfs = run_concurrently(
        table.sparkSession,
        partial(add_means, ordered_df, by_search),
        partial(add_means, hotel_keys_df, by_hotel),
    )
    aligned_df = align_columns(clean_df, feature_dfs, "row_id", in_runs=True)
    return aligned_df.selectExpr(
        *map(
            quoted,
            dict.fromkeys(["row_id", *clean_df.columns, "price_order", *GROUP_MEANS]),
        )
    )


def materialize_click_features(
    out: OutputFolder, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build and write a feature table for each of ``tables`` concurrently, reusing existing outputs."""
    outputs = out.tables(
        **{
            f"{source}_features": partial(click_features, df)
            for source, df in tables.items()
        }
    )
    return dict(zip(tables, outputs.values()))


def search_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the click ranker's 70 features for historical and new searches, and write both tables."""
    tables = {
        "search_log": load_search_log(spark, data_dir),
        "search_test": load_new_searches(spark, data_dir),
    }
    return union_all(
        materialize_click_features(
            OutputFolder(spark, out_dir, "search_features"), tables
        )
    )


def fit_booking_features(train_df: DataFrame) -> tuple[list[Step], list[str]]:
    """Fit the booking ranker's imputer, one-hot encoder and standard scaler; return the steps and feature names."""
    imputer, encoder = run_concurrently(
        train_df.sparkSession,
        lambda: impute_mean(train_df, MEASURED_COLUMNS),
        lambda: one_hot(train_df, RATING_COLUMNS),
    )
    feature_cols = [*MEASURED_COLUMNS, *encoder.columns]
    return [
        imputer,
        encoder,
        standard_scale(apply_steps(train_df, [imputer, encoder]), feature_cols),
    ], feature_cols


def search_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new search rows as standardised feature vectors with one-hot star ratings and review scores."""
    steps, feature_cols = fit_booking_features(priced(load_search_log(spark, data_dir)))
    encoded_df = fill_constant(
        apply_steps(load_new_searches(spark, data_dir), steps), 0, feature_cols
    )
    return assemble_features(encoded_df, feature_cols).select(*ROW_KEYS, "features")


def search_fitted_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in new searches with the log's mean, minimum and median, and scale distance by the log's range."""
    log_df = load_search_log(spark, data_dir)
    distance_col = "orig_destination_distance"
    *imputers, scaler = run_concurrently(
        spark,
        lambda: impute_mean(log_df, "prop_location_score2"),
        lambda: impute_median(log_df, "srch_query_affinity_score", q=0),
        lambda: impute_median(log_df, distance_col),
        lambda: min_max_scale(
            log_df.withColumnRenamed(distance_col, "distance_scaled"), "distance_scaled"
        ),
    )
    imputed_df = apply_steps(load_new_searches(spark, data_dir), imputers)
    scaled_df = imputed_df.withColumn("distance_scaled", col(distance_col)).transform(
        scaler
    )
    return scaled_df.select(
        "row_id",
        "prop_location_score2",
        "srch_query_affinity_score",
        distance_col,
        "distance_scaled",
    )


def review_score_hot_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing review scores by reproducibly sampling the observed scores, preserving their distribution."""
    log_df = load_search_log(spark, data_dir)
    scores_df = log_df.selectExpr(
        "row_id", "prop_review_score IS NULL AS was_filled", "prop_review_score"
    )
    return scores_df.transform(impute_hot_deck(log_df, "prop_review_score", "row_id"))


def search_dense_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the log's sparse columns and add ``outcome``: 1 for click and booking, -1 for only one of them, else 0."""
    log_df = load_search_log(spark, data_dir)
    clicked = col("click_bool") == 1
    booked = col("booking_bool") == 1
    dense_df = project(log_df, drop=SPARSE_COLUMNS).transform(
        impute_mean(log_df, "prop_review_score")
    )
    return dense_df.withColumn(
        "outcome", label_by_rules([(clicked & booked, 1), (clicked | booked, -1)])
    )


def hotel_booking_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the hotel's booking count, impression count and booking rate to each row."""
    impressions_df = priced(load_search_log(spark, data_dir)).select(
        *ROW_KEYS, "booking_bool"
    )
    return entity_rate_features(
        impressions_df, "prop_id", "booking_bool", "booking", "row_id"
    ).drop("booking_bool")


def hotel_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add impression counts, and booking counts if known, per hotel and month of year to historical and new rows."""

    def add_monthly_counts(table: DataFrame, sum_cols: dict[str, str]) -> DataFrame:
        impressions_df = table.select(
            "row_id", "prop_id", "date_time", *sum_cols.values()
        )
        counts_df = monthly_count_feature(
            impressions_df, "prop_id", parse_timestamp("date_time"), sum_cols, "row_id"
        )
        return counts_df.drop("date_time", *sum_cols.values())

    return union_all(
        {
            "search_log": add_monthly_counts(
                load_search_log(spark, data_dir), {"monthly_bookings": "booking_bool"}
            ),
            "search_test": add_monthly_counts(load_new_searches(spark, data_dir), {}),
        }
    )


JOBS = (
    search_features,
    search_feature_vectors,
    search_fitted_imputation,
    review_score_hot_deck,
    search_dense_table,
    hotel_booking_rate_features,
    hotel_monthly_counts,
)

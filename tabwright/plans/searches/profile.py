"""Univariate and multivariate profiling of the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from tabwright.models.pca import fit_pca, pca_project, pca_variance
from tabwright.operators.aggregates import group_mean
from tabwright.operators.charts import pair_grid
from tabwright.operators.correlation import corr_blocks, corr_matrix, corr_with
from tabwright.operators.distribution import Distribution
from tabwright.operators.joins import left_join
from tabwright.operators.profiles import (
    columns_equal,
    drop_sparse_columns,
    group_null_profile,
    null_profile,
    summary_by_class,
    summary_statistics,
)
from tabwright.operators.scaling import min_max_scale
from tabwright.operators.sketches import approx_cardinality, approx_quartiles
from tabwright.operators.windows import entity_rate_features, group_mean_features
from tabwright.plans.searches.common import (
    NUMERIC_COLUMNS,
    booked_searches,
    bookings,
    hotel_rates,
    load_search_log,
    priced,
)
from tabwright.plans.searches.features import SPARSE_COLUMNS, search_dense_table
from tabwright.sources.storage import OutputFolder
from tabwright.sources.tables import COMPETITOR_COLUMNS

# Groups of related columns, each describing one aspect of a search.
COLUMN_FAMILIES = {
    "criteria": (
        "srch_destination_id",
        "srch_length_of_stay",
        "srch_booking_window",
        "srch_adults_count",
        "srch_children_count",
        "srch_room_count",
        "srch_saturday_night_bool",
    ),
    "hotel_static": tuple(name for name in NUMERIC_COLUMNS if name.startswith("prop_")),
    "hotel_dynamic": (
        "position",
        "price_usd",
        "promotion_flag",
        "srch_query_affinity_score",
        "click_bool",
        "booking_bool",
        "gross_bookings_usd",
        "prop_log_historical_price",
    ),
    "visitor_location": ("visitor_location_country_id", "orig_destination_distance"),
    "visitor_history": ("visitor_hist_starrating", "visitor_hist_adr_usd"),
    "competitors": COMPETITOR_COLUMNS,
    "other": ("srch_id", "site_id", "random_bool"),
}

PCA_COLUMNS = tuple(
    name
    for name in NUMERIC_COLUMNS
    if name not in (*SPARSE_COLUMNS, "click_bool", "booking_bool")
)
GRID_COLUMNS = (
    "booking_bool",
    "click_bool",
    "position",
    "price_usd",
    "prop_location_score1",
    "prop_location_score2",
    "prop_review_score",
    "prop_starrating",
)
DENSITY_COLUMNS = ("position", "prop_review_score", "price_usd", "prop_location_score1")
HOTEL_SCORES = ("prop_review_score", "prop_location_score2")


def search_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric column with exact quartiles and null counts, most complete columns first."""
    return summary_statistics(load_search_log(spark, data_dir), NUMERIC_COLUMNS)


def search_summary_by_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric column separately for booked and unbooked rows."""
    return summary_by_class(
        load_search_log(spark, data_dir), "booking_bool", NUMERIC_COLUMNS
    )


def search_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for every numeric column in a single scan."""
    return approx_quartiles(load_search_log(spark, data_dir), NUMERIC_COLUMNS)


def search_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for every column in a single scan."""
    return approx_cardinality(load_search_log(spark, data_dir).drop("row_id"))


def search_null_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile nulls per column, and write the log without the columns that are more than 10% null."""
    log_df = load_search_log(spark, data_dir)
    out = OutputFolder(spark, out_dir, "search_null_profile")
    profile_df = out.table("profile", lambda: null_profile(log_df.drop("row_id")))
    out.table("dense_log", lambda: drop_sparse_columns(log_df, profile=profile_df))
    return profile_df


def hotel_score_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check whether missing review and location scores can be imputed with the hotel's mean, and write the means."""
    log_df = priced(load_search_log(spark, data_dir))
    out = OutputFolder(spark, out_dir, "hotel_score_audit")
    out.table("hotel_means", lambda: group_mean(log_df, "prop_id", HOTEL_SCORES))
    audit_df = group_null_profile(log_df, "prop_id", HOTEL_SCORES).withColumnRenamed(
        "n_entities", "n_hotels"
    )
    return audit_df.withColumn(
        "equals_hotel_mean", expr("n_fillable = 0 AND n_varying = 0")
    )


def review_score_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows whose review score differs from their hotel's mean score."""
    scores_df = priced(load_search_log(spark, data_dir)).select(
        "row_id", "prop_id", "prop_review_score"
    )
    with_mean_df = group_mean_features(
        scores_df, {"mean_": "prop_id"}, ["prop_review_score"], "row_id"
    )
    return columns_equal(
        with_mean_df, "prop_review_score", "mean_prop_review_score", tolerance=1e-9
    )


def search_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all numeric columns, using pairwise-complete rows."""
    return corr_matrix(load_search_log(spark, data_dir), NUMERIC_COLUMNS)


def search_correlation_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations within each of the seven ``COLUMN_FAMILIES``."""
    return corr_blocks(load_search_log(spark, data_dir), COLUMN_FAMILIES)


def search_outcome_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dense columns by correlation with the combined click and booking label."""
    return corr_with(search_dense_table(spark, data_dir).drop("row_id"), "outcome")


def booked_search_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns, including hotel popularity, by correlation with ``prop_location_score2`` in booked searches."""
    log_df = priced(load_search_log(spark, data_dir))
    joined_df = left_join(
        booked_searches(log_df),
        hotel_rates(log_df),
        "prop_id",
        "row_id",
        keys_like=log_df,
    )
    return corr_with(joined_df.drop("row_id"), "prop_location_score2")


def _booked_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    log_df = priced(load_search_log(spark, data_dir))
    return Distribution(
        bookings(log_df).transform(min_max_scale(log_df, "prop_location_score1")),
        DENSITY_COLUMNS,
    )


def booked_density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build density histograms of position, review score, price and scaled location score for booked hotels."""
    return _booked_distribution(spark, data_dir).density_histogram()


def booked_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of position, review score, price and scaled location score for booked hotels."""
    return _booked_distribution(spark, data_dir).kde()


def search_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin column pairs into 10x10 grids, with booking counts and hotel popularity per cell."""
    log_df = priced(load_search_log(spark, data_dir)).select(
        "row_id", "prop_id", *GRID_COLUMNS
    )
    with_rates_df = entity_rate_features(
        log_df, "prop_id", "booking_bool", "booking", "row_id"
    )
    measures = {
        "n_bookings": F.sum("booking_bool"),
        "mean_hotel_bookings": avg("booking_count"),
    }
    return pair_grid(with_rates_df, GRID_COLUMNS, measures=measures, ranges_from=log_df)


def search_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA on the dense columns and return the components with their explained variance."""
    return pca_variance(spark, fit_pca(load_search_log(spark, data_dir), PCA_COLUMNS))


def search_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every row onto the principal components of the dense columns."""
    log_df = load_search_log(spark, data_dir)
    return log_df.select(
        "row_id", pca_project(fit_pca(log_df, PCA_COLUMNS)).alias("scores")
    )


JOBS = (
    search_summary_statistics,
    search_summary_by_booking,
    search_quartiles_approx,
    search_distinct_approx,
    search_null_profile,
    hotel_score_audit,
    review_score_mismatches,
    search_correlation_matrix,
    search_correlation_blocks,
    search_outcome_correlations,
    booked_search_correlations,
    booked_density_histograms,
    booked_density_curves,
    search_pair_grid,
    search_pca,
    search_pca_scores,
)

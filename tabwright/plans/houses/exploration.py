"""Exploratory analysis of house price distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.numbers import log1p
from tabwright.operators.charts import pair_grid, trend_line
from tabwright.operators.correlation import corr_matrix
from tabwright.operators.distribution import QUARTILES, analyze_target
from tabwright.operators.joins import align_columns
from tabwright.operators.profiles import describe
from tabwright.sources.csv_files import read_csv
from tabwright.sources.delimited import write_csv
from tabwright.sources.storage import OutputFolder
from tabwright.sources.tables import HOUSES, load_table

# The sale price and the features most strongly correlated with it.
GRID_COLUMNS = (
    "sale_price",
    "overall_qual",
    "gr_liv_area",
    "garage_cars",
    "garage_area",
    "total_bsmt_sf",
    "first_flr_sf",
)


def house_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the sales as CSV for spreadsheet users, and read the exported files back."""
    houses_df = load_table(spark, data_dir, "houses")
    output_folder = OutputFolder(spark, out_dir, "house_csv_export")
    path = output_folder.once(
        "houses_csv",
        lambda path: write_csv(houses_df, path, houses_df.columns, "house_id"),
    )
    return read_csv(spark, path, schema=HOUSES)


def house_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every feature and the sale price, with exact quartiles and null counts."""
    return describe(load_table(spark, data_dir, "houses").drop("house_id")).drop(
        "ordinal", "data_type"
    )


def house_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the features and the sale price."""
    return corr_matrix(load_table(spark, data_dir, "houses").drop("house_id"))


def house_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the price and its most correlated features pairwise on a 10x10 grid, for scatter plots."""
    return pair_grid(load_table(spark, data_dir, "houses"), GRID_COLUMNS)


def house_price_distribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report normal fit and box plot statistics of raw and log prices, and write histograms and density curves."""
    prices = analyze_target(load_table(spark, data_dir, "houses"), "sale_price")
    report_df = align_columns(prices.box_stats(), [prices.normal_fit()], "column_name")
    OutputFolder(spark, out_dir, "house_price_distribution").tables(
        histograms=lambda: prices.density_histogram().withColumnRenamed(
            "column_name", "scale"
        ),
        density_curves=lambda: prices.kde().withColumnRenamed("column_name", "scale"),
    )
    return report_df.selectExpr(
        "column_name AS scale",
        "n_values",
        "mean",
        "std",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def house_price_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for raw and log prices."""
    prices = analyze_target(load_table(spark, data_dir, "houses"), "sale_price")
    return prices.qq_points().withColumnRenamed("column_name", "scale")


def house_price_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether log prices are normally distributed, with the Anderson-Darling statistic."""
    log_prices = analyze_target(
        load_table(spark, data_dir, "houses"), "sale_price", scales=["log"]
    )
    return log_prices.anderson_darling().drop("column_name")


def house_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regression lines with 95% confidence bands for log price against living area and garage area."""
    return trend_line(
        load_table(spark, data_dir, "houses"),
        ["gr_liv_area", "garage_area"],
        log1p("sale_price"),
    )


JOBS = (
    house_csv_export,
    house_summary_statistics,
    house_correlations,
    house_pair_grid,
    house_price_distribution,
    house_price_qq,
    house_price_normality,
    house_trend_lines,
)

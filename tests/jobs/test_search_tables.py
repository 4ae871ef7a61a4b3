import csv
import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tabwright.plans.searches import datasets, features, profile
from tabwright.plans.searches.bookings import search_booking_report
from tabwright.sources.ingest import QUARANTINE, read_ingested
from tabwright.sources.tables import SEARCH_LOG
from tests.support import assert_same_rows, frame, local, records


@pytest.fixture
def log(data_dir):
    return frame(data_dir, "search_log")


def booked_searches(log):
    return log[log.groupby("srch_id")["booking_bool"].transform("max") == 1]


def typed(text, data_type):
    """Parse a field as ``data_type``, raising ValueError if it is malformed or out of range."""
    if data_type == "string":
        return text
    value = float(text) if data_type == "double" else int(text)
    limit = {"int": 2**31, "bigint": 2**63, "double": math.inf}[data_type]
    if re.search("[^-+0-9.eE]", text) or not -limit - 1 < value < limit:
        raise ValueError(text)
    return value


def parse_search_line(line):
    [fields], types = csv.reader([line]), [
        field.dataType.simpleString() for field in SEARCH_LOG[1:]
    ]
    if len(fields) != len(types):
        return ["field_count"]
    try:
        values = [
            None if text in ("", "NULL", "NA", "NaN") else typed(text, t)
            for text, t in zip(fields, types)
        ]
    except ValueError:
        return ["bad_value"]
    return ["missing_key"] if None in (values[0], values[7]) else ["ok", *values]


def parse_ranking_line(tokens):
    try:
        label, qid, *pairs = tokens
        entries = [
            (int(index), typed(value, "double"))
            for index, value in (pair.split(":") for pair in pairs)
        ]
        indices = [index for index, _ in entries]
        if not re.fullmatch("qid:[0-9]+", qid) or indices != [
            i for i in range(12) if i in indices
        ]:
            raise ValueError(tokens)
        return (
            "ok",
            typed(label, "double"),
            typed(qid[4:], "bigint"),
            [dict(entries).get(i, 0.0) for i in range(12)],
        )
    except ValueError:
        return "malformed", None, None, None


def test_csv_ingest_parses_every_line_and_is_idempotent(spark, data_dir, tmp_path):
    lines = {row["line_id"]: row for row in records(data_dir, "search_lines")}
    expected = [
        [
            row["line_id"],
            row["file_name"],
            *parse_search_line(row["line"]),
            *[None] * 54,
        ][:57]
        for row in lines.values()
        if row["line"] and not row["line"].startswith("srch_id,")
    ]
    for _ in range(2):
        assert_same_rows(
            datasets.search_csv_ingest(spark, data_dir, str(tmp_path)), expected
        )
    quarantined_df = read_ingested(
        spark, str(tmp_path / "search_rows"), QUARANTINE
    ).select("line_id", "status", "line")
    assert_same_rows(
        quarantined_df,
        [(row[0], row[2], lines[row[0]]["line"]) for row in expected if row[2] != "ok"],
    )


def test_ranking_text_import(spark, data_dir, tmp_path):
    lines = records(data_dir, "ranking_lines")
    tokens_by_id = {
        row["line_id"]: re.findall("[^ \t]+", row["line"].partition("#")[0])
        for row in lines
    }
    parsed = [
        (line_id, *parse_ranking_line(tokens))
        for line_id, tokens in tokens_by_id.items()
        if tokens
    ]
    group_sizes = Counter(row[3] for row in parsed if row[1] == "ok")
    actual_df = datasets.ranking_text_import(spark, data_dir, str(tmp_path))
    assert_same_rows(actual_df, [(*row, group_sizes.get(row[3])) for row in parsed])
    text_by_id = {row["line_id"]: row["line"] for row in lines}
    quarantined_df = read_ingested(
        spark, str(tmp_path / "examples"), QUARANTINE
    ).select("line_id", "status", "line")
    assert_same_rows(
        quarantined_df,
        [(*row[:2], text_by_id[row[0]]) for row in parsed if row[1] != "ok"],
    )


def test_ranking_text_export_round_trips(spark, data_dir, log, tmp_path):
    expected = booked_searches(log.query("price_usd < 1000")).sort_values(
        "srch_id", kind="stable"
    )
    values = expected[list(datasets.EXPORTED_FEATURES)].fillna(0).to_numpy()
    result = local(
        datasets.ranking_text_export(spark, data_dir, str(tmp_path)),
        "srch_id",
        "line_no",
    )
    assert list(result.index) == list(
        zip(expected["srch_id"], expected.groupby("srch_id").cumcount() + 1)
    )
    assert list(result["label"]) == list(expected["booking_bool"])
    assert list(map(list, result["indices"])) == [
        list(np.flatnonzero(row)) for row in values
    ]
    assert list(map(list, result["entries"])) == [list(row[row != 0]) for row in values]
    files = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "ranking_text").glob("part-*"))
    ]
    assert [line for lines in files for line in lines] == list(result["line"])
    assert (
        sum(len({line.split()[1] for line in lines}) for lines in files)
        == expected["srch_id"].nunique()
    )


def test_sample_has_exact_size_preserves_rows_and_is_uniform(spark, data_dir, log):
    sample = local(datasets.search_sample(spark, data_dir), "row_id")
    assert len(sample) == min(5000, len(log))
    pd.testing.assert_frame_equal(
        sample, log.loc[sample.index, sample.columns], check_dtype=False
    )
    decile_fractions = np.bincount(
        10 * log.index.get_indexer(sample.index) // len(log)
    ) / len(sample)
    assert np.abs(decile_fractions - 0.1).max() < 0.025


def test_each_search_is_assigned_to_one_split(spark, data_dir, log, tmp_path):
    result = local(
        datasets.booked_search_split(spark, data_dir, str(tmp_path)), "row_id"
    )
    passthrough_columns = ["srch_id", "prop_id", "booking_bool"]
    pd.testing.assert_frame_equal(
        result[passthrough_columns], booked_searches(log)[passthrough_columns]
    )
    splits = result.groupby("srch_id")["split"].agg(["nunique", "first"])
    assert set(splits["nunique"]) == {1}
    assert (splits["first"] == "validation").sum() == math.ceil(len(splits) / 4)
    for name, split_rows in result.groupby("split"):
        partition_df = spark.read.parquet(str(tmp_path / "rows" / f"split={name}"))
        assert list(local(partition_df, "row_id").index) == list(split_rows.index)


def test_hot_deck_imputation_preserves_observed_scores_and_distribution(
    spark, data_dir, log
):
    scores = log["prop_review_score"]
    result = local(features.review_score_hot_deck(spark, data_dir), "row_id")
    assert list(result["was_filled"]) == list(scores.isna())
    assert result["prop_review_score"][scores.notna()].equals(scores.dropna())
    imputed = result["prop_review_score"][scores.isna()]
    assert set(imputed) <= set(scores.dropna())
    frequency_diffs = imputed.value_counts(normalize=True).sub(
        scores.value_counts(normalize=True), fill_value=0
    )
    assert frequency_diffs.abs().max() <= 2.5 / math.sqrt(len(imputed))


def test_click_features(spark, data_dir):
    result = local(features.search_features(spark, data_dir), "source_table", "row_id")
    assert len(features.CLICK_FEATURES) == 70
    for source in ("search_log", "search_test"):
        actual = result.loc[source, list(features.CLICK_FEATURES)]
        expected = frame(data_dir, source)
        distance = expected["orig_destination_distance"]
        fill_values = {
            "prop_review_score": actual["prop_review_score"],
            "prop_location_score2": expected["prop_location_score2"].mean(),
            distance.name: distance.median(),
        }
        expected = expected.drop(columns="date_time").fillna(fill_values).fillna(-2)
        expected[distance.name] = (expected[distance.name] - distance.min()) / (
            distance.max() - distance.min()
        )
        expected["price_usd"] = np.log10(expected["price_usd"].clip(lower=1))
        expected["price_diff_from_recent"] = expected.eval(
            "price_usd - prop_log_historical_price"
        )
        prices_by_search = expected.groupby("srch_id")["price_usd"]
        expected["price_order"] = prices_by_search.transform(
            lambda prices: prices.to_numpy().argsort(kind="stable")
        )
        for prefix, key in features.MEAN_GROUPS.items():
            expected = expected.join(
                expected.groupby(key)[list(features.AVERAGED_COLUMNS)]
                .transform("mean")
                .add_prefix(prefix)
            )
        assert_allclose(
            actual, expected[actual.columns], rtol=1e-10, atol=1e-12, equal_nan=False
        )


def test_principal_components_and_scores(spark, data_dir, log):
    pca_input = log[list(profile.PCA_COLUMNS)]
    pca_input = pca_input - pca_input.min()
    pca_input = pca_input.fillna(pca_input.mean())
    standardised = ((pca_input - pca_input.mean()) / pca_input.std(ddof=0)).to_numpy()
    _, singular_values, components = np.linalg.svd(standardised, full_matrices=False)
    components *= np.sign([max(component, key=abs) for component in components])[
        :, None
    ]
    result = local(profile.search_pca(spark, data_dir), "component")
    assert list(result.index) == list(range(1, 22))
    assert_allclose(
        result["eigenvalue"], singular_values**2 / (len(log) - 1), atol=1e-9
    )
    assert_allclose(
        result["variance_ratio"],
        singular_values**2 / (singular_values**2).sum(),
        atol=1e-9,
    )
    assert_allclose(np.stack(result["loadings"]), components, atol=1e-7)
    scores = local(profile.search_pca_scores(spark, data_dir), "row_id")["scores"]
    assert_allclose(np.stack(scores), standardised @ components.T, atol=1e-6)


def test_approx_quartiles_are_within_rank_error_tolerance(spark, data_dir, log):
    result = local(profile.search_quartiles_approx(spark, data_dir), "column_name")
    assert set(result.index) == set(log.columns) - {"date_time"}
    for name, actual in result.iterrows():
        values = log[name].dropna()
        assert_allclose(
            actual[["n_values", "min_value", "max_value"]],
            values.agg(["size", "min", "max"]),
            rtol=0,
        )
        for probability, estimate in zip(
            (0.25, 0.5, 0.75), actual[["q1", "median", "q3"]]
        ):
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, log):
    result = local(profile.search_distinct_approx(spark, data_dir), "column_name")
    assert result["has_nulls"].to_dict() == log.isna().any().to_dict()
    assert result["n_distinct"].to_dict() == pytest.approx(
        log.nunique(dropna=False).to_dict(), rel=0.05, abs=2
    )


def test_null_profile_writes_log_without_sparse_columns(spark, data_dir, log, tmp_path):
    profile.search_null_profile(spark, data_dir, str(tmp_path))
    dense_log = local(spark.read.parquet(str(tmp_path / "dense_log")), "row_id")
    pd.testing.assert_frame_equal(dense_log, log.loc[:, log.isna().mean() <= 0.1])


def test_booking_report_and_output_tables(spark, data_dir, log, tmp_path):
    def read_output(name, *index_columns):
        return local(spark.read.parquet(str(tmp_path / name)), *index_columns)

    report = local(search_booking_report(spark, data_dir, str(tmp_path)), "stage")
    numeric_log = log.drop(columns="date_time")
    price_filtered = numeric_log.query("price_usd < 1000")
    for stage, rows in {
        "all": numeric_log,
        "priced": price_filtered,
        "booked_searches": booked_searches(price_filtered),
    }.items():
        booked = rows["booking_bool"]
        counts = [
            len(rows),
            *rows[["srch_id", "prop_id"]].nunique(),
            rows["click_bool"].sum(),
            booked.sum(),
        ]
        assert_allclose(
            report.loc[stage],
            [*counts, booked.mean(), booked.groupby(rows["srch_id"]).sum().max()],
        )
    stat_columns = [
        "n_values",
        "mean",
        "std",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    ]
    by_booking = read_output("summary_by_booking", "booking_bool", "column_name")
    summaries = [
        (by_booking.loc[value], rows)
        for value, rows in numeric_log.groupby("booking_bool")
    ]
    for actual, rows in [
        (read_output("summary", "column_name"), numeric_log),
        *summaries,
    ]:
        assert_allclose(
            actual.loc[rows.columns, stat_columns],
            rows.describe().T,
            rtol=1e-6,
            atol=1e-9,
        )
    for name, rows in (
        ("correlations", numeric_log),
        ("booked_search_correlations", booked_searches(price_filtered)),
    ):
        actual = read_output(name, "column_a", "column_b")["correlation"].unstack()
        assert_allclose(
            actual.loc[rows.columns, rows.columns],
            (rows - rows.min()).corr(),
            atol=1e-7,
        )
    for name, key in (("hotel_rates", "prop_id"), ("positions", "position")):
        rates = price_filtered.groupby(key)["booking_bool"].mean()
        assert read_output(name, key)["booking_rate"].to_dict() == pytest.approx(
            rates.to_dict()
        )


def test_score_audit_and_hotel_means(spark, data_dir, log, tmp_path):
    audit = local(
        profile.hotel_score_audit(spark, data_dir, str(tmp_path)), "column_name"
    )
    by_hotel = log.query("price_usd < 1000").groupby("prop_id")
    means = local(spark.read.parquet(str(tmp_path / "hotel_means")), "prop_id")
    assert_allclose(means, by_hotel[list(profile.HOTEL_SCORES)].mean())
    for name, actual in audit.iterrows():
        non_null_counts = by_hotel[name].count()
        n_varying = (by_hotel[name].nunique() > 1).sum()
        n_fillable = non_null_counts.between(1, by_hotel.size() - 1).sum()
        assert list(actual) == [
            len(non_null_counts),
            (non_null_counts == 0).sum(),
            n_fillable,
            n_varying,
            n_fillable + n_varying == 0,
        ]


def test_first_rows_uses_predicate_pushdown(spark, data_dir, log, monkeypatch, capsys):
    monkeypatch.setattr(datasets, "PREVIEW_ROWS", 700)
    preview_df = datasets.search_first_rows(spark, data_dir)
    pd.testing.assert_frame_equal(
        local(preview_df, "row_no").set_index("row_id"),
        log.head(700),
        check_dtype=False,
    )
    preview_df.explain("formatted")
    assert f"LessThanOrEqual(row_id,{log.index[699]})" in capsys.readouterr().out

"""Tests that the models outperform their baselines on held-out data and handle edge cases."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tallyline.jobs import models
from tallyline.learning import entry_matching, forecast
from tests.builders import (
    CREATED_AT,
    CUSTOMER,
    STRANGER,
    to_multiset,
    make_ledger_entry,
    make_dataframe,
    run_duckdb_query,
    make_staged_row,
    write_tables,
)

TRAINING_FILTER = "(processed AND created_at < '2024-01-01') IS TRUE"


def test_missing_risk_beats_channel_rate_baseline(spark, folders, store):
    risks = dict(
        models.predict_missing_payments(spark, folders["medium"], store.root).collect()
    )
    query = (
        f"SELECT row_id, reported FROM staged WHERE processed AND NOT {TRAINING_FILTER}"
    )
    test_rows = run_duckdb_query(folders["medium"], query).fetchall()
    log_loss = np.mean(
        [
            -math.log(risks[row_id] if is_missing else 1 - risks[row_id])
            for row_id, is_missing in test_rows
        ]
    )
    metrics = store.read(models.RISK_LOSSES).first()
    assert (metrics.n_tested, metrics.model_loss) == (
        len(test_rows),
        pytest.approx(log_loss),
    )
    assert log_loss < 0.9 * metrics.baseline_loss


def test_missing_risk_scores_edge_case_rows(spark, folders):
    predictions = models.predict_missing_payments(spark, folders["odd"]).collect()
    expected = run_duckdb_query(
        folders["odd"], f"SELECT row_id FROM staged WHERE NOT {TRAINING_FILTER}"
    ).fetchall()
    assert sorted(row[:1] for row in predictions) == sorted(expected)
    assert all(0 < row.risk < 1 for row in predictions)


def test_forecast_beats_recent_mean_baseline(spark, folders, store):
    predictions = models.forecast_daily_payments(
        spark, folders["medium"], store.root
    ).collect()
    query = "SELECT (created_at::DATE, {{channel}}), count(*) FROM staged GROUP BY ALL"
    actual = dict(run_duckdb_query(folders["medium"], query).fetchall())
    error = sum(abs(row.expected_rows - actual.get(row[:2], 0)) for row in predictions)
    metrics = store.read(models.FORECAST_ERRORS).first()
    assert len(predictions) == 31 * 4 and metrics.model_error == pytest.approx(error)
    assert error < 0.7 * metrics.baseline_error


def test_forecast_ignores_future_dates_and_mistyped_year(spark):
    month_start = date(2024, 5, 1)
    days = (month_start - timedelta(days=n) for n in range(1, 150))
    counts = [(day, "link", 100) for day in days if day.weekday() < 5]
    counts += [
        (date(1924, 4, 2), "link", 1),
        (month_start, "link", 10**6),
        (month_start, "transfer", 5),
    ]
    counts_df = make_dataframe(
        spark, "created_on date, channel string, n_rows long", counts
    )
    predictions = forecast.forecast_month(counts_df, month_start).collect()
    assert len(predictions) == 31
    for day, _, n_rows in predictions:
        assert n_rows == pytest.approx(100 if day.weekday() < 5 else 0, abs=3)


def test_forecast_counts_every_day_of_long_gap_as_zero(spark):
    month_start = date(2024, 5, 1)
    counts = [(month_start - timedelta(days=n), "link", 1000) for n in range(201, 331)]
    counts_df = make_dataframe(
        spark, "created_on date, channel string, n_rows long", counts
    )
    weights = 0.5 ** (np.arange(1, 331) / 21)
    level = 1000 * weights[200:].sum() / weights.sum()
    predictions = [
        row.expected_rows
        for row in forecast.forecast_month(counts_df, month_start).collect()
    ]
    assert predictions == pytest.approx([level] * 31, rel=0.05)


def test_forecast_is_finite_on_edge_case_rows(spark, folders):
    predictions = models.forecast_daily_payments(spark, folders["odd"]).collect()
    assert len(predictions) == 31 * 4 and all(
        0 <= row.expected_rows < 700 for row in predictions
    )


def test_segmentation_converges_to_compact_clusters(spark, folders, store):
    payers_pdf = models.segment_payers(spark, folders["medium"], store.root).toPandas()
    features = np.column_stack(
        [np.log(payers_pdf[["n_rows", "mean_amount"]]), payers_pdf.reported_share]
    )
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            scaled_features[payers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == payers_pdf.segment).mean() >= 0.95
    assert (
        distances[payers_pdf.index, payers_pdf.segment].sum()
        <= 0.6 * (scaled_features**2).sum()
    )
    segments_pdf = store.read(models.SEGMENTS).orderBy("segment").toPandas()
    assert segments_pdf.n_payers.sum() == len(payers_pdf)
    assert np.allclose(segments_pdf[["frequency", "size", "trouble"]], centroids)


def test_segment_profiles_are_exact_on_edge_case_rows(spark, folders):
    query = """
        SELECT rtrim(tax_id), count(*), avg(amount), avg((reported IS TRUE)::INT) FROM staged
        WHERE tax_id IS NOT NULL AND amount > 0 GROUP BY ALL
    """
    expected = {
        row[0]: pytest.approx(row[1:])
        for row in run_duckdb_query(folders["odd"], query).fetchall()
    }
    actual = models.segment_payers(spark, folders["odd"]).collect()
    assert {row[0]: row[1:4] for row in actual} == expected


def test_entry_matching_recovers_ground_truth_links(spark, tmp_path, store):
    rng = random.Random(2)
    staged, ledger, ground_truth = [], [], {}
    for n in range(3000):
        payment_fields = {
            "tax_id": str(20_000_000_000 + rng.randrange(400)),
            "amount": Decimal(rng.randrange(100_000, 9_000_000)) / 100,
        }
        created_at = datetime(2023, 6, 1) + timedelta(minutes=rng.randrange(500_000))
        staged.append(
            make_staged_row(n, str(n), created_at=created_at, **payment_fields)
        )
        net_of_fee = {"amount": round(payment_fields["amount"] * Decimal("0.95"), 2)}
        ledger_fields = payment_fields | rng.choice(
            [{}, {}, {}, net_of_fee, {"tax_id": STRANGER}]
        )
        if n >= 600:
            ledger.append(
                make_ledger_entry(n, str(n), paid_at=created_at, **ledger_fields)
            )
        elif n < 200:
            jittered_time = created_at + timedelta(hours=rng.randrange(-40, 40))
            ledger.append(
                make_ledger_entry(n, "S/N", paid_at=jittered_time, **ledger_fields)
            )
            ground_truth[n] = n
    ledger += [
        make_ledger_entry(-n, None, tax_id=str(20_000_000_000 + n))
        for n in range(1, 50)
    ]
    folder = write_tables(tmp_path / "tables", staged=staged, ledger=ledger)

    links = models.learn_entry_matching(spark, folder, store.root).collect()
    accepted = {(row.ledger_id, row.row_id) for row in links if row.accepted}
    true_positives = accepted & ground_truth.items()
    assert len(links) == 249 and len(true_positives) >= 0.95 * max(
        len(accepted), len(ground_truth)
    )
    assert store.snapshot().last_note("matcher")["factors"] == [0.95]
    holdout_metrics = store.read(models.MATCHING_RESULTS).first()
    assert min(holdout_metrics.precision, holdout_metrics.recall) > 0.9
    assert holdout_metrics.recall > holdout_metrics.baseline_recall + 0.2


def test_entry_matching_retries_unmatched_entries_and_includes_undated_rows(spark):
    # Any entry and item with the same payer are a likely match; smaller time gaps score higher.
    matcher = entry_matching.Matcher((), (-0.2, 0, 0, -1, -1, 4, 3, -9), intercept=0)
    after_1h, after_5h = (CREATED_AT + timedelta(hours=n) for n in (1, 5))
    mismatched_amount = {"amount": Decimal(9)}
    entries = [
        make_ledger_entry(1, None, **mismatched_amount),
        make_ledger_entry(2, None, paid_at=after_1h, **mismatched_amount),
    ]
    items = [make_staged_row(1, "1"), make_staged_row(2, "2", created_at=after_5h)]
    entries += [
        make_ledger_entry(3, None, tax_id="3", paid_at=None),
        make_ledger_entry(4, None, tax_id="4"),
    ]
    items += [
        make_staged_row(3, "3", tax_id="3"),
        make_staged_row(4, "4", tax_id="4", created_at=None),
    ]
    entries += [
        make_ledger_entry(n, None, tax_id="5", paid_at=CREATED_AT + timedelta(days=n))
        for n in (5, 6)
    ]
    items += [
        make_staged_row(5, "5", tax_id="5"),
        make_staged_row(6, "6", tax_id="5", amount=Decimal(7)),
    ]
    entries += [
        make_ledger_entry(n, None, tax_id="agency", **mismatched_amount)
        for n in range(7, 500)
    ]
    items += [make_staged_row(n, str(n), tax_id="agency") for n in range(7, 500)]
    input_dfs = make_dataframe(spark, "ledger", entries), make_dataframe(
        spark, "staged", items
    )
    links_df = entry_matching.link_entries(matcher, *input_dfs)
    assert to_multiset(links_df.where("accepted"), "ledger_id", "row_id") == {
        (n, n): 1 for n in range(1, 500)
    }


def test_entry_matching_is_one_to_one_on_edge_case_rows(spark, folders):
    links = models.learn_entry_matching(spark, folders["odd"]).collect()
    entries = run_duckdb_query(
        folders["odd"], "SELECT ledger_id FROM {{loose_entries}}"
    ).fetchall()
    assert sorted(row[:1] for row in links) == sorted(entries)
    accepted = [row.row_id for row in links if row.accepted]
    assert len(accepted) == len(set(accepted)) > 0


def test_each_anomaly_type_ranks_above_normal_payments(spark, tmp_path):
    history = [
        make_staged_row(n, str(n), processed=True, amount=Decimal(9 + n % 3))
        for n in range(40)
    ]
    cases = {
        "amount": {"amount": Decimal(1000)},
        "hour": {"created_at": CREATED_AT.replace(hour=3)},
        "channel": {"operation_type": "money_transfer"},
        "holder": {"metadata": f'{{"cuit_rp": "{STRANGER}"}}'},
        "usual": {"tax_id": CUSTOMER + " "},
        "newcomer": {"tax_id": None, "created_at": None, "metadata": None},
    }
    pending = [
        make_staged_row(100 + n, name, **overrides)
        for n, (name, overrides) in enumerate(cases.items())
    ]
    folder = write_tables(tmp_path, staged=history + pending, accounts=[(CUSTOMER,)])
    scored_df = models.score_payment_anomalies(spark, folder)
    ranked = scored_df.orderBy("review_rank").collect()
    assert [row.review_rank for row in ranked] == [1, 2, 3, 4, 5, 6]
    assert all(
        row.main_reason == row.payment_id and row.score > 3 for row in ranked[:4]
    )
    assert all(row.score < 0.1 for row in ranked[4:])
    assert to_multiset(scored_df, "has_account", "n_history") == {
        (True, 40): 5,
        (False, 0): 1,
    }

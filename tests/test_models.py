"""Test models against holdout data or exact solutions, and check for data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from rollcall.functions.sql import DEPARTMENT_FACTS, PRESENT
from rollcall.models import forecast, predictions, segments, shift_effects
from rollcall.models.credibility import CredibilityModel
from rollcall.operators.frames import create_small_df
from rollcall.sources.tables import read_star
from tests.data import generate_edge_case_tables, date_row, write_input_folder
from tests.support import collect_rows, run_sql


def load_matched_facts(input_dir: str) -> pd.DataFrame:
    query = f"""
        SELECT id_absensi, id_karyawan, tanggal, terlambat_menit, {PRESENT} AS present,
            (lower(status_absen) = 'absen')::INT AS absent
        FROM {DEPARTMENT_FACTS}
        SEMI JOIN wh_shift USING (id_shift) SEMI JOIN wh_karyawan USING (id_karyawan)"""
    return run_sql(query, input_dir).to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / positives / negatives


class TestPredictions:
    def test_absence_risk_is_competitive_with_historical_rate_baselines(
        self, spark, sample_dir
    ):
        train_pdf = load_matched_facts(sample_dir).query(
            "tanggal < @predictions.CUTOFF"
        )
        scored_pdf = predictions.run_absence_risk_model(spark, sample_dir).toPandas()
        base_rate = train_pdf.absent.mean()
        employee_rate = scored_pdf.id_karyawan.map(
            train_pdf.groupby("id_karyawan").absent.mean()
        )
        baseline_auc = compute_roc_auc(
            scored_pdf.absent, employee_rate.fillna(base_rate)
        )
        assert ((scored_pdf.absent - scored_pdf.risk) ** 2).mean() < (
            (scored_pdf.absent - base_rate) ** 2
        ).mean()
        assert compute_roc_auc(scored_pdf.absent, scored_pdf.risk) > baseline_auc - 0.02

    def test_late_minutes_model_beats_mean_baseline(self, spark, sample_dir):
        arrivals_pdf = load_matched_facts(sample_dir).query(
            "present and 0 <= terlambat_menit <= 719"
        )
        train_mean = arrivals_pdf.query(
            "tanggal < @predictions.CUTOFF"
        ).terlambat_menit.mean()
        scored_pdf = predictions.run_late_minutes_model(spark, sample_dir).toPandas()
        error = np.linalg.norm(
            scored_pdf.terlambat_menit - scored_pdf.predicted_minutes
        )
        assert error < 0.97 * np.linalg.norm(scored_pdf.terlambat_menit - train_mean)

    def test_scores_exactly_the_matched_holdout_facts(self, spark, awkward_dir):
        holdout_pdf = load_matched_facts(awkward_dir).query(
            "tanggal >= @predictions.CUTOFF"
        )
        risks_pdf = predictions.run_absence_risk_model(spark, awkward_dir).toPandas()
        minutes_pdf = predictions.run_late_minutes_model(spark, awkward_dir).toPandas()
        assert sorted(risks_pdf.id_absensi) == sorted(holdout_pdf.id_absensi)
        assert (
            risks_pdf.absent.sum() == holdout_pdf.absent.sum()
            and risks_pdf.risk.between(0, 1).all()
        )
        arrivals_pdf = holdout_pdf.query("present and 0 <= terlambat_menit <= 719")
        assert sorted(minutes_pdf.id_absensi) == sorted(arrivals_pdf.id_absensi)
        assert minutes_pdf.predicted_minutes.between(0, 1e6).all()

    def test_predicts_defaults_without_training_data(self, spark, example_dir):
        risks = predictions.run_absence_risk_model(spark, example_dir).collect()
        minutes = predictions.run_late_minutes_model(spark, example_dir).collect()
        assert [row.risk for row in risks] == [0.5] * 10
        assert [row.predicted_minutes for row in minutes] == [0.0] * 6

    def test_saved_model_recovers_factors_and_handles_unseen_categories(
        self, spark, store
    ):
        rows = [(a, b, float(a * b)) for a in (0, 1, 5) for b in (1, 3)] * 400
        train_df = create_small_df(spark, rows, "a int, b int, outcome double")
        CredibilityModel.fit(train_df, "outcome", ["a", "b"], default=0.0).save(store)
        test_df = create_small_df(
            spark, [(0, 3), (5, 1), (5, 3), (9, 3), (None, None)], "a int, b int"
        )
        predicted = (
            CredibilityModel.load(store).predict(test_df, "p").orderBy("p").collect()
        )
        assert [row.p for row in predicted] == pytest.approx([0, 4, 5, 6, 15], abs=0.05)

    @pytest.mark.parametrize(
        "outcomes", [[0.0, 0.0, 0.0], [2.0, 2.0, 2.0], [1.0, 2.0, 3.0], [2.0]]
    )
    def test_predicts_mean_without_evidence_of_group_effects(self, spark, outcomes):
        train_df = create_small_df(spark, enumerate(outcomes), "a int, outcome double")
        model = CredibilityModel.fit(train_df, "outcome", ["a"], default=9.0)
        assert {row.p for row in model.predict(train_df, "p").collect()} == {
            np.mean(outcomes)
        }


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (predictions.run_absence_risk_model, predictions.CUTOFF, "absent"),
        (forecast.run_headcount_forecast, forecast.FORECAST_START, "actual"),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, cutoff, outcome
):
    tables = generate_edge_case_tables(seed=1)
    holdout_date_keys = {key for key, day, *_ in tables["wh_waktu"] if day >= cutoff}
    tables["wh_absensi"] = [
        (*f[:5], "Absen") if f[2] in holdout_date_keys else f
        for f in tables["wh_absensi"]
    ]
    original, altered = (
        {row[:-1]: row[-1] for row in collect_rows(job(spark, input_dir).drop(outcome))}
        for input_dir in (awkward_dir, write_input_folder(tmp_path, **tables))
    )
    assert original and altered == pytest.approx(original)


class TestForecast:
    def test_beats_previous_month_mean_baseline(self, spark, sample_dir):
        baseline_query = f"""
            SELECT departemen, count(*) / 28 FROM {DEPARTMENT_FACTS}
            WHERE {PRESENT} AND tanggal BETWEEN '2024-08-04' AND '2024-08-31' GROUP BY ALL"""
        result_pdf = forecast.run_headcount_forecast(spark, sample_dir).toPandas()
        baseline = result_pdf.departemen.map(
            dict(collect_rows(run_sql(baseline_query, sample_dir)))
        ).fillna(0)
        assert (result_pdf.actual - result_pdf.forecast).abs().sum() < 0.6 * (
            result_pdf.actual - baseline
        ).abs().sum()

    def test_preserves_weekly_seasonality_despite_outlier(self, spark, tmp_path):
        days = [
            forecast.FORECAST_START + timedelta(offset) for offset in range(-70, 30)
        ]
        attendance = [
            (n, 1) for n, day in enumerate(days) for _ in range(day.weekday())
        ]
        attendance += [(100, 2), (99, 3), *[(60, 1)] * 500]
        input_dir = write_input_folder(
            tmp_path,
            wh_waktu=[
                date_row(n, day) for n, day in enumerate([*days, date(1900, 1, 1)])
            ],
            wh_departemen=[(1, "STEADY", "A"), (2, "CLOSED", "A"), (3, "NEW", "A")],
            wh_absensi=[
                (n, 1, date_key, 1, dept_key, "Hadir")
                for n, (date_key, dept_key) in enumerate(attendance)
            ],
        )
        result_pdf = forecast.run_headcount_forecast(spark, input_dir).toPandas()
        assert result_pdf.departemen.value_counts().to_dict() == {
            "STEADY": 30,
            "CLOSED": 30,
        }
        assert result_pdf.actual.sum() == sum(day.weekday() for day in days[70:])
        assert result_pdf.forecast.to_numpy() == pytest.approx(
            result_pdf.actual.to_numpy()
        )

    def test_half_life_controls_weight_of_older_observations(self, spark, tmp_path):
        days = [
            forecast.FORECAST_START + timedelta(offset) for offset in range(-364, 0)
        ]
        date_keys = [n for n in range(len(days)) for _ in range(5 if n < 280 else 2)]
        input_dir = write_input_folder(
            tmp_path,
            wh_waktu=[date_row(n, day) for n, day in enumerate(days)],
            wh_departemen=[(1, "SHRUNK", "A")],
            wh_absensi=[
                (n, 1, date_key, 1, 1, "Hadir") for n, date_key in enumerate(date_keys)
            ],
        )
        for half_life, expected in [(14, 2), (1000, 5)]:
            result_df = forecast.headcount_forecast(
                read_star(spark, input_dir), half_life=half_life
            )
            assert {row.forecast for row in result_df.collect()} == {expected}

    def test_empty_input_returns_no_rows(self, spark, empty_dir):
        assert forecast.run_headcount_forecast(spark, empty_dir).isEmpty()


class TestShiftEffects:
    @pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
    def test_matches_dense_least_squares_solution(self, spark, request, tables):
        input_dir = request.getfixturevalue(tables)
        means_query = """
            SELECT id_karyawan, id_shift, count(*) AS n, avg(terlambat_menit) AS minutes
            FROM wh_absensi WHERE terlambat_menit IS NOT NULL GROUP BY ALL"""
        means_pdf = run_sql(means_query, input_dir).to_pandas()
        shift_dummies = pd.get_dummies(means_pdf.id_shift)
        employee_dummies = pd.get_dummies(means_pdf.id_karyawan)
        sqrt_weights = np.sqrt(means_pdf.n.to_numpy())
        design_matrix = (
            np.hstack([shift_dummies, employee_dummies]) * sqrt_weights[:, None]
        )
        coefs = np.linalg.lstsq(
            design_matrix, means_pdf.minutes * sqrt_weights, rcond=None
        )[0]
        shift_coefs, employee_coefs = np.split(coefs, [shift_dummies.shape[1]])
        expected = shift_coefs + np.average(
            employee_dummies @ employee_coefs, weights=means_pdf.n
        )

        adjusted_df = shift_effects.run_adjusted_shift_lateness(spark, input_dir)
        result_pdf = adjusted_df.orderBy("id_shift").toPandas()
        assert list(result_pdf.facts) == list(means_pdf.groupby("id_shift").n.sum())
        assert result_pdf.adjusted_mean.to_numpy() == pytest.approx(expected, abs=0.001)

    def test_controls_for_employee_effects(self, spark):
        rows = [(1, 1, 0)] * 9 + [(1, 2, 2), (2, 1, 30)] + [(2, 2, 32)] * 9
        rows += [(3, 3, 15), (3, 4, None)]
        facts_df = create_small_df(
            spark, rows, "id_karyawan int, id_shift bigint, terlambat_menit int"
        )
        first, second, isolated = sorted(
            shift_effects.adjusted_shift_lateness(facts_df).collect()
        )
        assert (first.plain_mean, second.plain_mean) == (3, 29)
        assert second.adjusted_mean - first.adjusted_mean == pytest.approx(2)
        total = sum(
            shift.facts * shift.adjusted_mean for shift in (first, second, isolated)
        )
        assert total == pytest.approx(335)

    def test_recovers_effects_for_sparsely_connected_shifts(self, spark):
        single_shift_df = spark.range(200_000).selectExpr(
            "id % 10 as id_karyawan", "id % 10 as id_shift"
        )
        cross_shift_df = spark.range(18).selectExpr("100 + id div 2", "(id + 1) div 2")
        minutes = expr("int(id_karyawan * 37 % 50 + id_shift * 3)")
        facts_df = single_shift_df.union(cross_shift_df).withColumn(
            "terlambat_menit", minutes
        )
        shifts = sorted(shift_effects.adjusted_shift_lateness(facts_df).collect())
        differences = np.diff([shift.adjusted_mean for shift in shifts])
        assert differences == pytest.approx([3] * 9, abs=0.001)

    def test_empty_input_returns_no_rows(self, spark, empty_dir):
        assert shift_effects.run_adjusted_shift_lateness(spark, empty_dir).isEmpty()


class TestSegments:
    def test_produces_four_compact_clusters(self, spark, sample_dir):
        profiles_pdf = segments.run_employee_segments(spark, sample_dir).toPandas()
        scaled_pdf = profiles_pdf[segments.PROFILE_FEATURES] / profiles_pdf[
            segments.PROFILE_FEATURES
        ].std(ddof=0)
        centroids_pdf = scaled_pdf.groupby(profiles_pdf.segment).mean()
        assert list(centroids_pdf.index) == [0, 1, 2, 3]
        squared_distances = (
            (scaled_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy()) ** 2
        ).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == profiles_pdf.segment).mean() >= 0.97
        assert (
            squared_distances[profiles_pdf.index, profiles_pdf.segment].mean()
            <= scaled_pdf.var(ddof=0).sum() / 2
        )

    def test_profile_features(self, spark, example_dir):
        profiles = sorted(
            collect_rows(segments.run_employee_segments(spark, example_dir))
        )
        assert [profile[:4] for profile in profiles] == [
            (1, 1 / 3, 1 / 3, 31.5),
            (2, 0.5, 0.0, 60.0),
            (3, 1 / 3, 0.0, 0.0),
            (4, 0.0, 0.5, 0.0),
        ]

    @pytest.mark.parametrize(
        "statuses", [[], ["Hadir"] * 3, ["Hadir", "Absen", "Absen"]]
    )
    def test_fewer_profiles_than_segments(self, spark, tmp_path, statuses):
        facts = [(n, n, 1, 1, 1, status) for n, status in enumerate(statuses)]
        input_dir = write_input_folder(tmp_path, wh_absensi=facts)
        profiles_df = segments.run_employee_segments(spark, input_dir)
        labels = [profile.segment for profile in profiles_df.collect()]
        assert (len(labels), len(set(labels))) == (len(statuses), len(set(statuses)))

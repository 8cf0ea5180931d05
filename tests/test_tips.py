import csv

import numpy as np
import pytest

from meterhouse.operators.columns import with_columns
from meterhouse.sources.tables import read_trip_records, table_path
from meterhouse.tips import queries, training
from meterhouse.tips.scoring import (
    CATEGORICAL_FEATURES,
    FEATURES,
    PREDICTION_COL,
    load_scorer,
    score_files,
)
from meterhouse.tips.served import (
    pair_instances_with_predictions,
    build_request_bodies,
    build_remote_scorer,
)
from tests.builders import row_multiset, write_lines

TRIP_FILE_LINES = [
    "Note,passenger_count,PULocationID,DOLocationID,payment_type,fare_amount,tolls_amount,"
    "trip_distance,lpep_pickup_datetime",
    '" a,""b""",2,1,5,1,,0.0,1.5,2020-03-08 02:30:00',
    ",,,,,,,,",
]


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_score_files_preserves_columns_and_appends_prediction(spark, odd_dir, tmp_path):
    write_lines(tmp_path / "trips.csv", TRIP_FILE_LINES)
    model_path = table_path(odd_dir, "tip_model_weights")
    score_files(spark, str(tmp_path / "trips.csv"), str(tmp_path / "out"), model_path)
    (part_file,) = (tmp_path / "out").glob("part-*")
    rows = list(csv.reader(part_file.read_text().splitlines()))
    assert [row[:-1] for row in rows] == list(csv.reader(TRIP_FILE_LINES))
    assert [row[-1] for row in rows] == [PREDICTION_COL, "0.75", "-0.25"]


def test_missing_input_or_model_fails_before_writing_output(spark, odd_dir, tmp_path):
    input_path = str(tmp_path / "trips.csv")
    output_dir = tmp_path / "out"
    with pytest.raises(FileNotFoundError, match="no CSV input"):
        score_files(
            spark, input_path, str(output_dir), table_path(odd_dir, "tip_model_weights")
        )
    write_lines(tmp_path / "trips.csv", TRIP_FILE_LINES)
    with pytest.raises(FileNotFoundError, match="no model"):
        score_files(spark, input_path, str(output_dir), str(tmp_path / "model"))
    assert not output_dir.exists()


def test_remote_scorer_batches_instances_and_accepts_list_predictions(spark, odd_dir):
    def predict(instances):
        assert len(instances) <= 7
        return [
            (
                [row["fare_amount"], 0.0]
                if row["PULocationID"] == "1"
                else row["passenger_count"]
            )
            for row in instances
        ]

    trips_df = read_trip_records(spark, odd_dir)
    expected_df = with_columns(
        trips_df, guess="if(pulocationid = 1, fare_amount, passenger_count)"
    )
    assert row_multiset(
        build_remote_scorer(lambda: predict, request_rows=7)(trips_df)
    ) == row_multiset(expected_df)
    with pytest.raises(Exception, match="got 1 predictions for 7 instances"):
        build_remote_scorer(lambda: lambda _: [1.0], request_rows=7)(trips_df).collect()


def test_request_bodies_round_trip_to_distinct_feature_rows(spark, data_dir):
    trips_df = read_trip_records(spark, data_dir)
    requests_df = build_request_bodies(trips_df, request_rows=50)
    instances_df = pair_instances_with_predictions(
        with_columns(requests_df, http_status="500", body="''")
    )
    feature_exprs = (
        f"string({name})" if name in CATEGORICAL_FEATURES else name for name in FEATURES
    )
    assert row_multiset(instances_df, *FEATURES) == row_multiset(
        trips_df.selectExpr(*feature_exprs).distinct()
    )
    batch_sizes = [
        row.instance_count for row in requests_df.orderBy("call_id").collect()
    ]
    assert set(batch_sizes[:-1]) == {50} and 0 < batch_sizes[-1] <= 50


def test_trained_model_outperforms_linear_fare_baseline(
    spark, sample_dir, odd_dir, tmp_path
):
    trips_df = read_trip_records(spark, sample_dir)
    model_path = str(tmp_path / "model")
    scored_pdf = training.predict_latest_month(trips_df, model_path).toPandas()
    labeled_pdf = training.select_training_rows(trips_df).toPandas()
    train_pdf = labeled_pdf[labeled_pdf.file_month < labeled_pdf.file_month.max()]
    coefficients = np.polyfit(train_pdf.fare_amount, train_pdf.tip_amount, 1)
    assert len(scored_pdf) == len(labeled_pdf) - len(train_pdf)
    baseline_rmse = rmse(
        np.polyval(coefficients, scored_pdf.fare_amount) - scored_pdf.tip_amount
    )
    assert rmse(scored_pdf[PREDICTION_COL] - scored_pdf.tip_amount) < baseline_rmse

    edge_case_pdf = load_scorer(spark, model_path)(
        read_trip_records(spark, odd_dir)
    ).toPandas()
    assert np.isfinite(edge_case_pdf[PREDICTION_COL]).all()


def test_latest_month_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    def predict_with_tip(tip: str) -> list[float]:
        tip_expr = f"if(filename LIKE '%2021-01%', {tip}, tip_amount)"
        trips_df = with_columns(read_trip_records(spark, odd_dir), tip_amount=tip_expr)
        scored_df = training.predict_latest_month(trips_df, str(tmp_path / tip))
        return scored_df.orderBy(*FEATURES).toPandas()[PREDICTION_COL].tolist()

    assert predict_with_tip("0") == pytest.approx(predict_with_tip("150"))


def test_backtest_trains_on_earlier_months_only(spark, sample_dir):
    labeled_pdf = training.select_training_rows(
        read_trip_records(spark, sample_dir)
    ).toPandas()
    folds_pdf = queries.backtest_tip_model(spark, sample_dir).toPandas()
    assert sorted(folds_pdf.file_month) == sorted(set(labeled_pdf.file_month))[1:]
    for fold in folds_pdf.itertuples():
        train_labels = labeled_pdf.tip_amount[labeled_pdf.file_month < fold.file_month]
        test_labels = labeled_pdf.tip_amount[labeled_pdf.file_month == fold.file_month]
        assert (fold.train_rows, fold.test_rows) == (
            len(train_labels),
            len(test_labels),
        )
        assert fold.baseline_rmse == pytest.approx(
            rmse(test_labels - train_labels.mean())
        )
    assert folds_pdf.model_rmse.mean() < folds_pdf.baseline_rmse.mean()

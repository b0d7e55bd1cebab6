"""Model jobs without any rows to learn from."""

import os

import pytest

from conftest import SMALL
from tabulon.plans import cafeteria, demand, digits, price_models, prices
from tabulon.sources.tables import read_table
from tabulon.streaming import jobs


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in os.listdir(SMALL):
        if name in {f"{t}.parquet" for t in ("shipments", "weather_events", "digit_samples", "image_uploads", "card_payments", "price_ticks",
                                             "cafeteria_lines", "pickup_requests", "service_responses", "audio_files")}:
            read_table(spark, SMALL, name[:-8]).limit(0).write.parquet(f"{folder}/{name}")
    return folder


@pytest.mark.parametrize("job, rows", [
    
    
    (digits.digit_l1_logistic, 4), (digits.digit_training_history, 0), (digits.digit_batch_scoring, 0),
     (jobs.fraud_alert_stream, 0),
    (price_models.price_model_comparison, 1), (price_models.price_boosting_history, 0), (prices.price_forecast_training, 0),
    (cafeteria.basket_recommendations, 0), (demand.pickup_bootstrap_band, 0)
    ])
def test_jobs_end_well_without_rows(spark, nothing, job, rows):
    assert job(spark, nothing).count() == rows

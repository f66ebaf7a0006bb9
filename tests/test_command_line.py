"""Jobs that the command line offers."""

from shelfcast.__main__ import available_jobs
from shelfcast.plans import forecasting


def test_jobs_with_optional_parameters_are_offered():
    jobs = available_jobs()
    assert {"daily_sales", "weekly_retrain", "train_challenger", "demand_forecast"} <= jobs.keys()
    assert forecasting.fit_on_history not in jobs.values()

"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterline.plans.catalog import QUERIES
from tests.support import assert_same_table, collect_arrow, run_sql

SORT_COLUMNS = {
    "trips_by_date": "date",
    "trips_by_weekday": "day_number",
    "pickups_by_hour": "hour",
    "dropoffs_by_hour": "hour",
    "trips_by_passenger_count": "passenger_count",
    "duration_by_pickup_hour": "pickup_hour",
    "duration_by_dropoff_hour": "dropoff_hour",
    "duration_by_weekday": "day_number",
    "duration_by_passenger_count": "passenger_count",
    "payment_mix_by_date": "date",
    "payment_share_by_date": "date",
    "avg_total_by_date": "date",
    "avg_tip_by_date": "date",
    "tip_percentage_by_date": "date",
    "avg_distance_by_date": "date",
    "top_routes": "route_rank",
    "pickups_by_zone": "pickup_location_id",
    "dropoffs_by_zone": "dropoff_location_id",
    "pickup_zone_map": "pickup_location_id",
    "dropoff_zone_map": "dropoff_location_id",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test. Queries run concurrently as small ones leave cores idle."""

    def run_query(name: str, data_dir: str):
        return collect_arrow(QUERIES[name].run(spark, data_dir))

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    cases = [
        (params["name"], request.getfixturevalue(params["data_dir"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(results, data_dir, name):
    actual = results[name, data_dir].result()
    expected = run_sql(data_dir, QUERIES[name].sql)
    assert_same_table(actual, expected)
    if sort_column := SORT_COLUMNS.get(name):
        assert actual[sort_column].to_pylist() == expected[sort_column].to_pylist()

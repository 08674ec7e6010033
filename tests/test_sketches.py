"""Compare approximate aggregates with exact results."""

import math

import pytest

from tests.compare import connect
from wattmill.plans import checks
from wattmill.sources.tables import NUMBER_COLUMNS


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_tolerance(spark, tables):
    sorted_values_sql = "SELECT plant_id, list({0} ORDER BY {0}) FROM energy_readings WHERE {0} NOT NULL GROUP BY 1"
    exact_values = {
        (plant, column): values
        for column in NUMBER_COLUMNS
        for plant, values in connect(tables)
        .sql(sorted_values_sql.format(column))
        .fetchall()
    }
    estimates = checks.approx_quartiles(spark, tables).collect()
    assert {row[:2] for row in estimates} == exact_values.keys()
    for plant, column, count, *quantiles in estimates:
        values = exact_values[plant, column]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.25, 0.5, 0.75, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count + 1)
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    exact_counts = connect(tables).sql(
        """SELECT plant_id, date_trunc('month', reading_ts)::DATE, count(*),
                  count(DISTINCT meter_id), count(DISTINCT (meter_id, reading_ts))
           FROM energy_readings WHERE reading_ts NOT NULL GROUP BY ALL ORDER BY ALL"""
    )
    estimates = sorted(checks.approx_reporting_coverage(spark, tables).collect())
    for estimate, expected in zip(estimates, exact_counts.fetchall(), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)

"""Reports that deal many lines to a stated number of tasks return the same rows."""

import pytest

from cadenza.operators.models import track_recommendations
from cadenza.operators.trends import sales_cube
from cadenza.plans import facts
from tests.fixture import small_store


@pytest.mark.parametrize("report, avoided", [
    (sales_cube, "Expand"),  # copies every row of a buyer before buyers are counted
    (track_recommendations, "LeftAnti"),  # shuffles the candidates once more than ranking them does
])
def test_same_rows_with_one_shuffle_by_buyer(spark, monkeypatch, report, avoided):
    store = small_store(spark)
    want = sorted(map(str, report(store).collect()))
    monkeypatch.setattr(facts, "LINES_PER_TASK", 1)
    many = report(store)
    assert want and sorted(map(str, many.collect())) == want
    plan = many._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [customer_id" in plan and avoided not in plan

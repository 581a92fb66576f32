"""Tests comparing trees trained on weighted aggregates with trees trained on individual rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log1p

from shelfcast.models.encoding import PREDICTORS, Encoding
from shelfcast.models.fitting import TrainingSet, fit_model
from shelfcast.models.learners import Boosting, Forest
from shelfcast.models.metrics import compute_metrics
from shelfcast.models.tallies import aggregate_cells
from shelfcast.session import stored
from tests.comparison import assert_rows

N_ROWS = 6000


@pytest.fixture(scope="module")
def rows(spark):
    column_overrides = {
        "family": expr("IF(id % 2 = 0, 'TEA', 'SOAP')"),
        "onpromotion": col("id") % 5,
        "oil_price": expr("IF(id % 7 = 0, NULL, 60 + id % 7 / 3)"),
        "sales": expr("exp(id % 2 * 3 + sqrt(id % 5) + id % 7 / 5 + id % 11 / 40)"),
    }
    return stored(
        spark.range(N_ROWS).withColumns(
            {name: lit(0) for name in PREDICTORS} | column_overrides
        )
    )


def test_aggregate_cells_preserves_totals_and_respects_max_bins(rows):
    high_cardinality_df = rows.withColumn("store_transactions", col("id"))
    cells = aggregate_cells(
        high_cardinality_df, Encoding.fit(high_cardinality_df), max_bins=4
    )
    totals = cells.agg(F.sum("weight"), F.sum(col("weight") * col("label"))).first()
    assert totals == pytest.approx((N_ROWS, rows.agg(F.sum(log1p("sales"))).first()[0]))
    assert cells.select("store_transactions").distinct().count() == 4


def test_training_on_aggregates_matches_row_level_training(rows, monkeypatch):
    learner = Boosting(trees=2, max_depth=3)
    row_level_model = fit_model(rows, learner)
    monkeypatch.setattr("shelfcast.models.fitting._TALLY_FROM_ROWS", 1)
    aggregated = TrainingSet.of(rows)
    assert_rows(aggregated.fit(learner).predict(rows), row_level_model.predict(rows))
    assert (
        compute_metrics(
            aggregated.fit(
                Forest(trees=4, max_depth=4, features_per_split="all")
            ).predict(rows)
        ).r2
        > 0.9
    )

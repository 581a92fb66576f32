"""Tests for anomaly detection in daily sales series."""

import math

from shelfcast.monitoring.anomalies import detect_anomalous_days
from tests.comparison import assert_rows
from tests.samples import NORMALISED_SALES, day


def test_flags_stockout_but_ignores_small_change_and_short_history(frame):
    histories = {
        "EMPTY SHELF": [9.0] * 14 + [0.0],
        "STEADY": [9.0] * 14 + [10.0],
        "YOUNG": [9.0] * 13 + [0.0],
    }
    rows = [
        (1, day(n), 1, family, qty, 0)
        for family, history in histories.items()
        for n, qty in enumerate(history)
    ]
    anomalies = detect_anomalous_days(frame(rows, NORMALISED_SALES))
    assert_rows(
        anomalies, [(1, "EMPTY SHELF", day(14), 0.0, False, 9.0, -math.log(10) / 0.1)]
    )

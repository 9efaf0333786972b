"""Stored baseline documents. The broken ones are made up for the test."""

import pytest

from shiftlens.plans import drift

BODIES = {"good": '{"num_samples": 3, "features": {"LoanAmount": {"mean": 1.0}}}', "cut": '{"num_samples": 3, "feat',
          "empty": '{"num_samples": 0, "features": {}}'}


@pytest.mark.data
def test_detection_against_one_stored_baseline(spark, small_dir):
    found = drift.drift_vs_stored_baseline(spark, small_dir, ["bl_20240924_v2"]).select("baseline_id").distinct().collect()
    assert [r[0] for r in found] == ["bl_20240924_v2"]

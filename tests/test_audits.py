"""The audits against SQL over the smallest tables, and the laws that their results obey."""

import duckdb
import pytest

from shiftlens.plans import audits, loan


@pytest.mark.parametrize("name", ["late_arrival_profile", "score_latency_profile"])
def test_audit_equals_sql(spark, small_dir, name):
    con = duckdb.connect()
    for t in ("applications", "score_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    want = con.execute(getattr(audits, f"{name.upper()}_SQL")).df()
    got = getattr(audits, name)(spark, small_dir).toPandas()
    keys = list(want.columns[:2])
    want, got = (d.astype({k: str for k in keys}).sort_values(keys).reset_index(drop=True) for d in (want, got))
    for key in keys:
        assert [k[:10] for k in want[key]] == [k[:10] for k in got[key]]
    for column in want.columns[2:]:
        assert got[column].astype(float).to_list() == pytest.approx(want[column].astype(float).to_list())


def test_decisions_add_up_to_labelled_applications(spark, small_dir):
    rows = audits.label_dependence_drift(spark, small_dir).toPandas()
    labelled = loan.batches(loan.labelled(loan.current(spark, small_dir))).count()
    assert rows.decisions.sum() >= labelled > 0 and rows.approval_rate.between(0, 1).all()
    assert rows.rate_change.dropna().to_list() == pytest.approx((rows.approval_rate - rows.baseline_rate).dropna().to_list())

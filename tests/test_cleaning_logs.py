"""The logs that cleaning jobs keep, against pandas, and a feed without purchases."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tablelens.jobs import cleaning
from tablelens.streaming import purchase_feed


@pytest.fixture
def logged(spark, monkeypatch, sf_mid):
    """Runs a job and returns the log that it has written."""
    def run(job) -> pd.DataFrame:
        paths = []
        for module in (cleaning,):
            keep = module.work_path
            monkeypatch.setattr(module, "work_path", lambda *a, keep=keep: paths.append(keep(*a)) or paths[-1])
        job(spark, sf_mid)
        return spark.read.parquet(paths[-1]).toPandas()

    return run


def test_logs_of_fills_and_removals(logged, sf_mid):
    loans = pd.read_parquet(os.path.join(sf_mid, "loan_book.parquet"))
    log = logged(cleaning.loans_fill_median).set_index("column_name")
    for c in ("credit_score", "debt_ratio"):
        assert log.loc[c, "count"] == loans[c].isna().sum() and float(log.loc[c, "detail"]) == loans[c].median()
    log = logged(cleaning.loans_fill_mode).set_index("column_name")
    assert log.loc["state", "count"] == loans["state"].isna().sum()
    assert logged(cleaning.loans_drop_incomplete)["count"].tolist() == [loans[["income", "credit_score"]].isna().any(axis=1).sum()]
    log = logged(cleaning.loans_keep_first).set_index("detail")["count"]
    assert log.to_dict() == {"original_rows": len(loans), "remaining_rows": loans["loan_id"].nunique(), "removed_rows": len(loans) - loans["loan_id"].nunique()}
    low, high = loans["credit_score"].quantile([0.25, 0.75])
    outside = (loans["credit_score"] < low - 1.5 * (high - low)) | (loans["credit_score"] > high + 1.5 * (high - low))
    assert logged(cleaning.loans_iqr_flags).set_index("column_name").loc["credit_score", "count"] == outside.sum()
    sample = logged(cleaning.loans_duplicate_report)
    assert 0 < len(sample) <= 20 and sample["loan_id"].isin(loans[loans.duplicated(keep=False)]["loan_id"]).all()


def test_an_empty_feed_has_no_days(spark, tmp_path):
    schema = "purchase_id bigint, purchase_amount double, channel string, purchase_ts timestamp_ntz, received_at timestamp_ntz"
    empty = spark.createDataFrame([], schema)
    (tmp_path / "landing").mkdir()
    purchase_feed.run_feed(spark, str(tmp_path / "landing"), empty.schema, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert purchase_feed.daily_totals(spark, str(tmp_path / "out")).count() == 0
    assert purchase_feed.late_arrivals(spark, str(tmp_path / "out")).count() == 0

"""Jobs without reference SQL, checked against brute-force counts over the same tables."""

import os

from skyledger.catalog import KEEP_LISTS, LISTED_CARRIERS, PANEL_INPUTS
from skyledger.plans import cleaning, extract, forecast, ingest
from skyledger.sources.audit import audit_inputs
from tests.oracle import data_dir, duck


def test_extract_counts_listed_rows_and_writes_one_folder_each(spark, scratch):
    root = data_dir("0.01")
    con = duck(root)
    listed = ", ".join(f"'{c}'" for c in LISTED_CARRIERS)
    out = {r["schedule"]: r["rows_written"] for r in extract.extract_schedules(spark, root, scratch).collect()}
    for name, rows in out.items():
        expected = con.execute(f"SELECT count(*) FROM sched_{name} WHERE UNIQUE_CARRIER IN ({listed})").fetchone()[0]
        assert rows == expected, name
        back = spark.read.option("header", True).csv(os.path.join(scratch, name))
        assert back.count() == expected and back.columns == KEEP_LISTS[name]
    assert sorted(out) == sorted(extract.EXTRACTED)


def test_export_writes_every_cleaned_table(spark, scratch):
    root = data_dir("0.001")
    status = {r["table"]: (r["status"], r["rows"]) for r in cleaning.export_cleaned_tables(spark, root, scratch).collect()}
    assert sorted(status) == sorted(cleaning.CLEANED)
    for name, (state, rows) in status.items():
        assert state == "ok"
        assert rows == cleaning.cleaned_frame(spark, root, name).count()


def test_audit_finds_every_panel_input(spark):
    root = data_dir("0.01")
    report = {r["name"]: (r["found"], r["bytes"]) for r in ingest.audit_panel_inputs(spark, root).collect()}
    assert sorted(report) == sorted(PANEL_INPUTS)
    for name, (found, size) in report.items():
        assert found and size == os.path.getsize(f"{root}/{name}.parquet")
    missing = {r["name"]: r["found"] for r in audit_inputs(spark, root, ["sched_b1", "sched_b"]).collect()}
    assert missing == {"sched_b1": True, "sched_b": False}


def test_fundamentals_forecast_trains_on_earlier_periods(spark):
    root = data_dir("0.01")
    out = forecast.forecast_from_fundamentals_job(spark, root).collect()
    assert out, "no predictions"
    for h in (1, 2, 3):
        rows = [r for r in out if r["horizon"] == h]
        train = [r for r in rows if r["split"] == "train"]
        test = [r for r in rows if r["split"] == "test"]
        assert train and test
        last_train = max(r["TARGET_YEAR"] * 4 + r["TARGET_QUARTER"] for r in train)
        assert all(r["TARGET_YEAR"] * 4 + r["TARGET_QUARTER"] > last_train for r in test)
        assert all(r["FEATURE_YEAR"] * 4 + r["FEATURE_QUARTER"] + h == r["TARGET_YEAR"] * 4 + r["TARGET_QUARTER"]
                   for r in rows)
        # Held-out error is finite and the fitted model beats predicting the training mean on training rows.
        mean = sum(r["actual_price"] for r in train) / len(train)
        fit_err = sum((r["predicted_price"] - r["actual_price"]) ** 2 for r in train)
        base_err = sum((mean - r["actual_price"]) ** 2 for r in train)
        assert fit_err <= base_err
        assert all(r["predicted_price"] == r["predicted_price"] for r in test)

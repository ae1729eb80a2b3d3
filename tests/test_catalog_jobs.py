"""Catalog discovery and profiling."""

import os


def test_dates_that_fail_to_parse_become_null(spark, scratch):
    path = os.path.join(scratch, "csvcat")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "monthly_email.csv"), "w") as fh:
        fh.write("territory_name__c,calendar_month_begin_date__c,calendar_month_end_date__c,num_of_emails_sent__c\n")
        fh.write("T1,2024-01-01,2024-01-31, 12\n")
        fh.write("T2,not a date,2024-02-29,x\n")
    from writerscope.sources.catalog import read_table
    df = read_table(spark, path, "monthly_email")
    types = dict(df.dtypes)
    assert types["calendar_month_begin_date__c"] == "date" and types["num_of_emails_sent__c"] == "bigint"
    rows = df.orderBy("territory_name__c").collect()
    assert rows[0].num_of_emails_sent__c == 12 and rows[1].calendar_month_begin_date__c is None
    assert rows[1].num_of_emails_sent__c is None


def test_run_analysis_saves_every_supported_table(spark, data_dir, scratch):
    from writerscope.plans.analysis_run import ANALYSES, run_analysis
    out = {r.analysis: r for r in run_analysis(spark, data_dir, os.path.join(scratch, "analysis")).collect()}
    assert set(out) == {a[0] for a in ANALYSES}
    assert all(r.status == "saved" and r.rows is not None for r in out.values())
    assert out["yoy_growth"].rows > 1


def test_run_analysis_skips_analyses_without_their_table(spark, data_dir, scratch):
    import shutil
    from writerscope.plans.analysis_run import run_analysis
    only = os.path.join(scratch, "providers_only")
    os.makedirs(only, exist_ok=True)
    shutil.copy(os.path.join(data_dir, "hcp_universe.parquet"), os.path.join(only, "hcp_universe.parquet"))
    out = {r.analysis: r for r in run_analysis(spark, only, os.path.join(scratch, "analysis_only")).collect()}
    assert out["segment_distribution"].status == "saved"
    assert out["enrollment_stats"].status == "skipped" and "monthly_kpis" in out["enrollment_stats"].note
    assert out["call_volume"].status == "skipped"


def test_read_records_trims_skips_blanks_and_coerces(spark, scratch):
    from writerscope.sources.records import read_records
    folder = os.path.join(scratch, "upload")
    os.makedirs(folder, exist_ok=True)
    # Made-up upload rows: spaces, a blank line, empty cells, a text column.
    with open(os.path.join(folder, "records.csv"), "w") as fh:
        fh.write("territory_id,segment,power_score,call_count\n")
        fh.write(" T1 , Writer , 12.5 , 3\n")
        fh.write("\n")
        fh.write("T2,,  ,7\n")
        fh.write("T3,Potential Writer,-1.25,\n")
    df = read_records(spark, folder)
    types = dict(df.dtypes)
    assert types["power_score"] == "double" and types["call_count"] == "double"
    assert types["territory_id"] == "string" and types["segment"] == "string"
    rows = {r.territory_id: r for r in df.collect()}
    assert set(rows) == {"T1", "T2", "T3"}
    assert rows["T1"].segment == "Writer" and rows["T1"].power_score == 12.5 and rows["T1"].call_count == 3.0
    assert rows["T2"].segment is None and rows["T2"].power_score is None
    assert rows["T3"].call_count is None
    jsonl = os.path.join(scratch, "upload_json")
    os.makedirs(jsonl, exist_ok=True)
    with open(os.path.join(jsonl, "records.json"), "w") as fh:
        fh.write('{"power_score": " 4.5 ", "segment": "Writer"}\n{"power_score": 2, "segment": ""}\n')
    got = sorted((r.power_score, r.segment) for r in read_records(spark, jsonl, "json").collect())
    assert got == [(2.0, None), (4.5, "Writer")]

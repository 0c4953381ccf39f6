"""Raw exports keep every value on import."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from bistro.plans import imports


def test_latin1_export_keeps_text_and_digits(spark, tmp_path):
    names = [f.split()[0] for f in imports.ORDER_LINE_SCHEMA.split(", ")]
    given = {"ORDERNUMBER": "10100", "SALES": "12500000.57", "POSTALCODE": "02138", "TERRITORY": "NA", "CITY": " Málaga ",
             "ADDRESSLINE1": '"1 ""Main"" St,\r\nfloor 2\rback"', "STATUS": '""'}
    order = sorted(names)  # columns are found by name, not by place
    (tmp_path / "export.csv").write_bytes(
        (",".join(order) + "\n" + ",".join(given.get(n, "") for n in order) + "\n").encode("latin-1"))
    row, = imports.import_sales_export(spark, str(tmp_path / "export.csv")).collect()
    assert {k: v for k, v in row.asDict().items() if v is not None} == {
        "ORDERNUMBER": 10100, "SALES": 12500000.57, "POSTALCODE": "02138", "TERRITORY": "NA", "CITY": " Málaga ",
        "ADDRESSLINE1": '1 "Main" St,\r\nfloor 2\rback'}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_json_records_keep_utc_times_in_any_session_zone(spark, tmp_path, zone):
    records = {
        "repo_branches": [{"name": "main", "commit": {"sha": "a"}}],
        "repo_commits": [{"sha": "a", "branch": "main", "commit": {"author": {"name": " Zoë", "date": "2021-03-14T02:30:00.123456Z"}}},
                         {"sha": "b", "branch": "main", "commit": {}}, {"sha": "c", "branch": "main", "commit": {"author": {"name": "x"}}}],
        "pull_requests": [{"url": "u", "number": 1, "created_at": "2021-03-14T02:30:00Z"}],
    }
    for name, rows in records.items():
        (tmp_path / f"{name}.json").write_text("\n".join(map(json.dumps, rows)), encoding="utf-8")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        commits = imports.import_repo_records(spark, str(tmp_path), str(tmp_path / "out"))
        assert {tuple(r) for r in commits.collect()} == {
            ("a", "main", " Zoë", dt.datetime(2021, 3, 14, 2, 30, 0, 123456)), ("b", "main", None, None), ("c", "main", "x", None)}
        pull, = spark.read.parquet(str(tmp_path / "out" / "pull_requests")).collect()
        assert (pull.created_at, pull.merged_at, pull.head) == (dt.datetime(2021, 3, 14, 2, 30), None, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

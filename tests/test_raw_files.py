"""Raw files with marker texts, absent and damaged ones, and the jobs over incomplete rows."""

from __future__ import annotations

import pytest

from bistro.plans import catalogue, imports, sales
from bistro.sources.files import load_tables, read_parquet, write_parquet
from tests.support import compare


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_jobs_match_their_reference_sql(spark, request, tables):
    data = request.getfixturevalue(tables)
    assert compare(catalogue.catalogue_number_histograms(spark, data), catalogue.CATALOGUE_NUMBER_HISTOGRAMS_SQL, data) == []
    assert compare(sales.complete_order_lines(spark, data), sales.COMPLETE_ORDER_LINES_SQL, data) == []


def test_markers_mean_missing_and_other_text_stays(spark, tmp_path):
    # Made-up passengers.
    (tmp_path / "train.csv").write_text(
        'PassengerId,Survived,Name,Age,Ticket,Cabin\n1,1,"Doe, ""Jo""\nAnn",NA,007,N/A\n2,null,na,0.42,NaN,"  C1 "\n', encoding="utf-8")
    (tmp_path / "test.csv").write_text("Name,PassengerId,Age\nNULL,3,\n", encoding="utf-8")
    files = {name: str(tmp_path / f"{name}.csv") for name in ("train", "test")}
    found = imports.import_passenger_files(spark, files, str(tmp_path / "out")).orderBy("PassengerId")
    rows = [tuple(r) for r in found.select("Split", "Survived", "Name", "Age", "Ticket", "Cabin").collect()]
    assert rows == [("train", 1, 'Doe, "Jo"\nAnn', None, "007", None), ("train", None, "na", 0.42, None, "  C1 "), ("test", None, "NULL", None, None, None)]
    missing = {(r.Split, r.column_name): r.missing for r in read_parquet(spark, str(tmp_path / "out/missing_values")).collect()}
    assert missing["train", "Age"] == 1 and missing["test", "Survived"] == 1 and missing["train", "Name"] == 0


def test_absent_and_damaged_files_keep_none_from_loading(spark, tmp_path):
    names = ("good", "cut", "absent", "empty")
    paths = {name: str(tmp_path / name) for name in names}
    write_parquet(spark.range(5).coalesce(1), paths["good"])
    write_parquet(spark.range(0), paths["empty"])
    whole = next((tmp_path / "good").glob("*.parquet")).read_bytes()
    (tmp_path / "cut").write_bytes(whole[: len(whole) // 2])
    loaded, report = load_tables(spark, paths)
    assert {r.name: (r.status, r.row_count) for r in report.collect()} == {
        "good": ("loaded", 5), "cut": ("unreadable", None), "absent": ("missing", None), "empty": ("loaded", 0)}
    assert sorted(loaded) == ["empty", "good"] and spark.table("good").count() == 5

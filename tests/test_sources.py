"""Sources, sinks and the catalog: round trips, partition layout and pruning."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from bistro import jobs
from bistro.plans import store
from bistro.sources import catalog
from bistro.sources.files import read_csv, read_parquet, write_csv, write_partitioned


def _row_key(row):
    return tuple((v is not None, str(v)) for v in row)


def test_csv_round_trip_keeps_padding_quotes_and_nulls(spark):
    # Made-up rows for the test.
    rows = [(1, "  padded  ", 'say "hi", then go', None), (2, "", "line", "x"), (3, "\tTab", "a,b", "")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string")
    path = tempfile.mkdtemp(prefix="bistro-csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema)
    assert sorted(back.collect(), key=_row_key) == sorted(df.collect(), key=_row_key)


def test_store_csv_hand_off_reads_back_the_written_rows(spark, odd):
    out = jobs.prepare_store_csv(spark, odd)
    expected = store.prepare_store_csv(store.load_store_orders(spark, odd))
    assert sorted(out.collect(), key=_row_key) == sorted(expected.collect(), key=_row_key)


def test_partitioned_write_keeps_null_partition_and_two_digit_month(spark, sf001):
    curated = jobs.curate_store_sales(spark, sf001)
    loc = curated.location.removeprefix("file:")
    dirs = os.listdir(loc)
    assert "anio=__HIVE_DEFAULT_PARTITION__" in dirs
    assert curated.where(F.col("anio").isNull()).count() == curated.where(F.col("mes").isNull()).count() > 0
    months = {r.mes for r in curated.select("mes").distinct().collect() if r.mes}
    assert months and all(len(m) == 2 for m in months)
    assert curated.count() == store.load_store_orders(spark, sf001).count()


def test_partition_filter_reaches_the_scan(spark, sf001):
    curated = jobs.curate_store_sales(spark, sf001)
    q = read_parquet(spark, curated.location, curated.schema).where((F.col("anio") == 2023) & (F.col("mes") == "04"))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "anio" in plan
    pruned = q.select("sales")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sales:double>" in pruned


def test_catalog_table_is_idempotent_and_dropping_keeps_files(spark, sf001):
    curated = jobs.curate_store_sales(spark, sf001)
    base = tempfile.mkdtemp(prefix="bistro-db-")
    t1 = store.register_sales_table(spark, curated.location, database_location=base)
    t2 = store.register_sales_table(spark, curated.location, database_location=base)
    assert t1.count() == t2.count() == curated.count()
    catalog.drop_table(spark, f"{store.ANALYTICS_DB}.{store.SALES_TABLE}")
    assert read_parquet(spark, curated.location).count() == curated.count()


def test_dynamic_overwrite_replaces_only_present_partitions(spark):
    path = tempfile.mkdtemp(prefix="bistro-dyn-") + "/t"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    write_partitioned(df, path, ["p"])
    write_partitioned(spark.createDataFrame([(3, "a")], "v int, p string"), path, ["p"], dynamic=True)
    assert sorted(tuple(r) for r in read_parquet(spark, path).collect()) == [(2, "b"), (3, "a")]


def test_raw_csv_export_curates_like_the_landed_table(spark, sf001):
    from bistro.plans import market
    landed = market.load_market_orders(spark, sf001)
    headers = {"order_id": "Order ID", "date": "Date", "ship_city": "ship-city", "b2b": "B2B"}
    raw = landed.select(*[F.col(c).alias(headers.get(c, c)) for c in landed.columns])
    path = tempfile.mkdtemp(prefix="bistro-raw-") + "/export"
    write_csv(raw, path)
    via_csv = market.curate_market_orders_job(spark, sf001, csv_path=path)
    expected = market.curate_market_orders(landed)
    assert via_csv.columns == expected.columns
    assert via_csv.count() == expected.count() and via_csv.exceptAll(expected).isEmpty()


def test_raw_csv_text_keeps_leading_zeros_and_large_amounts(spark):
    from bistro.plans import market, store
    path = tempfile.mkdtemp(prefix="bistro-csv-")
    with open(f"{path}/store.csv", "w") as f:
        f.write("Postal Code,Row ID,Sales\n02138,1,5.5\n")
    row = store.load_store_orders(spark, f"{path}/store.csv", csv=True).first()
    assert (row.postal_code, row.row_id, row.sales, row.city) == ("02138", 1, 5.5, None)
    with open(f"{path}/market.csv", "w") as f:
        f.write("index,Date,Amount\n1,04-30-23,12500000.50\n")
    assert market.curate_market_orders(market.load_market_csv(spark, f"{path}/market.csv")).first().amount == 12500000.5


def test_reports_see_files_that_land_later_in_the_session(spark, sf001):
    from bistro.plans import sales
    landed = sales.load_order_lines(spark, sf001)
    folder = tempfile.mkdtemp(prefix="bistro-landing-")
    early = F.col("ORDERNUMBER") % 10 == 0
    landed.where(early).write.parquet(f"{folder}/order_lines.parquet")
    before = jobs.monthly_sales_trend(spark, folder).count(), jobs.rfm_metrics(spark, folder).count()
    landed.where(~early).write.mode("append").parquet(f"{folder}/order_lines.parquet")
    assert jobs.monthly_sales_trend(spark, folder).collect() == jobs.monthly_sales_trend(spark, sf001).collect()
    assert jobs.rfm_metrics(spark, folder).count() == jobs.rfm_metrics(spark, sf001).count() > before[1]


def test_streams_read_every_file_of_a_table(spark, sf001):
    folder = tempfile.mkdtemp(prefix="bistro-parts-")
    for table in ("market_orders", "store_orders"):
        read_parquet(spark, f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    for place in (folder, sf001):
        stream, batch = jobs.stream_curate_market_orders(spark, place), jobs.curate_market_orders(spark, sf001)
        assert stream.count() == batch.count() > 0 and stream.exceptAll(batch.select(stream.columns)).isEmpty()
        assert jobs.stream_margin_monthly(spark, place).count() == jobs.margin_kpi_monthly(spark, sf001).count() > 0


def test_command_line_runner_writes_a_job_result(spark, sf001, capsys):
    from bistro.__main__ import available, main
    assert "margin_kpi" in available() and len(available()) >= 100
    assert main(["--list"]) == 0 and "margin_kpi" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="bistro-cli-") + "/kpi"
    assert main(["margin_kpi", sf001, "--out", out]) == 0
    assert read_parquet(spark, out).count() == jobs.margin_kpi(spark, sf001).count()


def test_pointed_partitions_are_the_only_ones_touched(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2020, "01"), (2, 2020, "02")], "x int, y int, m string")
    rows.write.partitionBy("y", "m").parquet(f"{tmp_path}/old")
    spark.createDataFrame([(7, 2020, "01")], rows.schema).write.partitionBy("y", "m").parquet(f"{tmp_path}/new")
    catalog.drop_table(spark, "pointed")
    catalog.create_external_table(spark, "pointed", [("x", "int")], [("y", "int"), ("m", "string")], f"{tmp_path}/old")
    month = {"y": 2020, "m": "01"}
    catalog.point_partitions(spark, "pointed", [(month, f"{tmp_path}/old/y=2020/m=01")])
    assert [tuple(r) for r in spark.table("pointed").collect()] == [(1, 2020, "01")]  # the other folder isn't looked for
    catalog.point_partitions(spark, "pointed", [(month, f"{tmp_path}/new/y=2020/m=01")])
    assert [tuple(r) for r in spark.table("pointed").collect()] == [(7, 2020, "01")]
    catalog.point_partitions(spark, "pointed", [])
    assert catalog.table_location(spark, "pointed").endswith("/old") and catalog.table_location(spark, "absent_table") is None
    catalog.drop_table(spark, "pointed")

"""The observation build from files: CSV folders, replacement of the table, damaged weather, quarantine."""

import logging

import pytest
from pyspark.sql import functions as F
from airpulse.sources.raw_rows import read_station_csv

HEADER = "year,month,day,hour,PM2.5,TEMP,station"


@pytest.fixture
def places(spark, tmp_path):
    sites = str(tmp_path / "sites")
    spark.createDataFrame([("North", 40.0, 116.0)], "site_name string, lat double, lon double").write.parquet(sites)
    (tmp_path / "exports").mkdir()
    return tmp_path / "exports", str(tmp_path / "out"), sites


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_csv_folder_reads_each_file_by_its_own_header(spark, places):
    folder, *_ = places
    (folder / "north gate.csv").write_text(f"﻿{HEADER}\n2025,1,2,3,4.5,-1,North\n\n2025,1,2,4, 5 ,NA,North\n")
    (folder / "b+c.csv").write_text('station,hour,day,month,year,"PM10"\r\n"South, old",3,2,1,2025,7\r\n')
    (folder / "notes.txt").write_text("no export")
    got = rows(read_station_csv(spark, str(folder)).orderBy("source_file", "line_no").select("source_file", "line_no", "station", "hour", "pm2_5", "pm10", "temp", "o3"))
    assert got == [
        ("b+c.csv", 2, "South, old", "3", None, "7", None, None),
        ("north gate.csv", 2, "North", "3", "4.5", None, "-1", None),
        ("north gate.csv", 4, "North", "4", " 5 ", None, "NA", None),
    ]
    (folder / "PRSA_Data_x.csv").write_text(f"{HEADER}\n2025,1,2,3,1,1,West\n")
    assert [r.station for r in read_station_csv(spark, str(folder)).collect()] == ["West"]


def test_line_numbers_hold_across_file_blocks(spark, places):
    folder, *_ = places
    (folder / "long.csv").write_text(f"{HEADER}\n" + "".join(f"2025,1,2,3,{i},1,North\n" for i in range(2, 2000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000b")
    try:
        df = read_station_csv(spark, str(folder))
        assert df.where(F.col("pm2_5").cast("bigint") != F.col("line_no")).isEmpty() and df.count() == 1998
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_folder_without_files_or_key_columns_fails(spark, places):
    folder, *_ = places
    with pytest.raises(FileNotFoundError):
        read_station_csv(spark, str(folder))
    (folder / "good.csv").write_text(f"{HEADER}\n2025,1,2,3,1,1,North\n")
    (folder / "bad one.csv").write_text("year,month,day,PM2.5\n2025,1,2,3\n")
    with pytest.raises(ValueError, match="bad one.csv lacks hour, station"):
        read_station_csv(spark, str(folder))

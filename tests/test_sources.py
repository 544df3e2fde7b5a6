import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paddock.sources.csv import csv_read, csv_scan, csv_sink, infer_csv_types
from paddock.sources.layers import read_layer_table, table_path, write_layer_table
from paddock.sources.parquet import parquet_sink


def test_csv_round_trip_keeps_awkward_text_nulls_and_microseconds(spark, scratch):
    # Made-up rows for the test: odd spacing, quotes, separators, line breaks and accents.
    rows = [
        (1, " Monaco ", 'say "hi", then go', dt.datetime(2024, 5, 26, 13, 0, 0, 123456)),
        (2, "", "line one\nline two", None),
        (3, None, "Ł" * 3000, dt.datetime(2001, 1, 1)),
        (3, None, "Ł" * 3000, dt.datetime(2001, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id bigint, name string, note string, at timestamp")
    path = os.path.join(scratch, "t.csv")
    csv_sink(df, path)
    csv_sink(df, path)
    back = csv_read(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_inference_reads_missing_tokens_and_keeps_dates_as_text(spark, scratch):
    path = os.path.join(scratch, "raw.csv")
    with open(path, "w") as fh:
        fh.write("a,b,c,d,e,f,g\n")
        fh.write("1,1.5,True,2024-03-02,1:31:44.742,NA,x\n")
        fh.write("NA,None,False,2024-03-03,1:30:00.000,,y\n")
        fh.write(",2,,N/A,n/a,null,NaN\n")
    types = {r["column_name"]: r["inferred_type"] for r in infer_csv_types(spark, path).collect()}
    assert types == {"a": "BIGINT", "b": "DOUBLE", "c": "BOOLEAN", "d": "STRING", "e": "STRING", "f": "DOUBLE", "g": "STRING"}
    df = csv_scan(spark, path)
    assert dict(df.dtypes) == {"a": "bigint", "b": "double", "c": "boolean", "d": "string", "e": "string", "f": "double", "g": "string"}
    rows = df.orderBy(F.col("b").asc_nulls_last()).collect()
    assert rows[0]["a"] == 1 and rows[0]["d"] == "2024-03-02" and rows[0]["e"] == "1:31:44.742"
    assert rows[1]["d"] is None and rows[1]["g"] is None and rows[1]["a"] is None
    assert rows[2]["a"] is None and rows[2]["b"] is None and rows[2]["c"] is False


def test_layer_read_prefers_parquet_and_falls_back_to_csv(spark, scratch):
    pq_only = spark.createDataFrame([(1, "p")], "k bigint, v string")
    csv_only = spark.createDataFrame([(2, "c")], "k bigint, v string")
    write_layer_table(pq_only, scratch, "pq_only")
    csv_sink(csv_only, table_path(scratch, "csv_only", "csv"))
    write_layer_table(pq_only, scratch, "both")
    csv_sink(csv_only, table_path(scratch, "both", "csv"))
    assert read_layer_table(spark, scratch, "pq_only").collect()[0]["v"] == "p"
    from_csv = read_layer_table(spark, scratch, "csv_only")
    assert from_csv.collect()[0]["v"] == "c" and dict(from_csv.dtypes)["k"] == "bigint"
    assert read_layer_table(spark, scratch, "both").collect()[0]["v"] == "p"
    with pytest.raises(FileNotFoundError):
        read_layer_table(spark, scratch, "neither")


def test_the_format_written_last_is_read_with_its_types(spark, scratch):
    # Made-up texts that CSV readers like to change.
    texts = ["NA", "", None, " a ", 'say ""hi""', "one\r\ntwo\rthree\nfour", "back\\slash\\", "é,é;\t", "null", "#"]
    rows = [(i, t, 0.1 + i / 3, dt.datetime(2024, 5, 26, 13, 0, 0, 123456)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:1], "k bigint, v string, x double, at timestamp")
    write_layer_table(df.limit(1), scratch, "t")
    back = write_layer_table(df, scratch, "t", "csv")
    assert back.dtypes == df.dtypes and sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    write_layer_table(df.limit(2), scratch, "t")
    assert read_layer_table(spark, scratch, "t").count() == 2


def test_unreadable_parquet_is_an_error_not_a_fallback(spark, scratch):
    os.makedirs(table_path(scratch, "broken"))
    with open(os.path.join(table_path(scratch, "broken"), "part-0.parquet"), "w") as fh:
        fh.write("not parquet")
    csv_sink(spark.createDataFrame([(1,)], "k bigint"), table_path(scratch, "broken", "csv"))
    with pytest.raises(Exception) as err:
        read_layer_table(spark, scratch, "broken").collect()
    assert not isinstance(err.value, FileNotFoundError)


def test_parquet_sink_overwrites(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k bigint, v string")
    path = os.path.join(scratch, "t.parquet")
    parquet_sink(df, path)
    back = parquet_sink(df, path)
    assert back.count() == 2 and back.columns == ["k", "v"]

"""Readers match columns by name; alignment and imputation behave as documented."""

import pytest
from pyspark.errors import AnalysisException

from churnlens.operators.align import align_features
from churnlens.sources.events import read_event_exports, union_event_files


def test_union_matches_by_name(spark, tmp_path):
    a = tmp_path / "a.csv"
    b = tmp_path / "b.csv"
    a.write_text("u,b\n1,x\n")
    b.write_text("b,u\ny,2\n")
    rows = sorted(tuple(r) for r in union_event_files(spark, [str(a), str(b)]).select("u", "b").collect())
    assert rows == [("1", "x"), ("2", "y")]


def test_align_adds_missing_as_zero(spark):
    df = spark.createDataFrame([(1, 5.0, 9.0)], "user_id long, b double, z double")
    out = align_features(df, ["a", "b"])
    assert out.columns == ["user_id", "a", "b"]
    assert tuple(out.first()) == (1, 0, 5.0)


def test_exports_keep_odd_text_and_name_their_file(spark, tmp_path):
    # Made-up exports with reordered columns and awkward text.
    a, b = tmp_path / "2024-Jul.csv", tmp_path / "2024-Aug.csv"
    a.write_text('event_time,event_type,user_id,brand\nt1,view,9007199254740993," a\\,""b""\nc "\n')
    b.write_text('user_id,brand,event_type,event_time\n2,,cart,t2\n2,"",cart,t2\n')
    rows = read_event_exports(spark, [str(a), str(b)]).select("event_time", "event_type", "user_id", "brand", "source_file")
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("t1", "view", 9007199254740993, ' a\\,"b"\nc ', "2024-Jul.csv"),
        ("t2", "cart", 2, None, "2024-Aug.csv"),
        ("t2", "cart", 2, None, "2024-Aug.csv"),
    ]
    with pytest.raises(AnalysisException):
        read_event_exports(spark, [str(a), str(tmp_path / "2024-Sep.csv")])
    a.write_text("event_time,user_id\nt1,1\n")
    with pytest.raises(ValueError):
        read_event_exports(spark, [str(a)])


def test_exports_without_line_breaks_are_read_in_parts(spark, tmp_path):
    path = tmp_path / "2024-Jul.csv"
    path.write_text("event_time,event_type,user_id,brand\n" + "".join(f't{i},view,{i},"a, ""{i}"" "\n' for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        split = read_event_exports(spark, [str(path)], line_breaks=False)
        whole = read_event_exports(spark, [str(path)])
        assert split.rdd.getNumPartitions() > whole.rdd.getNumPartitions() == 1
        assert sorted(split.select("user_id", "brand").collect()) == sorted(whole.select("user_id", "brand").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

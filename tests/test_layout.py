"""Files laid out by several columns: rows are kept, and a filter on any of the columns skips most files."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverbed.sources.layout import stored_bytes, write_along_curve


def test_filters_on_each_column_skip_most_files(spark, tmp_path):
    n = 60_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 1000 != 0, 20250101 + F.pmod(F.xxhash64("id"), F.lit(300))).cast("int").alias("day"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.md5((F.col("id") % 97).cast("string"))).alias("store"),
        F.concat(F.lit("sku"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5000))).alias("product"), "id")
    rows.write.parquet(f"{tmp_path}/plain")
    plain = spark.read.parquet(f"{tmp_path}/plain")
    write_along_curve(plain, f"{tmp_path}/sorted", ["day", "store", "product"], file_bytes=stored_bytes(plain) // 64)
    table = spark.read.parquet(f"{tmp_path}/sorted")
    assert table.exceptAll(plain).isEmpty() and table.count() == n
    columns = ["day", "store", "product"]
    files = table.groupBy("_metadata.file_path").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]).collect()
    assert 50 <= len(files) <= 66
    for column in columns:
        asked = [r[0] for r in plain.select(column).dropna().distinct().orderBy(F.rand(1)).limit(50).collect()]
        read = sum(r[f"min_{column}"] <= v <= r[f"max_{column}"] for v in asked for r in files)
        share = read / len(asked) / len(files)
        print(f"a filter on {column} reads {share:.0%} of the files")
        assert share < 0.5, column


def test_empty_and_single_valued_tables(spark, tmp_path):
    for name, rows in (("empty", []), ("nulls", [(None, None)]), ("one", [(1, "a"), (1, "a")])):
        spark.createDataFrame(rows, "a int, b string").write.parquet(f"{tmp_path}/{name}")
        write_along_curve(spark.read.parquet(f"{tmp_path}/{name}"), f"{tmp_path}/{name}_sorted", ["a", "b"])
        assert [tuple(r) for r in spark.read.schema("a int, b string").parquet(f"{tmp_path}/{name}_sorted").collect()] == rows


def test_rows_that_compress_well_are_sorted_in_parts(spark, tmp_path):
    rows = spark.range(40_000).select((F.col("id") % 500).alias("a"), F.lit("x" * 100).alias("b"))
    rows.write.parquet(f"{tmp_path}/plain")
    write_along_curve(spark.read.parquet(f"{tmp_path}/plain"), f"{tmp_path}/sorted", ["a"], sorted_bytes=1 << 20)
    table = spark.read.parquet(f"{tmp_path}/sorted")
    assert 4 <= len(table.inputFiles()) <= 8 and table.exceptAll(rows).isEmpty() and table.count() == 40_000

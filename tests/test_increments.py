"""Insert-only dimensions, partition overwrite and the monthly loads."""
from metroflow.sources.sinks import overwrite_partitions


def test_partition_overwrite_leaves_other_partitions(spark, scratch_dir):
    path = f"{scratch_dir}/delta"
    overwrite_partitions(spark.createDataFrame([(1, "x"), (2, "y")], "batch int, v string"), path, ["batch"])
    overwrite_partitions(spark.createDataFrame([(2, "z")], "batch int, v string"), path, ["batch"])
    got = sorted((r.batch, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, "x"), (2, "z")]

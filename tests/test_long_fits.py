"""Fits that pass over their rows many times get a partition for each core."""

from tabprep.session import per_core


def test_long_fits_get_at_most_one_partition_for_each_core(spark):
    cores = spark.sparkContext.defaultParallelism
    many = per_core(spark.range(1000, numPartitions=5 * cores))
    assert many.rdd.getNumPartitions() == cores and many.count() == 1000
    assert per_core(spark.range(10, numPartitions=1)).rdd.getNumPartitions() == 1

"""Results do not depend on how the work is partitioned."""

import os

from paddock.plans import jobs


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_results_are_the_same_for_any_shuffle_partition_count(spark, data_root):
    raw = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(
                (
                    _rows(jobs.driver_summary(spark, raw)),
                    _rows(jobs.correlation_matrix(spark, raw)),
                    _rows(jobs.mutual_information(spark, raw)),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]

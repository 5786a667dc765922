import os

from cohortlens.__main__ import main


def test_query_to_folder(spark, data_dir, scratch):
    out = os.path.join(scratch, "count")
    main(["query", "feature_count", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["n_features"] > 0

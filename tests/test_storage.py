import glob

from cohortlens.storage import discard, materialize, output_root


def test_discard_removes_only_what_was_materialized(spark, tmp_path):
    kept = spark.range(3)
    kept.write.parquet(str(tmp_path / "own"))
    written = materialize(kept, "to-discard")
    folders = f"{output_root(spark).removeprefix('file:')}/cohortlens-out/to-discard-*"
    assert written.count() == 3 and len(glob.glob(folders)) == 1
    discard(written, spark.read.parquet(str(tmp_path / "own")), kept)
    assert glob.glob(folders) == []
    assert spark.read.parquet(str(tmp_path / "own")).count() == 3
    discard(written)

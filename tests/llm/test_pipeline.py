import os

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        path = docs.sparkSession.sparkContext.getCheckpointDir() + "/" + name.replace(" ", "_")
        kept.write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]

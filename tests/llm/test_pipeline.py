"""All stages on a few planted documents."""

import numpy as np

from corpus_pipeline import STAGES, run


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = np.random.default_rng(8)
    salad = lambda n: " ".join(f"word{i}" for i in rng.integers(0, 500, n))
    plain = [(k, salad(60)) for k in range(60)]
    # "grobnik" stands for an insult.
    toxic = [(100 + k, f"{salad(20)} grobnik {salad(9)} grobnik {salad(9)}") for k in range(30)]
    item = salad(14)
    planted = [(200, plain[0][1].upper()), (201, plain[1][1] + " end"), (202, f"{salad(30)} {item} {salad(5)}"),
               (203, None), (204, "")]
    columns = "doc_id long, text string"
    spark.createDataFrame(plain + toxic + planted, columns).selectExpr("*", "'en' AS lang").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k >= 100)) for k, _ in plain + toxic], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema == docs.schema
    kept = {r.doc_id for r in run(spark, str(tmp_path)).collect()}
    assert kept == set(range(1, 60)) | {200, 204}

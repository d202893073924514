"""Documents here are made up for the tests."""
import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_end_in_pieces(spark, tmp_path):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(500)]
    rows = [(i, " ".join(rng.choice(words) for _ in range(40)), "en", f"s{i % 2}", 1)
            for i in range(60)]
    rows += [(100 + i, rows[i][1], "en", "s0", 1) for i in range(5)] + [(200, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert stages["toxicity"](spark, docs, str(tmp_path)).count() == 66
    single = stages["near_duplicates"](spark, docs, str(tmp_path))
    assert single.columns == docs.columns
    assert sorted(r.doc_id for r in single.collect()) == [*range(60), 200]
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in out.collect()} <= {*range(60), 200} and out.count() > 30

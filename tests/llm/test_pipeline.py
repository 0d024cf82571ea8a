"""The stages over the stored documents, each judged on what it received."""

import corpus_pipeline
from trendline.llm.decontaminate import contamination


def test_stages(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    names, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, odd_dir))
        assert docs.columns == names, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] // 3
    items = spark.read.parquet(f"{odd_dir}/benchmark.parquet")
    assert contamination(docs, items).filter("n_hit > 0").count() == 0
    written = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert written.count() == counts[-1]

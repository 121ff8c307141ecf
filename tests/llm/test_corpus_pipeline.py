from collections import Counter

from corpus_pipeline import STAGES, run
from wakeline.llm.contamination import contamination
from wakeline.llm.similar import similar_groups


def test_every_stage_takes_effect(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    docs, kept = documents, {}
    for name, stage in STAGES:
        docs = stage(spark, docs, medium_dir).checkpoint()
        kept[name] = docs
        assert name == "shards" or docs.columns == documents.columns
    sizes = {name: frame.count() for name, frame in kept.items()}
    assert documents.count() > sizes["toxicity"] > sizes["similar documents"] > sizes["benchmark text"] > 0.5 * documents.count()
    assert similar_groups(kept["similar documents"]).where("doc_id != component_id").count() == 0
    assert contamination(kept["benchmark text"], spark.read.parquet(f"{medium_dir}/benchmark.parquet")).where("n_hit > 0").count() == 0
    assert max(Counter(r.doc_id for r in kept["source mix"].select("doc_id").collect()).values()) <= 3
    assert sizes["shards"] == sizes["source mix"]


def test_the_whole_run(spark, odd_dir):
    result = run(spark, odd_dir)
    assert result.columns[-3:] == ["shard", "slot", "grown_shard"]
    assert {r["shard"] for r in result.select("shard").distinct().collect()} <= set(range(24)) and result.count() > 100

"""The corpus pipeline from end to end on a thousand documents."""

import corpus_pipeline
from wasteflow.llm.jaccard_join import near_duplicates


def test_stages_work_on_what_the_one_before_kept(spark, mid_dir, monkeypatch):
    seen = []

    def watched(name, stage):
        def run(spark, docs, sf_dir):
            seen.append((name, docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}))
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*x) for x in corpus_pipeline.STAGES])
    result = corpus_pipeline.run(spark, mid_dir)
    columns = spark.read.parquet(f"{mid_dir}/documents.parquet").columns
    kept = {name: ids for name, _, ids in seen}
    assert [x[0] for x in seen] == ["toxicity", "near_duplicates", "decontamination", "secrets", "mixing"]
    assert all(x[1] == columns for x in seen)
    assert kept["toxicity"] > kept["near_duplicates"] > kept["decontamination"] > kept["secrets"] == kept["mixing"]
    assert {r.doc_id for r in result.select("doc_id").collect()} <= kept["mixing"] and "copies" in result.columns
    left = near_duplicates(spark.read.parquet(f"{mid_dir}/documents.parquet").where("doc_id is not null")).where("doc_id = component_id")
    assert {r.doc_id for r in left.collect()} & kept["near_duplicates"] <= kept["decontamination"]
    assert not corpus_pipeline._interim

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_prose,
    recorded,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import brute_force_search
from tests.llm.test_sharding import assert_balanced_and_gapless
from tests.llm.test_simhash import reference_groups


def run_pipeline_stages(spark, docs_df, corpus_dir: str, output_dir) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(str(output_dir / name))
        docs_df = results[name] = spark.read.parquet(str(output_dir / name))
    return results


def test_cleans_and_shards_recorded_corpus(default_spark, corpus_dir):
    sharded_rows = corpus_pipeline.run(default_spark, corpus_dir).collect()
    assert_balanced_and_gapless(sharded_rows, 8)
    distinct_rows = list({row[:5] for row in sharded_rows})
    assert 500 < len(distinct_rows) < len(sharded_rows) and set(distinct_rows) <= set(
        recorded(corpus_dir, "documents")
    )
    assert all(
        doc_id == group_id for doc_id, _, group_id in reference_groups(distinct_rows)
    )
    assert not any(
        n_hit
        for _, _, n_hit, _ in brute_force_search(
            distinct_rows, recorded(corpus_dir, "benchmark")
        )
    )
    toxic_ids = {doc_id for doc_id, _, label in recorded(corpus_dir, "labels") if label}
    assert len(toxic_ids.intersection(row[0] for row in distinct_rows)) <= 0.1 * len(
        toxic_ids
    )


def test_cli_partitions_output_by_shard_and_refuses_to_overwrite(
    small, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    output_dir = tmp_path / "shards"
    corpus_pipeline.main([corpus_dir, str(output_dir)])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([corpus_dir, str(output_dir)])
    assert len(list(output_dir.glob("shard=*"))) == 8
    written_rows = [row[:5] for row in small.read.parquet(str(output_dir)).collect()]
    assert sorted(written_rows) == sorted(recorded(corpus_dir, "documents"))


@pytest.mark.parametrize("empty", [False, True])
def test_each_stage_handles_edge_case_rows_and_preserves_columns(
    small, corpus_dir, tmp_path, empty
):
    # The insult is synthetic test data for the toxicity filter.
    injected_rows = [
        (1, "You stupid idiot."),
        (2, generate_prose(2, 90)),
        (3, generate_prose(2, 90).replace(" ", "\t")),
        (4, recorded(corpus_dir, "benchmark")[0][1]),
    ]
    docs_df = with_conflicting_columns(
        documents(small, [] if empty else injected_rows + edge_case_documents())
    )
    results = run_pipeline_stages(small, docs_df, corpus_dir, tmp_path)
    assert all(
        result_df.columns == docs_df.columns
        for result_df in list(results.values())[:-1]
    )
    ids = {
        name: sorted(row.doc_id or 0 for row in result_df.collect())
        for name, result_df in results.items()
    }
    if empty:
        assert not any(ids.values())
        return
    assert ids["toxicity"] == [
        0,
        0,
        2,
        3,
        4,
        901,
        902,
        903,
        904,
        905,
        905,
        906,
        906,
        909,
    ]
    assert ids["near_dedup"] == [0, 2, 4, 901, 904, 905, 906, 906, 909]
    assert ids["decontamination"] == [0, 2, 901, 904, 905, 906, 906, 909]
    assert (
        ids["mixing"]
        == ids["sharding"]
        == sorted([0, 2, 905, 906, 906, 909] * 3 + [904])
    )

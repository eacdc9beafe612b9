import pytest

import corpus_pipeline
from civiclake.llm import bpe
from civiclake.llm.jobs import load_vocabulary
from civiclake.storage import list_child_names, get_checkpoint_folder, stage
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text
from tests.support import collect_sorted

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_all_stages(spark, tmp_path):
    base_text = generate_text(1, 200)
    shared_passage = generate_text(2, 60)
    unique_text = generate_text(3, 200)
    rows = [
        (1, f"{base_text} {shared_passage}", "a"),
        (2, f"{base_text} changed {shared_passage}", "a"),
        (3, f"{shared_passage} {unique_text}", "b"),
        (4, generate_text(4, 100).replace(" ", "*** "), "b"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    checkpoints_before = set(list_child_names(spark, get_checkpoint_folder(spark)))
    result = bpe.decode(corpus_pipeline.run(spark, str(tmp_path)), load_vocabulary())
    assert (
        len(
            set(list_child_names(spark, get_checkpoint_folder(spark)))
            - checkpoints_before
        )
        == 1
    )
    # The budget is 690 words. The virtual finish times are 0.53 and 1.06 for the two passes over
    # source a (260 words), and 1.01 for source b.
    assert collect_sorted(result, "doc_id", "decoded", "round_trip_ok") == [
        (1, rows[0][1], True),
        (3, unique_text, True),
    ]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [3, 3, 4, None]),
        ("jaccard_join", [1, 2, 3, 4, None]),
        ("substring_dedup", [1, 2, 3, 4, None]),
        ("source_mixing", [3, 3, 3, 3, 4, None, None]),
        ("bpe_encoding", [1, 2, 3, 3, 4, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_table(spark, name, kept):
    rows = [(1, None, "a"), (2, "", None), *[(3, generate_text(1, 30), "a")] * 2]
    rows += [(None, generate_text(2, 30), "a"), (4, generate_text(3, 50_000), None)]
    docs = corpora.with_colliding_columns(documents(spark, rows))
    result = stage(STAGES[name](spark, docs, "unused"))
    assert [doc_id for (doc_id,) in collect_sorted(result, "doc_id")] == kept
    if name != "bpe_encoding":
        assert result.dtypes == docs.dtypes
        corpora.assert_other_columns_preserved(result)
    empty_result = STAGES[name](spark, stage(docs.limit(0)), "unused")
    assert empty_result.dtypes == result.dtypes and empty_result.collect() == []

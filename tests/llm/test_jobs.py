"""End-to-end test of the corpus commands, in which later commands read the output of earlier ones."""

from __future__ import annotations

from foreshock.llm.jobs import main
from foreshock.sources.storage import read_latest
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, frame, generate_prose


def test_dedup_search_infill_and_restore_end_to_end(small, tmp_path):
    retained = [(i, generate_prose(i, 40), "en", "web", 1) for i in range(10, 30)] + [
        (30, "Red fox <P> é", None, None, None)
    ]
    duplicates = [(1, retained[0][1]), (2, "RED FOX <p> é"), (3, None), (4, "")]
    documents(small, retained + duplicates).write.parquet(f"{tmp_path}/raw")
    frame(small, "item_id bigint, text string", [(7, "a fox")]).write.parquet(
        f"{tmp_path}/items"
    )

    def run_command(command: str, dir_names: str, *options: str) -> list:
        paths = [f"{tmp_path}/{name}" for name in dir_names.split()]
        main([command, *paths, *options])
        return read_latest(small, paths[-1]).collect()

    deduplicated = run_command("dedup", "raw unique")
    assert_same_rows(deduplicated, [*retained, (4, "", None, None, None)])
    assert [
        row[:3] for row in run_command("search", "unique items found", "--top", "3")
    ] == [(7, 1, 30)]
    examples = run_command(
        "infill",
        "unique examples",
        "--transformed-percent",
        "100",
        "--spm-percent",
        "50",
    )
    assert {row.doc_id for row in examples if "<M>" not in row.text} == {4, 30}
    assert {row.form for row in examples} == {"plain", "psm", "spm"}
    assert_same_rows(run_command("restore", "examples restored"), deduplicated)

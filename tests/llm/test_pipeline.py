"""Test the pipeline end to end on a corpus with rows for each filtering stage to drop."""

import pytest

import corpus_pipeline
from qxbook.scaleout.scratch import written
from tests.llm.support import make_documents_df, generate_text
from tests.support import collect_dicts, collect_sorted_tuples


def test_each_stage_drops_expected_rows_and_remaining_rows_are_packed(
    spark, tmp_path, monkeypatch
):
    langs = ["north", "south"]
    clean_rows = [
        (n, generate_text(n, 150, langs[n % 2]), langs[n % 2]) for n in range(40)
    ]
    clean_rows.append((40, generate_text(40, 40_000), None))
    dropped_by_stage = {
        "quality_rules": [
            (50, None, "north"),
            (51, "", None),
            (52, "ska vik holm " * 40, "north"),
        ],
        "language_id": [(53, " ".join(map(str, range(100))), "digits")],
        "exact_dedup": [(54, clean_rows[1][1].replace(" ", " \n"), "south")],
        "jaccard_join": [(55, f"{clean_rows[2][1]} vik berg", "north")],
    }
    rows = [
        *clean_rows,
        clean_rows[3],
        *(row for stage_rows in dropped_by_stage.values() for row in stage_rows),
    ]
    docs_df = make_documents_df(spark, rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = []

    def materialize_and_record(df):
        materialized_df = written(df)
        stage_outputs.append(
            (
                materialized_df.columns,
                [
                    doc_id
                    for (doc_id,) in collect_sorted_tuples(materialized_df, "doc_id")
                ],
            )
        )
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "written", materialize_and_record)
    segments_df = corpus_pipeline.run(spark, str(tmp_path))
    remaining_ids = {row[0] for row in rows}
    for (name, _), output in zip(corpus_pipeline.STAGES, stage_outputs[:-1]):
        remaining_ids -= {row[0] for row in dropped_by_stage[name]}
        assert output == (docs_df.columns, sorted(remaining_ids))
    assert collect_sorted_tuples(segments_df.where("start = 0"), "doc_id") == [
        (n,) for n in range(41)
    ]


# Document IDs that each stage keeps from the edge-case rows below, all of which have a null lang.
EXPECTED_EDGE_CASE_IDS = {
    "quality_rules": [None, 3, 4, 5],
    "language_id": [None, 3, 3, 4, 5],
    "exact_dedup": [None, 1, 3, 5],
    "jaccard_join": [None, 1, 3, 5],
    "packing": [None, 1, 2, 3, 3, 4, 5],
}


@pytest.mark.concurrent
@pytest.mark.parametrize("name", EXPECTED_EDGE_CASE_IDS)
def test_stage_handles_edge_case_rows_in_isolation(spark, name):
    rows = [
        (None, generate_text(1)),
        (1, None),
        (2, ""),
        *((n, generate_text(2)) for n in (3, 3, 4)),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (5, generate_text(3, 100_000))]
    ).selectExpr("*", "map(1, 2) AS `a.b c`")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    if name == "packing":
        result_df = result_df.where("start = 0")
    else:
        assert result_df.columns == docs_df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")
    ] == EXPECTED_EDGE_CASE_IDS[name]


def test_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []

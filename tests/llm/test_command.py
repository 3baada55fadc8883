"""Tests for the corpus operators' command-line interface."""

from feedmart.llm.__main__ import main
from tests.llm.building import read_table_rows


def test_jobs_write_all_turns_and_documents(spark, data_dir, tmp_path):
    corpus_dir = data_dir / "sf0.001"
    for job in ("chat", "sequences"):
        main(
            [job, "--corpus", str(corpus_dir), "--out", f"{tmp_path}/{job}.parquet"],
            spark,
        )
    turn_count = sum(
        row["formatted"].count("</s>") for row in read_table_rows(tmp_path, "chat")
    )
    assert turn_count == len(read_table_rows(corpus_dir, "conversations"))
    packed_ids = {
        doc_id
        for row in read_table_rows(tmp_path, "sequences")
        for doc_id in row["doc_ids"]
    }
    assert packed_ids == {
        row["doc_id"] for row in read_table_rows(corpus_dir, "documents")
    }

"""Tests for checkpointing pipeline stages and resuming interrupted runs."""

import pytest
from pyspark.sql import functions as F

from feedmart.llm.corpus import Corpus
from feedmart.llm.stages import run_stages
from feedmart.sources.folders import NewFolder
from tests.comparing import collect_sorted
from tests.llm.building import documents


@pytest.fixture
def corpus(spark, tmp_path):
    folder = str(tmp_path / "corpus")
    documents(spark, [(1, "a"), (2, None)]).write.parquet(f"{folder}/documents.parquet")
    return Corpus(spark, folder)


def make_tracking_stages(names, executed_stages):
    """Build stages that append their name to each document's text and to ``executed_stages``."""

    def make_stage(name):
        def stage(spark, docs_df, folder):
            executed_stages.append(name)
            return docs_df.withColumn("text", F.concat_ws(" ", "text", F.lit(name)))

        return stage

    return [(name, make_stage(name)) for name in names]


def test_resume_reruns_only_the_interrupted_stage(corpus, tmp_path, monkeypatch):
    executed_stages = []
    folder = str(tmp_path / "work")
    original_touch = NewFolder.touch
    stages = make_tracking_stages("xyz", executed_stages)

    def interrupt_after_writing_y(output_folder, marker):
        if executed_stages == ["x", "y"]:
            raise InterruptedError
        original_touch(output_folder, marker)

    monkeypatch.setattr(NewFolder, "touch", interrupt_after_writing_y)
    with pytest.raises(InterruptedError):
        run_stages(corpus, stages, folder)
    for _ in range(2):
        assert collect_sorted(run_stages(corpus, stages, folder)) == [
            (1, "a x y z"),
            (2, "x y z"),
        ]
    assert executed_stages == ["x", "y", "y", "z"]


def test_changed_stages_or_input_invalidate_checkpoints(spark, corpus, tmp_path):
    folder = str(tmp_path / "work")
    run_stages(corpus, make_tracking_stages("xy", []), folder)
    assert collect_sorted(
        run_stages(corpus, make_tracking_stages("y", []), folder)
    ) == [(1, "a y"), (2, "y")]
    documents(spark, [(3, "c")]).write.parquet(
        f"{corpus.folder}/documents.parquet", "append"
    )
    assert run_stages(corpus, make_tracking_stages("y", []), folder).count() == 3

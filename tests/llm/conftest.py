"""Shared fixtures for the corpus tests."""

import pytest


@pytest.fixture(scope="session")
def corpus_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain

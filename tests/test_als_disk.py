"""Tests that ALS keeps only the latest factor vectors on disk."""

from pathlib import Path
from urllib.parse import urlparse

from shelfrank.models import ObservedFactorModel
from shelfrank.operators.least_squares import RidgeProblems
from tests.test_blocks import train_ratings


def test_deletes_vectors_from_earlier_iterations(spark, monkeypatch):
    original_solve = RidgeProblems.solve
    files = []
    existing_file_counts = []

    def solve_spy(*args):
        vectors = original_solve(*args)
        files.append(Path(urlparse(vectors.inputFiles()[0]).path))
        existing_file_counts.append(sum(file.exists() for file in files))
        return vectors

    monkeypatch.setattr(RidgeProblems, "solve", solve_spy)
    assert (
        ObservedFactorModel.fit(
            train_ratings(spark), n_factors=2, iterations=2
        ).vectors.count()
        == 52
    )
    assert existing_file_counts == [1, 2, 3, 2]

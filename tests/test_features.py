"""Clustering, scaling and tokenization behaviour not covered by the SQL equivalents."""

import numpy as np
import pytest

from shelfrank.functions.numeric import safe_divide
from shelfrank.operators.tags import build_text_profiles
from shelfrank.operators.terms import NGramTokenizer
from shelfrank.queries.features import book_tag_vectors, tag_clusters
from shelfrank.sources.literals import create_literal_df
from tests.building import table


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_books_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    books = tag_clusters(spark, data_dir).toPandas().set_index("book_id")
    tag_counts = book_tag_vectors(spark, data_dir).toPandas()
    vectors = (
        tag_counts.pivot(index="book_id", columns="tag_name")["n_links"]
        .reindex(books.index)
        .fillna(0)
    )
    centroids = vectors.groupby(books.cluster).mean()
    min_sq_dist = np.min(
        [
            ((vectors - centroid) ** 2).sum(axis=1)
            for _, centroid in centroids.iterrows()
        ],
        axis=0,
    )
    assigned_sq_dist = ((vectors - centroids.loc[books.cluster].to_numpy()) ** 2).sum(
        axis=1
    )
    assert (
        len(centroids) >= 8 and np.mean(assigned_sq_dist <= min_sq_dist + 1e-9) >= 0.98
    )
    assert list(books.n_links) == list(vectors.sum(axis=1))
    np.testing.assert_array_equal(np.vstack(books["flags"]), np.eye(10)[books.cluster])


def test_safe_divide_fills_only_division_by_zero(spark):
    cases = create_literal_df(
        spark, [(6, 3), (6, 0), (None, 0), (6, None)], "a int, b int"
    )
    assert [
        row[0] for row in cases.select(safe_divide("a", "b", fill=-1.0)).collect()
    ] == [2.0, -1.0, None, None]


def test_text_profiles_can_omit_tags(spark):
    books = table(spark, "books", [(1, 7, "\tA  title "), (2, 7, None)])
    assert sorted(build_text_profiles(books, links=None).collect()) == [
        (1, "A  title"),
        (2, ""),
    ]


def test_ngrams_match_for_full_text_and_fragments(spark):
    tokenizer = NGramTokenizer(
        table(spark, "stop_words", [("the",)]), min_words=2, max_words=3
    )
    parts = ["Old man", "and", "the", None, "a SEA"]
    full_text = create_literal_df(
        spark, [(1, " ".join(filter(None, parts)))], "id int, text string"
    )
    fragments = create_literal_df(
        spark,
        [(1, *part) for part in enumerate(parts)],
        "id int, piece_no int, text string",
    )
    expected = [
        (1, "and sea", 2),
        (1, "man and", 2),
        (1, "man and sea", 3),
        (1, "old man", 2),
        (1, "old man and", 3),
    ]
    assert sorted(tokenizer.split_texts(full_text, "id", "text").collect()) == expected
    assert sorted(tokenizer.split_pieces(fragments, "id").collect()) == expected

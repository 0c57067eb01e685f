"""Tokenize texts into terms: words and n-grams, formed after stop word removal."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count,
    explode,
    inline_outer,
    lit,
    posexplode,
    size,
    when,
)

from shelfrank import limits
from shelfrank.functions.text import tokenize
from shelfrank.operators.ordering import with_range_partitioned_totals
from shelfrank.operators.partitioning import split_hot_keys
from shelfrank.operators.tags import (
    join_tag_names,
    build_profile_fragments,
    build_text_profiles,
)
from shelfrank.sources.scratch import materialize

# Approximate bytes of prose per unigram or bigram. Only used to size tasks.
BYTES_PER_TERM = 3


@dataclass(frozen=True)
class NGramTokenizer:
    """Extracts n-grams of ``min_words`` to ``max_words`` words, with one output row per occurrence."""

    stop_words: DataFrame
    min_words: int = 1
    max_words: int = 2

    def split_texts(self, texts: DataFrame, key: str, text_column: str) -> DataFrame:
        """Tokenize single-row texts into ``key``, ``term`` and ``n_words``. No shuffle if the stop words are inlined."""
        if self._stop_list is None:
            fragments = texts.select(
                key, lit(0).alias("piece_no"), col(text_column).alias("text")
            )
            return self.split_pieces(fragments, key)
        words = F.filter(
            tokenize(text_column), lambda token: ~token.isin(self._stop_list)
        )
        shifted_words = (
            F.slice("words", offset + 1, size("words")).alias(name)
            for offset, name in enumerate(self._slots)
        )
        word_windows = texts.select(key, words.alias("words")).select(
            key, inline_outer(arrays_zip(*shifted_words))
        )
        return self._terms_of_runs(word_windows, key)

    def split_pieces(self, fragments: DataFrame, key: str) -> DataFrame:
        """Like ``split_texts``, for texts given as ``piece_no`` and ``text`` rows, which are never concatenated."""
        words = fragments.select(
            key, "piece_no", posexplode(tokenize("text")).alias("word_no", "word")
        )
        words = words.join(self.stop_words, "word", "left_anti")
        word_windows = (
            with_range_partitioned_totals(
                words, [key], ["piece_no", "word_no"], {"position": lit(1)}
            )
            .withColumn("offset", explode(lit(list(range(self.max_words)))))
            .groupBy(key, (col("position") - col("offset")).alias("start"))
            .agg(
                *(
                    F.max(when(col("offset") == offset, col("word"))).alias(name)
                    for offset, name in enumerate(self._slots)
                )
            )
        )
        return self._terms_of_runs(word_windows, key)

    def split_profiles(
        self, books: DataFrame, book_tags: DataFrame, tags: DataFrame
    ) -> DataFrame:
        """Tokenize every book's text profile. Books with very many tag links are tokenized as fragments."""
        skew_split = split_hot_keys(book_tags, "ext_book_id")
        catalogue = skew_split.of(books)
        links = skew_split.of(join_tag_names(book_tags, tags))
        profiles = materialize(build_text_profiles(catalogue.ordinary, links.ordinary))
        terms = self.split_texts(
            profiles.repartition(skew_split.n_tasks, "book_id"),
            "book_id",
            "text_profile",
        )
        if skew_split.hot is None:
            return terms
        return terms.unionByName(
            self.split_pieces(
                build_profile_fragments(catalogue.hot, links.hot), "book_id"
            )
        )

    @property
    def _slots(self) -> list[str]:
        return [f"word_{offset}" for offset in range(self.max_words)]

    @cached_property
    def _stop_list(self) -> list[str] | None:
        """The stop words, if few enough to inline as literals. Otherwise None, and an anti join is used."""
        limit = limits.LITERAL_VALUES.of(self.stop_words)
        words = [
            row.word for row in self.stop_words.select("word").dropna().take(limit + 1)
        ]
        return words if len(words) <= limit else None

    def _terms_of_runs(self, word_windows: DataFrame, key: str) -> DataFrame:
        """Build the n-grams that start each sliding window. Those past either end of the text are null and dropped."""
        next_words = [concat(lit(" "), name) for name in self._slots[1:]]
        terms = [
            concat(self._slots[0], *next_words[: n - 1])
            for n in range(self.min_words, self.max_words + 1)
        ]
        return (
            word_windows.select(
                key, posexplode(array(*terms)).alias("extra_words", "term")
            )
            .filter(col("term").isNotNull())
            .select(key, "term", (col("extra_words") + self.min_words).alias("n_words"))
        )


def count_terms(terms: DataFrame, key: str) -> DataFrame:
    """Count the ``occurrences`` of each term in each text."""
    return terms.groupBy(key, "term", "n_words").agg(count("*").alias("occurrences"))

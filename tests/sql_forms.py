"""Mapping from built-in queries to their SQL equivalents, for every query that has one."""

from shelfrank.queries import (
    exploration,
    exploration_sql,
    features,
    features_sql,
    fusion,
    fusion_sql,
    history,
    history_sql,
    popularity,
    popularity_sql,
    preparation,
    preparation_sql,
    streams,
    streams_sql,
)

SQL_EQUIVALENTS = {
    preparation.rating_files_ingest: preparation_sql.PARSED_RATING_LINES,
    preparation.orphan_books: preparation_sql.ORPHAN_BOOKS,
    preparation.ratings_clean_by_date: preparation_sql.LATEST_RATINGS_BY_DATE,
    preparation.ratings_dedup: preparation_sql.LATEST_RATINGS_BY_SEQ,
    preparation.ratings_upsert: preparation_sql.MERGED_RATINGS,
    preparation.temporal_split: preparation_sql.SPLIT_RATINGS,
    preparation.user_book_sets: preparation_sql.SEEN_AND_RELEVANT_BOOKS,
    preparation.interaction_matrix: preparation_sql.INDEXED_RATINGS,
    preparation.matrix_density: preparation_sql.MATRIX_SHAPE,
    preparation.centred_ratings: preparation_sql.CENTRED_TRAIN_RATINGS,
    preparation.tower_examples: preparation_sql.INDEXED_TARGETS,
    preparation.prepare_train_test: preparation_sql.SPLIT_SUMMARY,
    exploration.dataset_stats: exploration_sql.BASIC_STATS,
    exploration.rating_distribution: exploration_sql.RATING_VALUE_COUNTS,
    exploration.user_activity_histogram: exploration_sql.RATINGS_PER_USER_HISTOGRAM,
    exploration.book_popularity_histogram: exploration_sql.RATINGS_PER_BOOK_HISTOGRAM,
    exploration.activity_summary: exploration_sql.RATING_COUNT_SUMMARY,
    exploration.top_books: exploration_sql.MOST_RATED_BOOKS,
    exploration.top_tags: exploration_sql.MOST_USED_TAGS,
    exploration.long_tail: exploration_sql.POPULARITY_BANDS,
    exploration.sparsity_cold_start: exploration_sql.COLD_START_STATS,
    exploration.exploration_report: exploration_sql.TRAIN_REPORT,
    features.user_features: features_sql.USER_FEATURES,
    features.book_features: features_sql.BOOK_FEATURES,
    features.feature_histograms: features_sql.FEATURE_HISTOGRAMS,
    features.book_tag_lists: features_sql.TAGS_IN_LINK_ORDER,
    features.book_tag_vectors: features_sql.LINKS_PER_TAG_NAME,
    features.user_tag_preferences: features_sql.TOP_TAGS_PER_USER,
    features.interaction_features: features_sql.CANDIDATE_FEATURES,
    features.scaler_fit_apply: features_sql.BATCH_Z_SCORES,
    features.feature_tables_build: features_sql.SCALED_FEATURES,
    history.point_in_time_features: history_sql.POINT_IN_TIME_STATS,
    history.book_event_response: history_sql.ONE_STAR_EVENT_WINDOW_STATS,
    history.reader_sessions: history_sql.HALF_HOUR_SESSIONS,
    history.rating_segment_report: history_sql.STATS_BY_YEAR_AND_SEGMENT,
    popularity.popularity_ranking: popularity_sql.RANKED_CATALOGUE,
    popularity.popularity_recs: popularity_sql.LISTS_BY_POPULARITY,
    popularity.popularity_baseline_eval: popularity_sql.POPULARITY_METRICS,
    popularity.popularity_refresh: popularity_sql.RANKS_AFTER_MERGE,
    fusion.lists_remove_seen: fusion_sql.UNSEEN_ENTRIES,
    fusion.lists_fuse: fusion_sql.FUSED_LISTS,
    fusion.lists_fuse_fallback: fusion_sql.FUSED_LISTS_WITH_POPULARITY_FALLBACK,
    fusion.fusion_model_shares: fusion_sql.SOURCE_CONTRIBUTIONS,
    fusion.fusion_recall_grid: fusion_sql.RECALL_BY_WEIGHT_PERTURBATION,
    streams.stream_latest_ratings: streams_sql.CURRENT_RATINGS,
    streams.stream_rating_validation: streams_sql.RATING_STATUSES,
    streams.stream_book_popularity: streams_sql.CURRENT_BOOK_STATS,
    streams.stream_user_features: streams_sql.CURRENT_USER_FEATURES,
    streams.stream_daily_ratings: streams_sql.DAILY_STATS,
    streams.stream_reader_sessions: history_sql.HALF_HOUR_SESSIONS,
    streams.stream_list_hits: streams_sql.LIST_HITS_IN_NEW_RATINGS,
    streams.stream_unseen_lists: streams_sql.LISTS_WITHOUT_NEWLY_RATED_BOOKS,
}

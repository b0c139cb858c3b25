"""Each job equals its reference SQL run by DuckDB over the same tables."""

import pytest

from termrank.plans import (
     documents, documents_sql, files, files_sql, reports, reports_sql,
)
from tests.oracle import assert_same_rows, data_dir

CASES = [
    (files.read_corpus_files, files_sql.READ_CORPUS_FILES),
    (files.tokenize_lines, files_sql.TOKENIZE_LINES),
    (files.read_stop_lists, files_sql.READ_STOP_LISTS),
    (files.remove_stopwords, files_sql.REMOVE_STOPWORDS),
    (files.term_frequency_files, files_sql.TERM_FREQUENCY_FILES),
    (files.corpus_size_files, files_sql.CORPUS_SIZE_FILES),
    (files.document_frequency_files, files_sql.DOCUMENT_FREQUENCY_FILES),
    (files.tfidf_files, files_sql.TFIDF_FILES),
    (files.document_norms_files, files_sql.DOCUMENT_NORMS_FILES),
    (files.l2_normalize_files, files_sql.L2_NORMALIZE_FILES),
    (files.build_index_files, files_sql.BUILD_INDEX_FILES),
    (files.query_weights, files_sql.QUERY_WEIGHTS),
    (files.match_query, files_sql.MATCH_QUERY),
    (files.score_documents, files_sql.SCORE_DOCUMENTS),
    (files.rank_documents, files_sql.RANK_DOCUMENTS),
    (files.top_k, files_sql.TOP_K),
    (files.batch_search_files, files_sql.BATCH_SEARCH_FILES),
    (documents.tokenize_documents, documents_sql.TOKENIZE_DOCUMENTS),
    (documents.term_frequency_documents, documents_sql.TERM_FREQUENCY_DOCUMENTS),
    (documents.build_index_documents, documents_sql.BUILD_INDEX_DOCUMENTS),
    (documents.search_documents, documents_sql.SEARCH_DOCUMENTS),
]
CASES += [(getattr(reports, n), getattr(reports_sql, n.upper())) for n in (
    "corpus_vocabulary_summary", "top_terms_by_df", "document_keywords", "stopword_hit_rate", "empty_documents",
    "zero_norm_documents", "duplicate_text_groups", "listing_reconciliation", "base_name_collisions",
    "at_sign_terms", "document_profiles", "index_size_by_stop_list")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.rsplit('.', 1)[-1]}.{c[0].__name__}" for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql)

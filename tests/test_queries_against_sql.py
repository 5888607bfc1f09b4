"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tenderlake.queries import (
    audits,
    audits_sql,
    changes,
    changes_sql,
    directory,
    directory_sql,
    loads,
    loads_sql,
    reads,
    reads_sql,
    reports,
    reports_sql,
)
from tenderlake.session import configured
from tests.support import LARGE_SCALE_CONF, assert_matches_sql

SQL_BY_QUERY = {
    loads.ingest_refined: loads_sql.REFINED_SEARCH_RESULTS,
    loads.ingest_refined_first_page: loads_sql.FIRST_REFINED_PAGE,
    loads.insert_notices: loads_sql.DOCUMENTS_AFTER_INSERT,
    loads.refine_stored_notices: loads_sql.REFINED_DOCUMENTS,
    loads.read_page_files: loads_sql.PAGE_FILE_SUMMARIES,
    loads.upload_mixed_payloads: loads_sql.UPLOAD_OUTCOMES,
    loads.find_uploaded_documents: loads_sql.UPLOADED_DOCUMENTS_OF_STATE,
    loads.unify_raw_and_refined: loads_sql.UNIFIED_UPLOADS,
    reads.read_whole_collection: reads_sql.ALL_DOCUMENTS,
    reads.look_up_notice_by_key: reads_sql.DOCUMENTS_BY_NOTICE_KEY,
    reads.read_notices_by_agency: reads_sql.DOCUMENTS_BY_AGENCY,
    reads.limit_documents: reads_sql.FIRST_SUSPENDED_DOCUMENTS,
    reads.filter_dispute_mode: reads_sql.DOCUMENTS_WITH_DISPUTE_MODE,
    reads.filter_municipality: reads_sql.DOCUMENTS_BY_MUNICIPALITY,
    reads.select_page: reads_sql.THIRD_SEARCH_PAGE,
    reads.serve_date_search: reads_sql.NUMBERED_DATE_SEARCH,
    reads.search_one_month: reads_sql.NOTICES_FOR_MONTH,
    reads.continue_date_search: reads_sql.PAGE_AFTER_MIDPOINT,
    reads.find_by_stored_members: reads_sql.DOCUMENTS_BY_FIELD_PRESENCE,
    reads.filter_compound_condition: reads_sql.DOCUMENTS_MATCHING_COMPOUND_FILTER,
    reads.find_by_untyped_path: reads_sql.DOCUMENTS_WITH_UNTYPED_VALUES,
    reads.filter_array_members: reads_sql.DOCUMENTS_WITH_ARRAY_FIELDS,
    reads.extract_untyped_fields: reads_sql.PROMOTED_FIELDS,
    reads.answer_saved_filters: reads_sql.SAVED_FILTER_MATCHES,
    reads.answer_filters_from_collection: reads_sql.SAVED_FILTER_MATCHES,
    reads.search_descriptions: reads_sql.KEYWORD_SEARCH_MATCHES,
    reads.filter_universities_by_country: reads_sql.UNIVERSITIES_BY_COUNTRY,
    changes.update_outcomes: changes_sql.UPDATE_OUTCOMES,
    changes.delete_notices: changes_sql.DOCUMENTS_AFTER_DELETIONS,
    changes.delete_outcomes: changes_sql.DELETION_OUTCOMES,
    changes.replay_change_log: changes_sql.DOCUMENTS_AFTER_CHANGE_LOG,
    changes.journal_collection_changes: changes_sql.EVENT_JOURNAL,
    changes.fold_collection_changes: changes_sql.NOTICES_AFTER_DELETIONS_AND_MERGE,
    changes.resume_deletions: changes_sql.DELETION_OUTCOMES,
    changes.insert_with_receipts: changes_sql.IDS_OF_INSERTED_RECORDS,
    changes.diff_collection_versions: changes_sql.NET_CHANGES_PER_DOCUMENT,
    changes.refine_after_changes: changes_sql.REFINED_AFTER_CHANGES,
    changes.search_after_changes: changes_sql.SEARCH_AFTER_CHANGES,
    changes.upsert_raw_notices: changes_sql.MERGED_RAW_NOTICES,
    changes.upsert_refined_notices: changes_sql.MERGED_REFINED_NOTICES,
    changes.upsert_universities: changes_sql.MERGED_UNIVERSITIES,
    changes.compact_collection: changes_sql.COMPACTED_NOTICES,
    changes.reconcile_pages_with_store: changes_sql.LANDED_VS_STORED_DIFF,
    changes.refresh_totals_after_upsert: changes_sql.STATE_TOTALS_BEFORE_AND_AFTER_MERGE,
    changes.nightly_refresh: changes_sql.NIGHTLY_REFINED_NOTICES,
    changes.refresh_over_nights: changes_sql.REFINED_AFTER_TWO_NIGHTLY_RUNS,
    changes.compact_after_insert: changes_sql.COMPACTED_AFTER_INSERT,
    audits.validate_pages: audits_sql.PAGE_VERDICTS,
    audits.find_missing_pages: audits_sql.MISSING_PAGE_RANGES,
    audits.build_retry_requests: audits_sql.UNANSWERED_REQUESTS,
    audits.audit_extraction_runs: audits_sql.RUN_AUDITS,
    audits.profile_json_paths: audits_sql.PATH_PROFILE,
    audits.validate_notices: audits_sql.RULE_VIOLATIONS,
    audits.detect_schema_drift: audits_sql.MEMBER_DRIFT,
    audits.refined_field_completeness: audits_sql.FIELD_COMPLETENESS,
    audits.find_duplicate_keys: audits_sql.DUPLICATE_KEYS,
    audits.count_inserted_per_batch: audits_sql.INSERTS_PER_BATCH,
    audits.find_republished_notices: audits_sql.REPUBLISHED_NOTICES,
    audits.flag_value_outliers: audits_sql.VALUE_OUTLIERS,
    reports.totals_by_state_month: reports_sql.STATE_MONTH_TOTALS,
    reports.rollup_by_place: reports_sql.LOCATION_ROLLUP,
    reports.modality_status_cube: reports_sql.MODALITY_STATUS_TOTALS,
    reports.top_agencies_by_state: reports_sql.TOP_AGENCIES,
    reports.newest_notices_per_municipality: reports_sql.LATEST_PER_MUNICIPALITY,
    reports.daily_publication_trend: reports_sql.DAILY_TREND,
    reports.totals_by_source_system: reports_sql.SOURCE_SYSTEM_TOTALS,
    reports.measure_load_delay: reports_sql.LOAD_DELAYS,
    reports.notice_history: reports_sql.NOTICE_VERSIONS,
    reports.snapshot_as_of: reports_sql.MIDYEAR_SNAPSHOT,
    reports.export_collection_json: reports_sql.EXPORTED_DOCUMENTS,
    reports.paginate_collection: reports_sql.PAGE_INDEX,
    reports.split_agency_table: reports_sql.AGENCIES,
    directory.index_university_domains: directory_sql.DOMAIN_INDEX,
    directory.count_universities_by_region: directory_sql.REGION_COUNTS,
    directory.link_universities_to_notices: directory_sql.UNIVERSITIES_AS_BUYERS,
    directory.group_related_universities: directory_sql.RELATED_GROUPS,
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small query leaves cores idle.

    The "awkward" (edge-case) dataset runs with the large-scale Spark configuration.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]

    def compare_with_sql(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    spark_conf = LARGE_SCALE_CONF if request.param == "awkward" else {}
    with configured(spark, spark_conf), ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(compare_with_sql, query) for query in selected_queries
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()

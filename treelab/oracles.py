"""SQL statements of what some jobs return, for checking them against an independent engine.

Each statement reads the feed tables as views named after them (bike_hours, site_pages, ...)
and is defined next to the code of the job it states.
"""

from __future__ import annotations

from treelab.functions.split import HOUR_KEYED_SPLIT_SQL, PAGE_KEYED_SPLIT_SQL
from treelab.operators.current import CURRENT_HOUR_RECORDS_SQL, CURRENT_PAGES_SQL
from treelab.operators.features import CATEGORY_DICTIONARY_SQL, CATEGORY_LABEL_RATES_SQL, FREQUENCY_INDEX_SQL, FREQUENT_HOSTS_SQL
from treelab.operators.ranking import FEATURE_AUC_SQL, ROC_CURVE_SQL
from treelab.operators.validate import HOUR_VIOLATIONS_SQL, PAGE_VIOLATIONS_SQL
from treelab.plans.demand import CATEGORY_MAPS_SQL, DAILY_DEMAND_SQL, LABEL_MEANS_SQL, PROFILE_BASELINE_SQL
from treelab.plans.page_words import WORD_SCORES_SQL
from treelab.sources.hour_lines import DROP_HEADER_LINES_SQL, HOUR_LINES_FILE_SUMMARY_SQL, INGEST_HOUR_LINES_SQL

ORACLE_SQL: dict[str, str] = {
    "upsert_hour_records": CURRENT_HOUR_RECORDS_SQL,
    "upsert_page_records": CURRENT_PAGES_SQL,
    "hour_keyed_split": HOUR_KEYED_SPLIT_SQL,
    "page_keyed_split": PAGE_KEYED_SPLIT_SQL,
    "page_category_dictionary": CATEGORY_DICTIONARY_SQL,
    "page_category_frequency_index": FREQUENCY_INDEX_SQL,
    "page_frequent_hosts_index": FREQUENT_HOSTS_SQL,
    "page_category_label_rates": CATEGORY_LABEL_RATES_SQL,
    "hour_lines_drop_headers": DROP_HEADER_LINES_SQL,
    "demand_profile_baseline_rmse": PROFILE_BASELINE_SQL,
    "demand_daily_table": DAILY_DEMAND_SQL,
    "hour_slot_label_means": LABEL_MEANS_SQL,
    "page_feature_auc": FEATURE_AUC_SQL,
    "page_score_roc_curve": ROC_CURVE_SQL,
    "validate_hour_records": HOUR_VIOLATIONS_SQL,
    "ingest_hour_lines": INGEST_HOUR_LINES_SQL,
    "hour_lines_file_summary": HOUR_LINES_FILE_SUMMARY_SQL,
    "hour_slot_category_maps": CATEGORY_MAPS_SQL,
    "validate_page_records": PAGE_VIOLATIONS_SQL,
    "page_word_scoring": WORD_SCORES_SQL,
}

"""Names of the tables that jobs maintain in a warehouse in addition to the five star schema tables."""

DASHBOARD = "sales_kpi_dashboard"
KPI_SUMMARIES = "kpi_summaries"
SALES_REPORT = "sales_report"
ADDRESS_HISTORY = "customer_address_history"

QUARANTINE = "quarantine"
REJECTED_FILES = "refused_files"
LOAD_MANIFEST = "load_manifest"
LOAD_OUTCOMES = "load_outcomes"
REQUEST_LOG = "request_log"
LAST_UPSERT = "last_upsert"
REJECTED_LINES = "refused_lines"
ACCOUNT_MERGES = "account_merges"
RETRACTED_FILES = "withdrawn_files"
RETRACTIONS = "retractions"
CONTROL_TOTALS = "control_totals"

LIVE_DASHBOARD = "live_kpi_dashboard"
MONTHLY_SALES = "monthly_sales"
CUSTOMER_ACTIVITY = "customer_activity"
CHANGE_ACTIVITY = "change_activity"
CHANGE_JOURNAL = "order_change_journal"
CHANGE_BASELINE = "order_change_baseline"
PENDING_LINES = "waiting_lines"
INSERT_OUTCOMES = "insert_outcomes"

DERIVED_TABLES = (
    DASHBOARD,
    KPI_SUMMARIES,
    SALES_REPORT,
    ADDRESS_HISTORY,
    QUARANTINE,
    REJECTED_FILES,
    LOAD_MANIFEST,
    LOAD_OUTCOMES,
    REQUEST_LOG,
    LAST_UPSERT,
    REJECTED_LINES,
    ACCOUNT_MERGES,
    RETRACTED_FILES,
    RETRACTIONS,
    CONTROL_TOTALS,
    LIVE_DASHBOARD,
    MONTHLY_SALES,
    CUSTOMER_ACTIVITY,
    CHANGE_ACTIVITY,
    CHANGE_JOURNAL,
    CHANGE_BASELINE,
    PENDING_LINES,
    INSERT_OUTCOMES,
)

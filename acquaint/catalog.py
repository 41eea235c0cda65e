"""Registry of all reports and jobs, indexed by topic and by name."""

from acquaint.jobs.account_history import account_history
from acquaint.jobs.account_overview import account_overview
from acquaint.jobs.accounts_merge import accounts_merge
from acquaint.jobs.activity_clean_load import activity_clean_load
from acquaint.jobs.daily_report_backfill import daily_report_backfill
from acquaint.jobs.report_export import report_export
from acquaint.jobs.study_extract import study_extract
from acquaint.models.account_segments import account_segments
from acquaint.models.lapse_prediction import lapse_prediction
from acquaint.plans.accounts.plan_changes import plan_changes
from acquaint.plans.accounts.referral_roots import referral_roots
from acquaint.plans.accounts.signup_funnel import signup_funnel
from acquaint.plans.accounts.signup_retention import signup_retention
from acquaint.plans.activity.activity_sessions import activity_sessions
from acquaint.plans.activity.approx_active_accounts import approx_active_accounts
from acquaint.plans.activity.approx_arrival_delay import approx_arrival_delay
from acquaint.plans.activity.event_transitions import event_transitions
from acquaint.plans.activity.unusual_days import unusual_days
from acquaint.plans.orders.dormant_customers import dormant_customers
from acquaint.plans.orders.monthly_order_trend import monthly_order_trend
from acquaint.plans.orders.orders_by_region import orders_by_region
from acquaint.plans.orders.top_customers import top_customers
from acquaint.plans.profiling.changing_columns import changing_columns
from acquaint.plans.profiling.column_drift import column_drift
from acquaint.plans.profiling.column_profile import column_profile
from acquaint.plans.profiling.frequent_values import frequent_values
from acquaint.plans.profiling.key_audit import key_audit
from acquaint.plans.profiling.link_audit import link_audit
from acquaint.plans.profiling.link_discovery import link_discovery
from acquaint.plans.profiling.load_tables import load_tables
from acquaint.plans.profiling.payload_field_census import payload_field_census
from acquaint.plans.profiling.spelling_variants import spelling_variants
from acquaint.plans.profiling.table_diff import table_diff
from acquaint.plans.revenue.checkout_reconciliation import checkout_reconciliation
from acquaint.plans.revenue.cohort_revenue import cohort_revenue
from acquaint.plans.revenue.payment_status_flow import payment_status_flow
from acquaint.plans.revenue.products_bought_together import products_bought_together
from acquaint.plans.revenue.revenue_bridge import revenue_bridge
from acquaint.plans.revenue.revenue_by_plan import revenue_by_plan
from acquaint.plans.revenue.revenue_rollup import revenue_rollup
from acquaint.plans.revenue.spend_concentration import spend_concentration
from acquaint.sql.reports import regional_orders_in_period, revenue_by_payer_kind
from acquaint.streaming.hourly_activity import stream_hourly_activity
from acquaint.streaming.payment_totals import stream_payment_totals

REPORTS_BY_TOPIC = {
    "Tables": (
        load_tables,
        column_profile,
        key_audit,
        link_audit,
        frequent_values,
        payload_field_census,
        changing_columns,
        link_discovery,
        spelling_variants,
        column_drift,
        table_diff,
    ),
    "Orders": (
        orders_by_region,
        regional_orders_in_period,
        monthly_order_trend,
        top_customers,
        dormant_customers,
    ),
    "Accounts": (
        signup_retention,
        signup_funnel,
        referral_roots,
        plan_changes,
    ),
    "Activity": (
        activity_sessions,
        approx_active_accounts,
        approx_arrival_delay,
        event_transitions,
        unusual_days,
    ),
    "Revenue": (
        revenue_by_plan,
        revenue_by_payer_kind,
        revenue_rollup,
        spend_concentration,
        products_bought_together,
        revenue_bridge,
        cohort_revenue,
        checkout_reconciliation,
        payment_status_flow,
    ),
    "Models": (lapse_prediction, account_segments),
    "Stored results": (
        report_export,
        daily_report_backfill,
        activity_clean_load,
        accounts_merge,
        account_history,
        account_overview,
        study_extract,
    ),
    "Streams": (stream_hourly_activity, stream_payment_totals),
}

REPORTS = {
    report.__name__: report
    for reports in REPORTS_BY_TOPIC.values()
    for report in reports
}

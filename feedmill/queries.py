"""Re-exports all queries. Each takes a SparkSession and a data directory; see its docstring for what it returns."""

from feedmill.plans.audit.anomalies import order_anomaly_scores
from feedmill.plans.audit.lateness import feed_arrival_delays
from feedmill.plans.audit.losses import (
    ambiguous_join_keys,
    orders_dropped_reasons,
    orders_duplicate_conflicts,
    orders_join_funnel,
)
from feedmill.plans.audit.profile import (
    approx_key_overlap,
    order_feed_profile,
    orders_audit_sample,
)
from feedmill.plans.audit.recovery import (
    goods_title_fuzzy_match,
    orders_recover_normalized,
)
from feedmill.plans.customers.activity import (
    customer_cohort_retention,
    customer_order_summary,
)
from feedmill.plans.customers.identity import customer_identity_groups
from feedmill.plans.customers.reach import approx_buyers_per_good, approx_rolling_buyers
from feedmill.plans.customers.segments import customer_segments
from feedmill.plans.goods.affinity import goods_bought_together, goods_purchase_rank
from feedmill.plans.goods.aliases import goods_alias_groups
from feedmill.plans.goods.recommendations import goods_recommendations
from feedmill.plans.orders.batch import orders_key_check
from feedmill.plans.orders.dataset import orders_dataset, orders_wide_join
from feedmill.plans.orders.publish import (
    orders_publish,
    orders_publish_guarded,
    orders_publish_retry,
)
from feedmill.plans.orders.rebuild import orders_backfill, orders_recompile_staged
from feedmill.plans.payments.risk import payment_failure_model
from feedmill.plans.payments.status import (
    payment_backlog_daily,
    payment_status_history,
    payments_reconcile,
)
from feedmill.plans.portal.coverage import wifi_coverage_zones
from feedmill.plans.portal.records import portal_field_census, portal_records_union
from feedmill.plans.portal.street_names import street_name_resolution
from feedmill.plans.portal.streets import (
    streets_normalized_ranking,
    top_streets,
    top_streets_by_district,
    wifi_access_point_rows,
)
from feedmill.plans.regions.consistency import (
    regional_snapshot_revisions,
    regional_totals_reconcile,
)
from feedmill.plans.regions.documents import region_docs_check
from feedmill.plans.regions.export import (
    regional_series_export,
    regional_series_snapshots,
)
from feedmill.plans.regions.forecast import regional_case_forecast
from feedmill.plans.regions.series import (
    regional_daily_changes,
    regional_series_repair,
    regional_series_sorted,
)
from feedmill.plans.regions.trends import (
    regional_growth_fit,
    regional_incidence_ranking,
)
from feedmill.plans.sales.reports import (
    approx_order_value_quantiles,
    revenue_by_age_band,
    top_goods_monthly,
)
from feedmill.plans.sales.summary import revenue_summary_refresh
from feedmill.plans.services.forecast import service_demand_forecast
from feedmill.plans.services.rankings import (
    approx_top_services,
    services_resolved_ranking,
    top_services,
    top_services_monthly,
)
from feedmill.streaming.monitors import (
    stream_feed_gap_alerts,
    stream_payment_flips,
    stream_unpaid_order_alerts,
)
from feedmill.streaming.orders import (
    stream_order_files_ingest,
    stream_orders_first_per_id,
)
from feedmill.streaming.rankings import stream_street_points, stream_top_services
from feedmill.streaming.refresh import stream_refresh_all_inputs, stream_refresh_upsert
from feedmill.streaming.regions import stream_regional_export

__all__ = [
    "ambiguous_join_keys",
    "approx_buyers_per_good",
    "approx_key_overlap",
    "approx_order_value_quantiles",
    "approx_rolling_buyers",
    "approx_top_services",
    "customer_cohort_retention",
    "customer_identity_groups",
    "customer_order_summary",
    "customer_segments",
    "feed_arrival_delays",
    "goods_alias_groups",
    "goods_bought_together",
    "goods_purchase_rank",
    "goods_recommendations",
    "goods_title_fuzzy_match",
    "order_anomaly_scores",
    "order_feed_profile",
    "orders_audit_sample",
    "orders_backfill",
    "orders_dataset",
    "orders_dropped_reasons",
    "orders_duplicate_conflicts",
    "orders_join_funnel",
    "orders_key_check",
    "orders_publish",
    "orders_publish_guarded",
    "orders_publish_retry",
    "orders_recompile_staged",
    "orders_recover_normalized",
    "orders_wide_join",
    "payment_backlog_daily",
    "payment_failure_model",
    "payment_status_history",
    "payments_reconcile",
    "portal_field_census",
    "portal_records_union",
    "region_docs_check",
    "regional_case_forecast",
    "regional_daily_changes",
    "regional_growth_fit",
    "regional_incidence_ranking",
    "regional_series_export",
    "regional_series_repair",
    "regional_series_snapshots",
    "regional_series_sorted",
    "regional_snapshot_revisions",
    "regional_totals_reconcile",
    "revenue_by_age_band",
    "revenue_summary_refresh",
    "service_demand_forecast",
    "services_resolved_ranking",
    "stream_feed_gap_alerts",
    "stream_order_files_ingest",
    "stream_orders_first_per_id",
    "stream_payment_flips",
    "stream_refresh_all_inputs",
    "stream_refresh_upsert",
    "stream_regional_export",
    "stream_street_points",
    "stream_top_services",
    "stream_unpaid_order_alerts",
    "street_name_resolution",
    "streets_normalized_ranking",
    "top_goods_monthly",
    "top_services",
    "top_services_monthly",
    "top_streets",
    "top_streets_by_district",
    "wifi_access_point_rows",
    "wifi_coverage_zones",
]

"""Every ready-made job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rxtrends.jobs import practices, products, quality, seasonal, series, store

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "antibacterial_rate_entry": series.antibacterial_rate_entry,
    "cohort_series": series.user_cohort_series,
    "amoxicillin_series": series.amoxicillin_series,
    "strep_a_excluded_series": series.strep_a_excluded_series,
    "cohort_membership": series.cohort_membership,
    "cohort_spending_series": series.cohort_spending_series,
    "strep_a_gap": series.strep_a_gap,
    "liquid_share": series.liquid_share,
    "month_gaps": series.month_gaps,
    "cohort_invariants": series.cohort_invariants,
    "seasonal_items_pivot": seasonal.seasonal_items_pivot,
    "seasonal_rate_pivot": seasonal.seasonal_rate_pivot,
    "chart_feed": seasonal.chart_feed,
    "peak_month": seasonal.peak_month,
    "record_months": seasonal.record_months,
    "seasonal_index": seasonal.seasonal_index,
    "winter_season_totals": seasonal.winter_season_totals,
    "winter_excess": seasonal.winter_excess,
    "annual_cohort_totals": seasonal.annual_cohort_totals,
    "yoy_rate_change": seasonal.yoy_rate_change,
    "rolling_12m_items": seasonal.rolling_12m_items,
    "trend_fit": seasonal.trend_fit,
    "seasonal_trend_forecast": seasonal.seasonal_trend_forecast,
    "pandemic_rate_dip": seasonal.pandemic_rate_dip,
    "liquid_products": products.liquid_products,
    "liquid_rule_disagreements": products.liquid_rule_disagreements,
    "description_variants": products.description_variants,
    "code_hierarchy": products.code_hierarchy,
    "chapter_monthly_totals": products.chapter_monthly_totals,
    "chemical_monthly_items": products.chemical_monthly_items,
    "top_chemicals_per_section": products.top_chemicals_per_section,
    "cost_per_item": products.cost_per_item,
    "net_cost_rate": products.net_cost_rate,
    "approx_items_quantiles": products.approx_items_quantiles,
    "seasonal_profile_clusters": products.seasonal_profile_clusters,
    "practice_exclusion_audit": practices.practice_exclusion_audit,
    "practice_monthly_totals": practices.practice_monthly_totals,
    "practice_cohort_items": practices.practice_cohort_items,
    "practice_activity": practices.practice_activity,
    "icb_infection_items": practices.icb_infection_items,
    "approx_distinct_practices": practices.approx_distinct_practices,
    "raw_quality_report": quality.raw_quality_report,
    "duplicate_lines": quality.duplicate_lines,
    "late_line_report": quality.late_line_report,
    "raw_quarantine": quality.raw_quarantine,
    "extract_inventory": quality.extract_inventory,
    "manifest_resolve": quality.manifest_resolve,
    "raw_extract_scan": quality.raw_extract_scan,
    "population_scan": quality.population_scan,
    "monthly_rollup": quality.monthly_rollup,
    "incremental_backfill": store.incremental_backfill,
    "pending_periods": store.pending_periods,
    "month_reload": store.month_reload,
    "rollup_scan": store.rollup_scan,
    "backfill_reconciliation": store.backfill_reconciliation,
    "fact_table_build": store.fact_table_build,
    "cohort_series_extract": store.cohort_series_extract,
    "series_csv_export": store.series_csv_export,
    "series_csv_scan": store.series_csv_scan,
    "end_to_end_refresh": store.end_to_end_refresh,
    "yearly_chapter_items_sql": store.yearly_chapter_items_sql,
    "condition_cohort_series": series.conditional_cohort_series,
    "cohort_series_for_codes": series.formulary_series,
    "series_share_sql": store.series_share,
    "chemical_switching": products.chemical_switching,
    "spend_growth_drivers": products.spend_growth_drivers,
    "chemical_level_shifts": products.chemical_level_shifts,
    "care_board_rates": practices.care_board_rates,
    "practice_rate_outliers": practices.practice_rate_outliers,
    "practice_cohort_rates": practices.practice_cohort_rates,
    "practice_reach": practices.practice_reach,
}

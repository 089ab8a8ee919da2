"""Named queries of the library, for the command line."""

from __future__ import annotations

from strideflow.plans import (assessments, changes, combined, feeds, loads, profile_loads, removals, replays, risk,
                              scores, streams)

QUERIES = {
    # the three feeds and the graph
    "risk_score_feed": feeds.risk_score_feed,
    "birth_year_feed": feeds.birth_year_feed,
    "profile_records": feeds.profile_records,
    "risk_graph_rows": feeds.risk_graph_rows,
    "risk_graph_feed": feeds.risk_graph_feed,
    "graph_by_birth_year": feeds.graph_by_birth_year,
    "risk_graph_current_profile": combined.risk_graph_current_profile,
    # change log and sorted sets
    "envelope_entries": changes.envelope_entries,
    "sorted_set_contents": changes.sorted_set_contents,
    "customer_set_profiles": changes.customer_set_profiles,
    "sorted_set_envelopes": changes.sorted_set_envelopes,
    "set_write_census": changes.set_write_census,
    "multi_member_writes": changes.multi_member_writes,
    "change_log_dedup": changes.change_log_dedup,
    "change_log_disorder": changes.change_log_disorder,
    "change_log_quarantine": changes.change_log_quarantine,
    "topic_offset_ranges": changes.topic_offset_ranges,
    # profiles
    "customer_profiles_current": changes.customer_profiles_current,
    "customer_profile_history": changes.customer_profile_history,
    "profile_conflicts": changes.profile_conflicts,
    "email_case_collisions": changes.email_case_collisions,
    "birthday_formats": changes.birthday_formats,
    "birth_year_distribution": changes.birth_year_distribution,
    "customer_identity_clusters": changes.customer_identity_clusters,
    # risk events
    "risk_events_valid": risk.risk_events_valid,
    "risk_event_quarantine": risk.risk_event_quarantine,
    "latest_risk_per_customer": risk.latest_risk_per_customer,
    "risk_score_changes": risk.risk_score_changes,
    "risk_trend_per_customer": risk.risk_trend_per_customer,
    "daily_risk_summary": risk.daily_risk_summary,
    "score_histogram": risk.score_histogram,
    "late_risk_events": risk.late_risk_events,
    "risk_key_mismatches": risk.risk_key_mismatches,
    "approx_daily_scored_customers": risk.approx_daily_scored_customers,
    "approx_top_customers": risk.approx_top_customers,
    # assessments
    "assessment_summary": assessments.assessment_summary,
    "completed_assessments": assessments.completed_assessments,
    "eligible_assessments": assessments.eligible_assessments,
    "abandonment_by_customer": assessments.abandonment_by_customer,
    "step_interval_stats": assessments.step_interval_stats,
    "double_taps": assessments.double_taps,
    "daily_assessment_activity": assessments.daily_assessment_activity,
    "customer_assessment_history": assessments.customer_assessment_history,
    "step_events_dedup": assessments.step_events_dedup,
    "late_step_events": assessments.late_step_events,
    "step_event_quarantine": assessments.step_event_quarantine,
    "clicks_per_assessment_histogram": assessments.clicks_per_assessment_histogram,
    "concurrent_assessments": assessments.concurrent_assessments,
    # across tables
    "premature_scores": combined.premature_scores,
    "score_reconciliation": combined.score_reconciliation,
    "first_score_latency": combined.first_score_latency,
    "orphan_step_customers": combined.orphan_step_customers,
    "customer_scorecard": combined.customer_scorecard,
    "monthly_risk_by_birth_decade": combined.monthly_risk_by_birth_decade,
    "customers_without_scores": combined.customers_without_scores,
    "unmatched_risk_events": combined.unmatched_risk_events,
    "scores_before_profile": combined.scores_before_profile,
    "approx_score_quantiles_by_birth_year": combined.approx_score_quantiles_by_birth_year,
    "risk_score_model": combined.risk_score_model,
    "assessment_cadence_trend": combined.assessment_cadence_trend,
    "scored_assessments": combined.scored_assessments,
    # stream replays
    "risk_events_hourly": streams.risk_events_hourly,
    "risk_sliding_day": streams.risk_sliding_day,
    "risk_feed_dedup": streams.risk_feed_dedup,
    "steps_per_minute": streams.steps_per_minute,
    "assessment_sessions": streams.assessment_sessions,
    "stream_completed_assessments": streams.stream_completed_assessments,
    "risk_graph_resume": streams.risk_graph_resume,
    "live_graph_by_birth_year": streams.live_graph_by_birth_year,
    "risk_graph_snapshot": streams.risk_graph_snapshot,
    # scores by assessment, person and peers
    "score_per_assessment": scores.score_per_assessment,
    "score_delivery_trace": scores.score_delivery_trace,
    "score_corrections": scores.score_corrections,
    "customer_risk_vs_cadence": scores.customer_risk_vs_cadence,
    "risk_peer_standing": scores.risk_peer_standing,
    "person_risk_graph": scores.person_risk_graph,
    "research_dataset": scores.research_dataset,
    "silent_customers": scores.silent_customers,
    "next_score_forecast": scores.next_score_forecast,
    # loads, repairs and removals
    "clean_load": loads.clean_load,
    "quarantine_replay": replays.quarantine_replay,
    "weekly_profile_loads": profile_loads.weekly_profile_loads,
    "offboard_domain": removals.offboard_domain,
    "risk_alerts": streams.risk_alerts,
    "live_feeds": streams.live_feeds,
}

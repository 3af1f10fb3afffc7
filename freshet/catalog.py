"""The jobs that need only a session and a folder of tables, and so can be run from the command line."""

from freshet.jobs.files import avatars, folders
from freshet.jobs.files.runs import file_hourly_run, file_store_run
from freshet.jobs.hr import employees, hours, loads, organisation, pulls
from freshet.jobs.models import risk
from freshet.jobs.periods import bounds, performance, restatement
from freshet.jobs.pricebook import materials
from freshet.jobs.reports import first_load, landing, quality, refresh, runs
from freshet.jobs.staged import insights, merges
from freshet.jobs.warehouse import repairs, snapshots, tables
from freshet.streaming import tallies, targets

JOBS = (
    refresh.jobs_refresh,
    refresh.jobs_backfill,
    refresh.estimates_refresh,
    refresh.invoice_items_refresh,
    refresh.invoice_items_backfill,
    refresh.calls_refresh,
    refresh.audit_trail_refresh,
    refresh.timesheets_refresh,
    refresh.projects_refresh,
    refresh.dispatch_refresh,
    refresh.technician_performance_refresh,
    runs.scheduled_report_run,
    runs.report_run_restart,
    runs.overlapping_cadence_runs,
    runs.late_page_refresh,
    runs.spec_reset_reload,
    first_load.first_load_inferred_target,
    landing.report_envelope_scan,
    landing.pull_plan,
    landing.period_pull_plan,
    quality.column_name_cleaning,
    quality.rejected_cells,
    quality.schema_drift,
    quality.feed_freshness,
    quality.approx_column_profile,
    loads.time_summary_load,
    loads.time_entries_load,
    loads.employee_list_load,
    loads.roster_load,
    loads.terminations_load,
    loads.cost_centers_load,
    loads.job_lookups_load,
    loads.hr_daily_run,
    employees.wide_employee_table,
    employees.flatten_employee_details,
    employees.custom_field_lookup,
    employees.widen_cost_centers,
    pulls.csv_report_scan,
    pulls.json_records_scan,
    pulls.csv_type_inference,
    pulls.time_entry_cost_centers,
    pulls.hr_pull_validation,
    hours.hours_reconciliation,
    organisation.employee_directory,
    organisation.manager_chain,
    organisation.cost_center_headcount,
    file_store_run,
    file_hourly_run,
    avatars.changed_assets,
    avatars.avatar_sync,
    avatars.avatar_store_rebuild,
    avatars.avatar_registry_audit,
    folders.employee_folder_creation,
    folders.terminated_folder_archive,
    folders.file_listing_scan,
    folders.local_business_dates,
    folders.files_of_entity,
    folders.folder_paths,
    merges.upsert_by_composite_key,
    merges.update_on_conflict,
    merges.replace_requested_window,
    merges.lookback_refresh,
    merges.monthly_target_refresh,
    merges.refresh_and_snapshot,
    insights.conform_shared_columns,
    insights.load_counts,
    insights.job_change_feed,
    insights.job_history,
    insights.span_edge_gaps,
    insights.lookback_misses,
    insights.approx_change_age,
    snapshots.take_snapshot,
    snapshots.daily_snapshot,
    snapshots.append_snapshot,
    tables.filtered_table_scan,
    tables.reset_target,
    tables.retain_last_batch,
    tables.union_by_name,
    tables.latest_rows,
    tables.table_probe,
    repairs.duplicate_key_repair,
    repairs.invoice_job_reconciliation,
    bounds.period_bounds,
    bounds.timeframe_bounds,
    bounds.split_date_range,
    performance.timeframe_rollup,
    performance.timeframe_history,
    performance.approx_timeframe_customers,
    restatement.period_restatement,
    materials.price_book_load,
    materials.bulk_table_sink,
    materials.fill_null_ids,
    materials.infer_timestamp_columns,
    materials.validate_datetimes,
    risk.job_cancellation_model,
    risk.late_change_model,
    targets.stream_jobs_refresh,
    targets.stream_calls_refresh,
    targets.stream_time_entries_upsert,
    tallies.stream_newest_photo,
    tallies.stream_feed_volume,
)

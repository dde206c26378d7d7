"""Catalog of the library's jobs by name, and where their reference SQL lives.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the landed
tables as ``<table>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pathlib import Path

from pipelens.plans import approx, audits, configs, export, graphs, lineage, metadata, ml, responses
from pipelens.streaming import jobs as streaming

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def jobs():
    """Name -> job function."""
    return {
        "lineage_report": lineage.lineage_report,
        "extract_lineage_edges": lineage.extract_lineage_edges,
        "read_edges_csv": lineage.read_edges_csv,
        "extract_start_target_edges": lineage.extract_start_target_edges,
        "excluded_edge_audit": lineage.excluded_edge_audit,
        "current_lineage_edges": lineage.current_lineage_edges,
        "lineage_walk_counts": lineage.lineage_walk_counts,
        "lineage_closure": lineage.lineage_closure,
        "leaf_sources_per_root": lineage.leaf_sources_per_root,
        "downstream_impact": lineage.downstream_impact,
        "table_impact_counts": lineage.table_impact_counts,
        "depth_cut_roots": lineage.depth_cut_roots,
        "lineage_depth_per_root": lineage.lineage_depth_per_root,
        "start_table_coverage": lineage.start_table_coverage,
        "case_mismatch_references": lineage.case_mismatch_references,
        "namespace_dependency_matrix": lineage.namespace_dependency_matrix,
        "table_degree_stats": lineage.table_degree_stats,
        "hub_tables_top_k": lineage.hub_tables_top_k,
        "edge_source_diff": lineage.edge_source_diff,
        "latest_metadata": metadata.latest_metadata,
        "read_metadata_versions": metadata.read_metadata_versions,
        "lineage_ref_quarantine": metadata.lineage_ref_quarantine,
        "declared_only_jobs": metadata.declared_only_jobs,
        "multi_writer_tables": metadata.multi_writer_tables,
        "parse_project_listing": responses.parse_project_listing,
        "kept_projects": responses.kept_projects,
        "parse_listing_pages": responses.parse_listing_pages,
        "listed_configs": responses.listed_configs,
        "latest_detail_responses": responses.latest_detail_responses,
        "export_configs": export.export_configs,
        "export_config_rejects": export.export_config_rejects,
        "snapshot_upsert": export.snapshot_upsert,
        "export_changed_only": export.export_changed_only,
        "export_files": export.export_files,
        "lookup_collection_asset_ids": export.lookup_collection_asset_ids,
        "config_typed_view": configs.config_typed_view,
        "config_processors": configs.config_processors,
        "config_schedules": configs.config_schedules,
        "cores_by_cluster": configs.cores_by_cluster,
        "stale_configs": configs.stale_configs,
        "runtime_engine_mix": configs.runtime_engine_mix,
        "notification_recipients": configs.notification_recipients,
        "owner_inventory": configs.owner_inventory,
        "configs_missing_collection": configs.configs_missing_collection,
        "config_change_log": configs.config_change_log,
        "config_field_diff": configs.config_field_diff,
        "duplicate_response_audit": audits.duplicate_response_audit,
        "failed_response_report": audits.failed_response_report,
        "listing_detail_reconciliation": audits.listing_detail_reconciliation,
        "listing_truncation_report": audits.listing_truncation_report,
        "project_job_counts": audits.project_job_counts,
        "jobs_in_multiple_projects": audits.jobs_in_multiple_projects,
        "run_timestamp_label": audits.run_timestamp_label,
        "table_owners": audits.table_owners,
        "root_upstream_owners": audits.root_upstream_owners,
        "sox_lineage_closure": audits.sox_lineage_closure,
        "lineage_components": graphs.lineage_components,
        "lineage_cycles": graphs.lineage_cycles,
        "table_pagerank": graphs.table_pagerank,
        "closest_roots_by_shared_upstreams": graphs.closest_roots_by_shared_upstreams,
        "similar_jobs_by_inputs": graphs.similar_jobs_by_inputs,
        "approx_distinct_upstreams_per_root": approx.approx_distinct_upstreams_per_root,
        "approx_hub_tables": approx.approx_hub_tables,
        "approx_body_size_quantiles": approx.approx_body_size_quantiles,
        "approx_tables_per_namespace": approx.approx_tables_per_namespace,
        "missing_lineage_suggestions": lineage.missing_lineage_suggestions,
        "job_health_classifier": ml.job_health_classifier,
        "job_config_clusters": ml.job_config_clusters,
        "config_anomaly_scores": ml.config_anomaly_scores,
        "lineage_report_from_csv_edges": lineage.lineage_report_from_csv_edges,
        "upstream_lineage_single_root": lineage.upstream_lineage_single_root,
        "start_table_lineage_changes": lineage.start_table_lineage_changes,
        "bridge_excluded_tables": lineage.bridge_excluded_tables,
        "start_table_risks": audits.start_table_risks,
        "edge_history": lineage.edge_history,
        "rebuild_order": graphs.rebuild_order,
        "stream_lineage_edges": streaming.stream_lineage_edges,
        "stream_latest_configs": streaming.stream_latest_configs,
        "stream_export_configs": streaming.stream_export_configs,
        "stream_failure_counts_hourly": streaming.stream_failure_counts_hourly,
        "stream_first_seen_jobs": streaming.stream_first_seen_jobs,
    }

def reference_sql() -> dict[str, str]:
    """Name -> DuckDB SQL that states the job's result over the same tables."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

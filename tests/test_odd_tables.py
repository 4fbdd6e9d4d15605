"""Every query over the small tables with nulls, repeated rows and repeated keys:
it runs, and its schema does not depend on the data."""

import pytest

from gravewise.plans import (dashboards, exports, kinship,
                             monitoring, records, rules, search, tours)

from .conftest import data_dir

QUERIES = [
    dashboards.cemetery_summary, dashboards.asset_dashboard, dashboards.capacity_check,
    dashboards.photo_counts, dashboards.shared_headstones, dashboards.reinterments,
    dashboards.ocr_quality, dashboards.ocr_confidence_quantiles, dashboards.plot_popularity,
    dashboards.approx_daily_visitors, dashboards.maintenance_queue,
    dashboards.cemetery_occupancy_trend,
    records.burial_details, records.grave_locations, records.media_by_entity, records.orphan_media,
    records.live_persons, records.person_date_ranges, records.link_view, records.duplicate_links,
    records.source_conflicts, records.default_sections, records.denomination_groups,
    records.cemetery_slugs, records.plot_code_parse, records.section_access, records.hit_cache_ttl,
    rules.feature_gate, rules.enum_violations, rules.veteran_flags, rules.installment_schedule,
    
    
    
    
    
    
    
    
    kinship.kinship_paths, kinship.family_components, kinship.relatives_graves,
    kinship.merge_canonical, kinship.same_plot_relations, kinship.data_quality_report,
    search.name_search, search.grave_finder, search.inscription_index, search.inscription_search,
    search.inscription_scripts,
    monitoring.replica_last_state, monitoring.replica_lsn_asof, monitoring.lag_alert_onsets,
    monitoring.replica_lag_monitor,
    
    
    exports.geojson_export, exports.gedcom_export, exports.boundary_export_skips,
    records.accessible_paths, kinship.implied_relations,
    
    tours.walking_tours, tours.section_tour_totals,
    
]


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_runs_on_odd_tables(spark, fn):
    root = data_dir("odd")
    df = fn(spark, root)
    df.collect()
    assert fn(spark, data_dir("sf0.001")).schema == df.schema

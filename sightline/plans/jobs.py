"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler (or the command line) calls. Each one
pins the session to UTC, reads the tables it needs with their declared
schemas and returns the result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.plans import approx, areas, batch, effort, matching, models, profiles, records, release, reports, spatial, taxa, traits
from sightline.session import new_folder, use_utc
from sightline.sources.stored_table import StoredTable
from sightline.sources.tables import Tables, read_table

# Reporting day of the current survey period; the map, audits and watchlist
# checks are computed as of this day unless a caller passes another.
DEFAULT_AS_OF = "2026-07-01"


def _tables(spark: SparkSession, folder: str) -> Tables:
    use_utc(spark)
    return Tables(spark, folder)


def _delivered(spark: SparkSession, folder: str, *optional: str) -> DataFrame:
    """The occurrences without those of the ``optional`` columns that the delivery lacks."""
    use_utc(spark)
    return read_table(spark, folder, "occurrences", optional)


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_summary(_tables(spark, folder).occurrences)


def class_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.class_summary(t.occurrences, t.class_labels, t.introduced_taxa)


def species_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.species_summary(t.occurrences, t.introduced_taxa)


def key_species_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.key_species_report(t.occurrences, t.watchlist)


def at_risk_register(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.at_risk_register(_delivered(spark, folder, "sensitive"), t.conservation_status)


def at_risk_register_top20(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.at_risk_register_top20(_delivered(spark, folder, "sensitive"), t.conservation_status)


def bird_trait_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.bird_trait_profile(t.occurrences, t.bird_traits, t.nest_details)


def nest_sheet_decode(spark: SparkSession, folder: str) -> DataFrame:
    return reports.decode_nest_sheet(_tables(spark, folder).nest_details)


def recent_survey_map(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.recent_survey_map(_delivered(spark, folder, *reports.MAP_OPTIONAL), as_of)


def survey_map_preview(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.survey_map_preview(_delivered(spark, folder, *reports.MAP_OPTIONAL), as_of)


def sighting_timeline(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.sighting_timeline(_delivered(spark, folder, "establishmentMeans"), t.introduced_taxa)


def ordered_csv_extracts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Writes the survey map and the timeline as ordered CSV files under ``out`` (by default a new shared folder)."""
    return batch.ordered_extracts(spark, folder, out or new_folder(spark, "extracts"), as_of)


def timeline_filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.timeline_filter_funnel(_delivered(spark, folder, "establishmentMeans"), t.introduced_taxa)


# ---------------------------------------------------------------------------
# Profiles and audits
# ---------------------------------------------------------------------------

def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.dataset_profile(_tables(spark, folder).occurrences)


def name_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.name_cleaning_audit(_tables(spark, folder).occurrences)


def date_quality_audit(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return profiles.date_quality_audit(_tables(spark, folder).occurrences, as_of)


def coordinate_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.coordinate_quality_report(_tables(spark, folder).occurrences)


def sensitive_share_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.sensitive_share_by_class(_tables(spark, folder).occurrences)


def occurrence_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Splits the occurrences into a clean and a quarantine table under ``out`` (by default a new shared folder)."""
    return profiles.occurrence_quarantine(_tables(spark, folder).occurrences, out or new_folder(spark, "checked"))


def duplicate_sighting_groups(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplicate_sighting_groups(_tables(spark, folder).occurrences)


# ---------------------------------------------------------------------------
# Taxa over time
# ---------------------------------------------------------------------------


def yearly_richness(spark: SparkSession, folder: str) -> DataFrame:
    return taxa.yearly_richness(_tables(spark, folder).occurrences)


def monthly_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return taxa.monthly_class_counts(_tables(spark, folder).occurrences)


def rolling_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return taxa.rolling_year_counts(_tables(spark, folder).occurrences)


def species_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return taxa.species_first_last_seen(_tables(spark, folder).occurrences)


def species_accumulation(spark: SparkSession, folder: str) -> DataFrame:
    return taxa.species_accumulation(_tables(spark, folder).occurrences)


def habitat_tag_summary(spark: SparkSession, folder: str) -> DataFrame:
    return taxa.habitat_tag_summary(_tables(spark, folder).occurrences)


def species_rank_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return taxa.species_rank_by_class(_tables(spark, folder).occurrences)


def taxonomy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return taxa.taxonomy_conflicts(_tables(spark, folder).occurrences)


def vernacular_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return taxa.vernacular_name_conflicts(_tables(spark, folder).occurrences)


def record_gap_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return taxa.record_gap_analysis(_tables(spark, folder).occurrences)


def species_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return taxa.species_yearly_trend(_tables(spark, folder).occurrences)


def introduced_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return taxa.introduced_share_by_year(t.occurrences, t.introduced_taxa)


def watchlist_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return taxa.watchlist_yearly_trend(t.occurrences, t.watchlist)


def threatened_status_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return taxa.threatened_status_trend(t.occurrences, t.conservation_status)


def status_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return taxa.status_list_coverage(t.occurrences, t.conservation_status)


def watchlist_not_recently_seen(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, years: int = 5) -> DataFrame:
    t = _tables(spark, folder)
    return taxa.watchlist_not_recently_seen(t.occurrences, t.watchlist, as_of, years)


# ---------------------------------------------------------------------------
# Observers and effort
# ---------------------------------------------------------------------------


def data_resource_summary(spark: SparkSession, folder: str) -> DataFrame:
    return effort.data_resource_summary(_tables(spark, folder).occurrences)


def observer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return effort.observer_summary(_tables(spark, folder).occurrences)


def survey_effort_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return effort.survey_effort_by_month(_tables(spark, folder).occurrences)


def reporting_rate(spark: SparkSession, folder: str) -> DataFrame:
    return effort.reporting_rate(_tables(spark, folder).occurrences)


def survey_outings(spark: SparkSession, folder: str, gap_minutes: int = 120) -> DataFrame:
    return effort.survey_outings(_tables(spark, folder).occurrences, gap_minutes)


def observer_first_records(spark: SparkSession, folder: str) -> DataFrame:
    return effort.observer_first_records(_tables(spark, folder).occurrences)


# ---------------------------------------------------------------------------
# Trait sheets
# ---------------------------------------------------------------------------


def trait_match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return traits.trait_match_coverage(t.occurrences, t.bird_traits, t.nest_details)


def unmatched_bird_names(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return traits.unmatched_bird_names(t.occurrences, t.bird_traits)


def trait_guild_summary(spark: SparkSession, folder: str, trait: str = "primary_diet") -> DataFrame:
    t = _tables(spark, folder)
    return traits.trait_guild_summary(t.occurrences, t.bird_traits, trait)


def nest_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return traits.nest_type_summary(t.occurrences, t.nest_details)


def iucn_local_status_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return traits.iucn_local_status_crosswalk(t.occurrences, t.bird_traits, t.conservation_status)


# ---------------------------------------------------------------------------
# Spatial
# ---------------------------------------------------------------------------


def grid_cell_richness(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.grid_cell_richness(_tables(spark, folder).occurrences)


def species_range_extent(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.species_range_extent(_tables(spark, folder).occurrences)


def species_centroid_outliers(spark: SparkSession, folder: str, max_km: float = 25.0) -> DataFrame:
    return spatial.species_centroid_outliers(_tables(spark, folder).occurrences, max_km)


def co_occurrence_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.co_occurrence_pairs(_tables(spark, folder).occurrences)


def resource_species_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.resource_species_overlap(_tables(spark, folder).occurrences)


def boundary_clip(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return spatial.boundary_clip(t.occurrences, t.boundaries)


def boundary_species_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return spatial.boundary_species_summary(t.occurrences, t.boundaries, t.conservation_status)


def survey_gap_cells(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return areas.survey_gap_cells(t.occurrences, t.boundaries)


def area_inventory_completeness(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return areas.area_inventory_completeness(t.occurrences, t.boundaries)


def threatened_records_near_areas(spark: SparkSession, folder: str, max_km: float = 1.0) -> DataFrame:
    t = _tables(spark, folder)
    return areas.threatened_records_near_areas(t.occurrences, t.boundaries, t.conservation_status, max_km)


def hotspot_cell_components(spark: SparkSession, folder: str, min_rows: int = 50) -> DataFrame:
    return spatial.hotspot_cell_components(_tables(spark, folder).occurrences, min_rows)


def duplicate_record_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.duplicate_record_clusters(_tables(spark, folder).occurrences)


def sighting_kmeans_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    return spatial.sighting_kmeans_clusters(_tables(spark, folder).occurrences, k)


# ---------------------------------------------------------------------------
# Approximate dashboards and sampling
# ---------------------------------------------------------------------------


def approx_richness_by_resource(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_richness_by_resource(_tables(spark, folder).occurrences)


def approx_date_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_date_quantiles(_tables(spark, folder).occurrences)


def approx_mass_quantiles_by_diet(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_mass_quantiles_by_diet(_tables(spark, folder).bird_traits)


def approx_top_observers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_observers(_tables(spark, folder).occurrences)


def approx_distinct_observers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_observers_by_month(_tables(spark, folder).occurrences)


def sample_records_per_taxon(spark: SparkSession, folder: str, k: int = 5, seed: int = 0) -> DataFrame:
    return approx.sample_records_per_taxon(_tables(spark, folder).occurrences, k, seed)


# ---------------------------------------------------------------------------
# Keeping the table current
# ---------------------------------------------------------------------------


def update_feed_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return records.update_feed_dedupe(_tables(spark, folder).occurrence_updates)


def occurrence_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merges the deliveries into the current table stored in ``out`` (by default a new shared folder) and returns it."""
    t = _tables(spark, folder)
    current = StoredTable(spark, out or new_folder(spark, "current"), records.CURRENT)
    return records.occurrence_upsert(t.occurrences, t.occurrence_updates, current)


def update_impact_by_taxon(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return records.update_impact_by_taxon(t.occurrences, t.occurrence_updates)


def merged_sightings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes one master record per sighting to ``out`` (by default a new shared folder) and returns them."""
    occ = _tables(spark, folder).occurrences
    return _written(records.merged_sightings(occ, spatial.duplicate_record_clusters(occ)), out or new_folder(spark, "merged"))


def public_release_extract(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the occurrences fit for publication to ``out`` (by default a new shared folder) and returns them."""
    t = _tables(spark, folder)
    return _written(release.public_release_extract(t.occurrences, t.conservation_status), out or new_folder(spark, "public"))


def record_change_log(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return records.record_change_log(t.occurrences, t.occurrence_updates)


def occurrence_clean_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the cleaned occurrences to ``out`` (by default a new shared folder) and returns them."""
    return records.write_clean_store(_delivered(spark, folder, "sensitive"), out or new_folder(spark, "clean"))


def trait_name_fuzzy_match(spark: SparkSession, folder: str, max_distance: int = 2) -> DataFrame:
    t = _tables(spark, folder)
    return matching.trait_name_fuzzy_match(t.occurrences, t.bird_traits, max_distance)


def verification_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.verification_model(_tables(spark, folder).occurrences)


def verification_holdout_report(spark: SparkSession, folder: str) -> DataFrame:
    return models.verification_holdout_report(_tables(spark, folder).occurrences)


def species_occupancy_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.species_occupancy_model(_tables(spark, folder).occurrences)

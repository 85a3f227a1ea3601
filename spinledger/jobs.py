"""Registry of batch jobs, grouped by subject area. Each job is a function that takes `(spark, data_dir)`."""

from __future__ import annotations

from spinledger.plans.catalog import albums, artists, duplicates, tracks
from spinledger.plans.dashboard import (
    charts,
    durations,
    estimates,
    markets,
    overview,
    rankings,
    trends,
)
from spinledger.plans.history import (
    assembly,
    credits,
    exports,
    quality,
    retirement,
    star_schema,
    upkeep,
)
from spinledger.plans.ingestion import (
    documents,
    fetching,
    monitoring,
    recovery,
    responses,
    track_store,
)
from spinledger.plans.loading import failures, landed_files, refresh, salvage
from spinledger.plans.models import albums as album_models
from spinledger.plans.models import markets as market_models
from spinledger.plans.models import tracks as track_models

JOBS_BY_SUBJECT = {
    "ingestion": [
        documents.ingest_market_documents,
        documents.replay_ingestion,
        fetching.fetch_listings,
        fetching.fetch_album_tracks,
        fetching.fetch_batch_plan,
        fetching.fetch_once_per_album,
        fetching.resume_stopped_ingestion,
        track_store.incremental_track_fetch,
        responses.listed_albums,
        responses.albums_per_listing,
        responses.last_successful_tracks,
        monitoring.fetch_audit,
        monitoring.run_summary,
        monitoring.peak_request_rate,
        monitoring.retry_outcomes,
        monitoring.albums_lost_in_load,
        monitoring.incomplete_track_lists,
        recovery.recover_lost_albums,
    ],
    "loading": [
        refresh.weekly_refresh_cycle,
        failures.failed_market_report,
        landed_files.load_current_landing,
        landed_files.scan_landed_documents,
        landed_files.load_stage_counts,
        landed_files.validate_landed_files,
        landed_files.landed_schema_drift,
        salvage.salvage_quarantined_files,
    ],
    "history": [
        upkeep.backfill_history_append,
        upkeep.replace_load_dates,
        upkeep.repair_repeated_loads,
        upkeep.compact_history_spells,
        assembly.assemble_full_history,
        retirement.retire_old_loads,
        star_schema.build_star_schema,
        quality.history_quality_profile,
        quality.stale_market_loads,
        quality.missing_market_loads,
        quality.reconcile_history_with_archive,
        quality.normalize_release_dates,
        credits.split_history_credits,
        exports.load_to_load_changes,
        exports.nest_history_documents,
        exports.export_bounded_documents,
    ],
    "dashboard": [
        charts.hosted_dashboard_report,
        overview.latest_market_snapshot,
        overview.market_load_summary,
        overview.dashboard_totals_cube,
        overview.search_tracks,
        rankings.top_artists_per_market,
        rankings.widest_released_tracks,
        rankings.longest_tracks_per_market,
        rankings.top_title_words,
        durations.duration_histogram,
        durations.duration_percentiles,
        trends.release_calendar,
        trends.release_listing_lag,
        trends.weekly_new_track_trend,
        trends.listing_retention_cohorts,
        markets.market_exclusive_tracks,
        markets.market_overlap,
        estimates.approx_distinct_tracks,
        estimates.approx_rolling_distinct_artists,
        estimates.approx_duration_quantiles,
        estimates.frequent_artist_credits,
        estimates.dashboard_sample,
    ],
    "catalog": [
        albums.album_entries,
        albums.album_version_history,
        albums.album_rank_movement,
        albums.market_rollout_delay,
        tracks.track_artist_credits,
        artists.artist_profiles,
        artists.artist_collaboration_pairs,
        artists.artist_collaboration_groups,
        artists.artist_influence_rank,
        artists.artist_collaboration_distance,
        artists.artist_scenes,
        duplicates.same_recording_groups,
        duplicates.near_duplicate_albums,
    ],
    "models": [
        album_models.album_type_classifier,
        album_models.album_relisting_prediction,
        track_models.impute_track_durations,
        market_models.market_segments,
        market_models.recommend_artists_to_markets,
        market_models.forecast_market_volume,
    ],
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}

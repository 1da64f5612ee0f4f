"""Every job by name, for the command line and for scheduling tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postflow.plans import archive, history, ingest, reach, records, repair, state, streams, watch

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    **{
        name: getattr(records, name)
        for name in (
            "parse_payload", "null_sentinels", "expand_counts", "expand_counts_exact", "strip_save_prefix",
            "cast_int_columns", "empty_to_null", "conform_columns", "clean_records", "clean_records_exact",
            "follower_parse_diff", "category_counts", "max_followers", "category_summary",
            "distinct_posts_per_category", "cleaned_null_counts", "tag_counts", "category_download_share",
            "approx_distinct_posts_per_category", "follower_quantiles_per_category", "follower_count_stats",
            "malformed_by_partition", "decode_json", "category_reach_bands", "post_versions",
        )
    },
    **{
        name: getattr(ingest, name)
        for name in (
            "validate_records", "reject_records", "validation_error_counts", "ingest_hourly_volume",
            "encode_json", "publish_topic", "clean_accepted_requests", "ingest_validate_publish",
        )
    },
    **{
        name: getattr(archive, name)
        for name in (
            "scan_archive", "scan_archive_inferred", "archive_gaps", "batch_refresh", "archive_incremental_load",
            "adhoc_sql", "archive_numbered_objects", "batch_stream_reconcile", "refresh_diff",
            "topic_archive_refresh", "lambda_category_summary", "erase_posts",
        )
    },
    **{
        name: getattr(state, name)
        for name in (
            "number_events", "dedup_redeliveries", "latest_post_state", "upsert_serving", "consumer_lag",
            "late_messages", "late_share_by_hour",
        )
    },
    **{
        name: getattr(streams, name)
        for name in (
            "topic_archive", "stream_load", "stream_load_restart", "stream_category_counts", "stream_max_followers",
            "stream_category_summary", "stream_hourly_category_counts", "stream_dedup_redeliveries",
            "stream_latest_post_state", "stream_malformed_counts", "stream_archive_parse_errors",
            "stream_replay_since", "stream_post_versions",
        )
    },
    **{name: getattr(history, name) for name in ("post_history", "daily_top_tags", "request_changes")},
    **{name: getattr(reach, name) for name in ("weekly_category_reach", "category_totals", "tag_suggestions")},
    **{name: getattr(watch, name) for name in ("stream_delivery_watch", "stream_resend_bursts", "stream_hourly_features")},
    **{name: getattr(repair, name) for name in ("ingest_to_topic_reconcile", "republish_lost_requests")},
}

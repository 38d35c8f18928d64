"""Every query of the package by name, for the command line and for scheduling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skein.plans import ledger, migration, outbox, progress, records, text

Query = Callable[[SparkSession, str], DataFrame]

# Word counts, flags and previews over the text line stream.
TEXT_QUERIES: dict[str, Query] = {
    "tokenize_lines": text.tokenize_lines,
    "blacklist_flag": text.blacklist_flag,
    "blacklist_join": text.blacklist_join,
    "running_blacklist_total": text.running_blacklist_total,
    "count_preview": text.count_preview,
    "table_preview": text.table_preview,
    "top_words_overall": text.top_words_overall,
    "sliding_window_word_counts": text.sliding_window_word_counts,
    "event_time_word_counts": text.event_time_word_counts,
    "source_sessions": text.source_sessions,
    "trending_words": text.trending_words,
    "watch_list_misses": text.watch_list_misses,
    "blacklist_companions": text.blacklist_companions,
    "watchlist_hits_by_source_hour": text.watchlist_hits_by_source_hour,
    "distinct_words_per_interval_approx": text.distinct_words_per_interval_approx,
    "heavy_hitter_words_approx": text.heavy_hitter_words_approx,
    "line_validation": text.line_validation,
    "watch_list_audit": text.watch_list_audit,
}

# Decoding, copies, keyed tables and layout of the topic record archive.
RECORD_QUERIES: dict[str, Query] = {
    "decode_records": records.decode_records,
    "dedupe_redelivered_records": records.dedupe_redelivered_records,
    "hot_key_skew": records.hot_key_skew,
    "key_partition_consistency": records.key_partition_consistency,
    "tombstone_summary": records.tombstone_summary,
    "late_record_report": records.late_record_report,
    "invalid_record_quarantine": records.invalid_record_quarantine,
    "distinct_keys_per_partition_approx": records.distinct_keys_per_partition_approx,
    "offset_holes": records.offset_holes,
    "partition_throughput_per_minute": records.partition_throughput_per_minute,
    "value_size_histogram": records.value_size_histogram,
    "topic_inventory": records.topic_inventory,
    "topic_word_count": records.topic_word_count,
    "per_record_sink": records.per_record_sink,
    "redelivery_by_partition_hour": records.redelivery_by_partition_hour,
    "partition_balance": records.partition_balance,
    "sensor_hourly_summary": records.sensor_hourly_summary,
    "topic_field_report": records.topic_field_report,
    "topic_repartition": migration.topic_repartition,
}

# Capped batches and the offset ledger.
LEDGER_QUERIES: dict[str, Query] = {
    "rate_capped_batches": ledger.rate_capped_batches,
    "batch_record_counts": ledger.batch_record_counts,
    "ledger_batch_totals": ledger.ledger_batch_totals,
    "ledger_compaction": ledger.ledger_compaction,
    "consumer_group_summary": ledger.consumer_group_summary,
    "rate_cap_violations": ledger.rate_cap_violations,
    "offset_audit": ledger.offset_audit,
    "consumer_lag": ledger.consumer_lag,
    "backlog_catch_up_batches": ledger.backlog_catch_up_batches,
    "stalled_partitions": ledger.stalled_partitions,
    "commit_latency": ledger.commit_latency,
    "missed_records_from_gaps": ledger.missed_records_from_gaps,
    "resume_from_committed": ledger.resume_from_committed,
    "replay_from_offsets": ledger.replay_from_offsets,
    "ledger_count_check": ledger.ledger_count_check,
    "lag_history": ledger.lag_history,
    "start_positions": ledger.start_positions,
}

# Publishing the outbox, and the history of streaming queries.
OUTBOX_AND_PROGRESS_QUERIES: dict[str, Query] = {
    "outbox_dedup": outbox.outbox_dedup,
    "encode_outbox_records": outbox.encode_outbox_records,
    "keyed_publish": outbox.keyed_publish,
    "record_round_trip": outbox.record_round_trip,
    "load_test_messages": outbox.load_test_messages,
    "progress_table": progress.progress_table,
    "batch_input_rows": progress.batch_input_rows,
    "query_run_history": progress.query_run_history,
    "batch_duration_percentiles_approx": progress.batch_duration_percentiles_approx,
    "query_throughput_per_minute": progress.query_throughput_per_minute,
}

QUERIES: dict[str, Query] = {**TEXT_QUERIES, **RECORD_QUERIES, **LEDGER_QUERIES,
                             **OUTBOX_AND_PROGRESS_QUERIES}

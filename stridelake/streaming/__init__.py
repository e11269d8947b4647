"""Structured Streaming forms of the telemetry jobs.

Query A (`stream_windows`): broker records -> parsed messages -> per-patient state
(session, leftover samples, reorder buffer) -> sessions and 3000-sample windows.
Query B (`stream_monitor`): windows -> signal analysis and features (stateless) ->
per-session monitor state -> window reports, anomaly logs and alerts through idempotent
foreachBatch sinks.
"""

"""Schema definitions for the fleet tables and metrics documents."""

import re

_MEMORY_USAGE_TYPE = "struct<init bigint, used bigint, committed bigint, max bigint>"

# Sections of a metrics document. Field names match the endpoint payloads.
METRIC_SECTIONS = {
    "os": """struct<name string, arch string, version string, availableProcessors int,
        systemLoadAverage double, totalPhysicalMemorySize bigint, freePhysicalMemorySize bigint,
        committedVirtualMemorySize bigint, totalSwapSpaceSize bigint, freeSwapSpaceSize bigint>""",
    "cpu": """struct<processCpuLoad double, processCpuTime bigint, systemCpuLoad double,
        availableProcessors int, systemLoadAverage double>""",
    "memory": f"struct<heap {_MEMORY_USAGE_TYPE}, nonHeap {_MEMORY_USAGE_TYPE}, objectPendingFinalizationCount int>",
    "memoryPools": f"""array<struct<name string, type string, usage {_MEMORY_USAGE_TYPE}, peakUsage {_MEMORY_USAGE_TYPE},
        collectionUsage {_MEMORY_USAGE_TYPE}>>""",
    "gc": """array<struct<name string, collectionCount bigint, collectionTime bigint,
        memoryPoolNames array<string>>>""",
    "threads": """struct<threadCount int, peakThreadCount int, totalStartedThreadCount bigint,
        daemonThreadCount int, states map<string, int>>""",
    "classLoading": """struct<loadedClassCount int, totalLoadedClassCount bigint,
        unloadedClassCount bigint>""",
    "runtime": """struct<vmName string, vmVendor string, vmVersion string, specVersion string,
        uptime bigint, startTime bigint, inputArguments array<string>, pid bigint>""",
    "bufferPools": "array<struct<name string, count bigint, memoryUsed bigint, totalCapacity bigint>>",
}

_SECTION_FIELDS = ", ".join(
    f"{name} {data_type}" for name, data_type in METRIC_SECTIONS.items()
)

METRICS_DOCUMENT_SCHEMA = f"timestamp bigint, {_SECTION_FIELDS}"

# Stored snapshots have the same sections under snake_case names.
SNAPSHOT_SECTIONS = re.sub(
    "[A-Z]", lambda match: f"_{match[0].lower()}", _SECTION_FIELDS
)

TABLE_SCHEMAS = {
    "csv_lines": "file_id bigint, line_pos bigint, line string",
    "json_blocks": "file_id bigint, block_pos bigint, block string",
    "uploads": """upload_id bigint, uploaded_at timestamp, path string, filename string,
        size bigint, username string, event string, content binary""",
    "partition_requests": """request_id bigint, requested_at timestamp, file_format string,
        path string, partition_size string, size_unit string, max_items string,
        include_header boolean""",
    "concat_requests": """request_id bigint, requested_at timestamp, source_paths array<string>,
        target_path string""",
    "transfer_calls": """session_id string, call_no bigint, called_at timestamp, step string,
        path string, content string""",
    "log_lines": """node_id bigint, file_name string, line_pos bigint, line string,
        modified_at timestamp""",
    "log_entries": """entry_id bigint, node_id bigint, epoch_ms bigint, level string,
        logger string, message string, thread string, exception string""",
    "metric_snapshots": f"snapshot_id bigint, node_id bigint, epoch_ms bigint, {SNAPSHOT_SECTIONS}",
    "metric_polls": "poll_id bigint, node_id bigint, polled_at timestamp, endpoint string, body string",
    "thread_samples": """node_id bigint, epoch_ms bigint, thread_id bigint, thread_name string,
        thread_state string, lock_owner_id bigint""",
    "contacts": """contact_id bigint, name_kana string, company string, address string,
        phone string, email string, note string""",
}

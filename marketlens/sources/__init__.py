"""Sources and sinks: declared schemas, table reading, loading, validation,
export and publishing of finished reports."""

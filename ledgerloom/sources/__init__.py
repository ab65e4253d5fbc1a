"""Sources and sinks: export feeds, stored tables, overwrite and append writes."""

"""Sources and sinks: raw extracts, saved tables, written tables and reports."""

"""Output sinks: CSV reports, stored tables, progress ledgers and log files."""

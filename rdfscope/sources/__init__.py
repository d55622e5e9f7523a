"""Sources and sinks: line tables, statement loaders and tab-separated text."""

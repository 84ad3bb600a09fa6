"""Sources and sinks: the raw chart feed, release crawls, prepared features, reports."""

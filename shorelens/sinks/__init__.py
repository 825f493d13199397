"""Output sinks: a chat for alerts and a search index for tracking records."""

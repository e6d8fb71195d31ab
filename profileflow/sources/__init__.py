"""Sources and sinks: the HTTP fetch, message topics, batch datasets and the keyed table."""

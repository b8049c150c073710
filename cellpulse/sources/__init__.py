"""Sources and sinks: tables, raw payloads, envelopes, the raw archive and the history."""

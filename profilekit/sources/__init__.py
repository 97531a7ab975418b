"""Sources and sinks: the message log, stored tables, exports and topics."""

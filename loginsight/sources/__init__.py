"""Sources and sinks: the transactions topic, the login table and the landing folder."""

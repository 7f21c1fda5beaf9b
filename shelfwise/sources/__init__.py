"""Sources and sinks: the landing zone, recorded API responses, the live API, CSV export."""

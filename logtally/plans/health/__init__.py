"""Host health metrics: errors, response times, load and outages."""

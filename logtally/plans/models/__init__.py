"""Models for robot detection, forecasting, clustering, route discovery and anomaly detection."""

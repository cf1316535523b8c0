"""Statistical models of accidents: risk scoring, forecasting and clustering."""

"""The platform's models and reports as DataFrame plans: bronze, silver and
gold layers, the full build, data checks and quality gates, dashboard panels,
submissions screening, anomaly detection, monitors, insight reports, CSV
intake and the risk model. Each ``*_SQL`` constant states the same result
in DuckDB SQL over the raw tables, for tests."""

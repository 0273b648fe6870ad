"""Spark ML models trained on loan histories and saved for later scoring."""

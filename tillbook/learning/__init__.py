"""ML models trained on warehouse data: segments, revenue forecast, repeat purchases, categories."""

"""Analysis of stored sensor readings: summaries, maps, relation to thefts, models and fault detection."""

"""Stream reports: stateful Structured Streaming aggregates with an append-only, compactable upsert sink."""

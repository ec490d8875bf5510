"""Input sources: Kafka brokers, landing directories, recorded topics and exported tables."""

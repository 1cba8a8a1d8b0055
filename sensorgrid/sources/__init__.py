"""Table readers with explicit schemas, registry storage, Kafka records and job workspaces."""

"""Column expressions: topics and filters, UTF-8 text, Protobuf and JSON readings, UTC time."""

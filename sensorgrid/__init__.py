"""Sensor registry and telemetry-stream jobs on Spark DataFrames and Structured Streaming."""

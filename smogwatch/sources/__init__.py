"""Readers and writers at the edges: Parquet tables, Kafka topics, JDBC tables."""

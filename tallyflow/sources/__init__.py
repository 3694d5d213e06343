"""Data sources and sinks: declared tables, replay sources, message brokers and user-defined connectors."""

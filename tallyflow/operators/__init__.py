"""DataFrame transformations that are independent of a job's sources and sinks."""

"""End-to-end jobs. Each takes a `Job`, writes durable output and returns its main result read back from storage."""

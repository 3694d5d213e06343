"""Write streams to durable output with exactly-once semantics across restarts."""

"""DataFrame transforms and sinks."""

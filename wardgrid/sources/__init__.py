"""Table access, the source schema contract, the stage cache and sinks."""

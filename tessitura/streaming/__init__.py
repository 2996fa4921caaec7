"""The reaction log consumed as a stream."""

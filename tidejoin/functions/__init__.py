"""Column-level building blocks: the wire format and record shaping."""

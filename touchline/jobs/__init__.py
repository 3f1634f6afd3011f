"""Jobs that write to a warehouse. Each one is safe to rerun."""

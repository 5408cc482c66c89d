"""Stream runners and keyed stateful streams."""

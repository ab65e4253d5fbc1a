"""DataFrame operators: section splitting, field binding, type detection and joins."""

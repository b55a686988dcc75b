"""Table-to-table operators: labels, batching, messages, descriptors, models, metrics."""

"""Jobs that chain operators and sinks: silver, warehouse, star schema, full runs."""

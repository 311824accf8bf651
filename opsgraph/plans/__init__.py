"""End-to-end jobs composed from the operators: clean, report, build and refresh the graph."""

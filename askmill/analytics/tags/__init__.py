"""Reports on technologies, as identified by question tags."""

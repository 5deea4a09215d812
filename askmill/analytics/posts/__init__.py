"""Reports on questions and answers."""

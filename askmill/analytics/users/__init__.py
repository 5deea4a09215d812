"""Reports on user activity: asking, answering and editing."""

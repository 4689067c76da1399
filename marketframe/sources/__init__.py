"""Table schemas, typed loading and writing, and the event-log loaders."""

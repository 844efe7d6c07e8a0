"""Training-data jobs over document, page and conversation tables."""

"""DataFrame operators of the topic pipeline."""

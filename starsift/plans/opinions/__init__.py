"""Opinion mining: frequent phrases, topics and review diversity."""

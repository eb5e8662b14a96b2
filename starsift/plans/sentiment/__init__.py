"""Sentiment classification, relevance detection and model evaluation for review text."""

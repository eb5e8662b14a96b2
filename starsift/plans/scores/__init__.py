"""Final scores (smoothed ratings minus a negative sentiment penalty) and score reports."""

"""Star ratings, smoothed toward the category mean so that small samples do not dominate rankings."""

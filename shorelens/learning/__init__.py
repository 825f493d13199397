"""Models trained on the deployment's own photos, reviews and traffic data."""

"""MLlib workflows: feature preparation, model fitting, tuning, evaluation
and recommendation."""

"""DataFrame-to-DataFrame stages of the cohort, feature, label, model and monitoring jobs."""

"""DataFrame-to-DataFrame operators: features, rule, profiles, advice, reports,
evaluation and the forest."""

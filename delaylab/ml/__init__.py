"""Feature vectors, tree ensembles, hyperparameter tuning and the persisted delay model."""

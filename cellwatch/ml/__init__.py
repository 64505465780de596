"""MLlib training, evaluation, persistence and scoring."""

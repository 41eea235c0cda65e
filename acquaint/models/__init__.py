"""Account behaviour models trained with Spark ML."""

"""Models of charging demand, trained with Spark ML."""

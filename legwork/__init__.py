"""Turn wide, dirty airline booking rows into clean legs, trips and routes on Spark."""

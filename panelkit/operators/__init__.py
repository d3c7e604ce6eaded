"""DataFrame -> DataFrame building blocks over cumulative panels."""

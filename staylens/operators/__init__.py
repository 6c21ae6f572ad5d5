"""DataFrame -> DataFrame building blocks of the three stages."""

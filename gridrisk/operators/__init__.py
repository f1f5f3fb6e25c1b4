"""DataFrame -> DataFrame building blocks of the climate, case and metric jobs."""

"""DataFrame -> DataFrame building blocks of the revision-history jobs."""

"""The warehouse models as DataFrame functions: staging, trips, dimensions, fact, reports,
and the quality and analysis jobs built on them."""

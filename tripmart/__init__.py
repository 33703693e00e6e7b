"""tripmart: a Spark-native taxi-trip warehouse.

Monthly trip deliveries from two fleets (yellow and green) and a zone lookup go in;
typed, conformed, deduplicated and validated trips, a star schema of eight dimensions
and one fact, four reports, and data-quality and analysis tables come out. Every stage
is a DataFrame function; the jobs in tripmart.plans.star and tripmart.streaming store
results as Parquet tables.
"""

"""tiffin: food-delivery marketplace analytics as Spark DataFrame jobs.

The package loads and profiles raw marketplace tables (orders, customers,
restaurants, couriers, payments, feedback, weather and traffic), cleans them,
answers revenue, delivery, retention and promotion questions, keeps summary
tables current in batch and with Structured Streaming, derives per-order
features and trains MLlib models for delivery time and customer churn.

Every job is a plain function from DataFrames to DataFrames, so Catalyst sees
the whole plan; runners named ``run_*`` take ``(spark, root)`` where ``root``
is a folder holding one Parquet dataset per table.
"""

__version__ = "0.1.0"

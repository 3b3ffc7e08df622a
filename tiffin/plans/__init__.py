"""Job plans: business queries, cleaning, profiling, exploration, features."""

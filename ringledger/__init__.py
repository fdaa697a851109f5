"""Load, clean, audit and export call-centre CSV deliveries with Spark."""

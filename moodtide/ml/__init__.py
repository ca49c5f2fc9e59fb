"""Features and models. Training runs on Spark, and only fixed-size parameters are collected to the driver."""

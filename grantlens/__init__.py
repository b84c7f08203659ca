"""grantlens: a Spark-native warehouse and report library for grant-funding extracts."""

"""Load staged business documents into typed tables with Spark."""

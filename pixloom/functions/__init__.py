"""Column expressions. They run inside the JVM and start no job."""

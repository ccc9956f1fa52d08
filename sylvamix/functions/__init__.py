"""Column expressions. Everything here runs inside the JVM and launches no job."""

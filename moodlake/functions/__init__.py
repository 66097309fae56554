"""Column expressions. All of them run inside the JVM; none needs a Python worker."""

"""Column expressions for cells, text, paths, periods and CSV lines. All of them run inside the JVM."""

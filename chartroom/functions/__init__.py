"""Column expressions. All are built from native functions and stay inside the JVM."""

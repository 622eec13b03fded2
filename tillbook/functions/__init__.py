"""Column expressions that use only Spark built-in functions and run entirely in the JVM."""

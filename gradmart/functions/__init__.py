"""Column expressions shared by the jobs. All use built-in Spark functions and run entirely in the JVM."""

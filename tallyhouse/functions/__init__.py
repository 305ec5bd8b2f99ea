"""Column expressions for money, time, text and JSON, plus array kernels that run on executors."""

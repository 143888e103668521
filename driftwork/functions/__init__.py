"""Column expressions and pandas UDFs. Nothing here reads, shuffles or writes rows."""

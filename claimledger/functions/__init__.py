"""Column expressions for text, money and time. All run natively in the JVM, without Python UDFs."""

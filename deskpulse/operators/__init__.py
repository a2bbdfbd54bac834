"""The data work, as DataFrame -> DataFrame functions on built-in Spark operators."""

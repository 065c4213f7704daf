"""Jobs that parse text into fields and keys, and measure parsing quality."""

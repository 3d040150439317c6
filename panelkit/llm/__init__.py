"""Jobs that turn a document table into training data: filters, de-duplication, mixing, packing."""

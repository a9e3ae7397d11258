"""Reading and writing: input schemas, CSV files, scratch space and upserted tables."""

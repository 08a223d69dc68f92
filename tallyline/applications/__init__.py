"""Credit applications, stored in a cloud replica (GCP) and a local replica (LCL) with different encodings."""

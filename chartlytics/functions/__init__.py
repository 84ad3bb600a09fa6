"""Column-level functions: date parsing, calendar buckets, scaling, binning."""

"""Models trained on the fact table, with distributed training and scoring via MLlib and aggregations."""

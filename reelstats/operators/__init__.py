"""Relational operators over DataFrames: flattening, facts, insights, live
answers, change events and merges. Functions take and return DataFrames and do
no I/O."""

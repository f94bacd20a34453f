"""Operators: functions from typed DataFrames to result DataFrames."""
